"""Declared schemas of the record feeds.

Every feed is read with a schema fixed in code; nothing is inferred. The
payload schemas are described by :class:`RecordSpec` so the strict decoder
can check field names and convert values field by field.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# A topic record as a consumer receives it: raw key and value bytes plus the
# position and the record's own event time.
ENVELOPE = T.StructType(
    [
        T.StructField("record_key", T.BinaryType()),
        T.StructField("payload", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("record_offset", T.LongType()),
        T.StructField("record_ts", T.TimestampType()),
    ]
)

# One row of a consumer group's commit log.
COMMIT_LOG = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("leader_epoch", T.IntegerType()),
        T.StructField("metadata", T.StringType()),
    ]
)


@dataclass(frozen=True)
class FieldSpec:
    """A payload field: its JSON name, the output column and its kind.

    ``kind`` is one of ``"long"``, ``"string"`` or ``"boolean"``; it selects
    the conversion rules applied by the strict decoder.
    """

    json_name: str
    column: str
    kind: str

    @property
    def spark_type(self) -> T.DataType:
        return {"long": T.LongType(), "string": T.StringType(), "boolean": T.BooleanType()}[self.kind]


@dataclass(frozen=True)
class RecordSpec:
    """A payload schema: an ordered list of fields, all nullable."""

    name: str
    fields: tuple[FieldSpec, ...]

    @property
    def json_names(self) -> list[str]:
        return [f.json_name for f in self.fields]

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


# Staff title announcement on the ``titles`` topic.
TITLE = RecordSpec(
    "Title",
    (
        FieldSpec("id", "id", "long"),
        FieldSpec("name", "name", "string"),
        FieldSpec("role", "role", "string"),
        FieldSpec("isManager", "is_manager", "boolean"),
    ),
)

# Work-time report on the ``times`` topic.
WORK_TIME = RecordSpec(
    "WorkTime",
    (
        FieldSpec("titleId", "title_id", "long"),
        FieldSpec("hours", "hours", "long"),
    ),
)

# Joined output record on the output topic, in JSON field order.
TITLE_TIME_FIELDS = ("id", "name", "role", "isManager", "sumHours")

TITLES_TOPIC = "titles"
TIMES_TOPIC = "times"

# Which payload schema each known topic carries; matching is exact.
TOPIC_SPECS = {TITLES_TOPIC: TITLE, TIMES_TOPIC: WORK_TIME}
