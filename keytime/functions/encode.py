"""JSON export of typed records and the job's record key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Write every field, null ones as JSON null.
_WRITE_NULLS = {"ignoreNullFields": "false"}


def to_json_object(fields: list[tuple[str, Column]]) -> Column:
    """One JSON object with exactly ``fields``, in order, nulls written out."""
    return F.to_json(F.struct(*[value.alias(name) for name, value in fields]), _WRITE_NULLS)


def job_key(id_col: str | Column) -> Column:
    """The key the job re-keys by: the id as decimal text, or ``null`` when absent."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    return F.coalesce(c.cast("string"), F.lit("null"))


def title_json(id_col="id", name="name", role="role", is_manager="is_manager") -> Column:
    """A Title record as canonical JSON: id, name, role, isManager."""
    return to_json_object([
        ("id", F.col(id_col).cast("bigint")),
        ("name", F.col(name).cast("string")),
        ("role", F.col(role).cast("string")),
        ("isManager", F.col(is_manager).cast("boolean")),
    ])


def title_time_json(id_col="id", name="name", role=None, is_manager=None, sum_hours=None) -> Column:
    """A joined TitleTime record: id, name, role, isManager, sumHours.

    Fields given as ``None`` are written as JSON null.
    """
    def opt(col, dtype):
        return F.lit(None).cast(dtype) if col is None else F.col(col).cast(dtype)

    return to_json_object([
        ("id", F.col(id_col).cast("bigint")),
        ("name", F.col(name).cast("string")),
        ("role", opt(role, "string")),
        ("isManager", opt(is_manager, "boolean")),
        ("sumHours", opt(sum_hours, "bigint")),
    ])


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86_400)).cast("int"))
