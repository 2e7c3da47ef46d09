"""Decoded feeds shared by the jobs: typed titles, typed times and rejects.

Each function reads the raw topic tables of a folder, decodes the payloads
strictly and returns one row per record (rows landed twice count once). The
decode runs map-side; only the narrow typed columns reach the shuffle that
collapses copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytime.functions.decode import KEPT, REJECTED, decode, payload_text
from keytime.schemas import TITLE, WORK_TIME
from keytime.sources.topics import (
    RECORD_ID,
    TIME_RECORDS,
    TITLE_RECORDS,
    distinct_records,
    read_topic_table,
)

TITLE_COLUMNS = ["topic_partition", "record_offset", "ts", "id", "name", "role", "is_manager"]
TIME_COLUMNS = ["topic_partition", "record_offset", "ts", "title_id", "hours"]
# The common typed form of both topics.
ROUTED_COLUMNS = ["topic", "topic_partition", "record_offset", "ts", "id", "name", "role", "is_manager", "hours"]
REJECT_COLUMNS = ["topic", "topic_partition", "record_offset", "ts", "payload", "reason"]


def decode_titles_frame(records: DataFrame) -> DataFrame:
    """All title records with their outcome (``decode_status``) and typed fields."""
    return decode(records.select(*RECORD_ID, "record_ts", "payload"), TITLE)


def decode_times_frame(records: DataFrame) -> DataFrame:
    """All work-time records with their outcome and typed fields."""
    return decode(records.select(*RECORD_ID, "record_ts", "payload"), WORK_TIME)


def kept_titles(records: DataFrame) -> DataFrame:
    """Typed titles of a title record stream, one row per record."""
    typed = (
        decode_titles_frame(records)
        .where(F.col("decode_status") == KEPT)
        .select("topic_partition", "record_offset", F.col("record_ts").alias("ts"), "id", "name", "role", "is_manager")
    )
    return distinct_records(typed)


def kept_times(records: DataFrame) -> DataFrame:
    """Typed work times of a time record stream, one row per record."""
    typed = (
        decode_times_frame(records)
        .where(F.col("decode_status") == KEPT)
        .select("topic_partition", "record_offset", F.col("record_ts").alias("ts"), "title_id", "hours")
    )
    return distinct_records(typed)


def titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_titles(read_topic_table(spark, tables_dir, TITLE_RECORDS))


def times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kept_times(read_topic_table(spark, tables_dir, TIME_RECORDS))


def outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both topics once, in routed form, with its outcome.

    Columns: the routed columns plus ``decode_status``, ``reason`` and
    ``payload`` (text, only on rejects).
    """
    t = decode_titles_frame(read_topic_table(spark, tables_dir, TITLE_RECORDS)).select(
        *RECORD_ID, F.col("record_ts").alias("ts"), "id", "name", "role", "is_manager",
        F.lit(None).cast("bigint").alias("hours"), "decode_status", "reason",
        F.when(F.col("decode_status") == REJECTED, payload_text()).alias("payload"),
    )
    w = decode_times_frame(read_topic_table(spark, tables_dir, TIME_RECORDS)).select(
        *RECORD_ID, F.col("record_ts").alias("ts"), F.col("title_id").alias("id"),
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("boolean").alias("is_manager"), "hours", "decode_status", "reason",
        F.when(F.col("decode_status") == REJECTED, payload_text()).alias("payload"),
    )
    return distinct_records(t.unionByName(w))


def statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of both topics once, with its time and outcome alone; nothing wider is kept to find copies."""
    decoded = (decode_titles_frame(read_topic_table(spark, tables_dir, TITLE_RECORDS)),
               decode_times_frame(read_topic_table(spark, tables_dir, TIME_RECORDS)))
    t, w = (d.select(*RECORD_ID, F.col("record_ts").alias("ts"), "decode_status", "reason") for d in decoded)
    return distinct_records(t.unionByName(w))
