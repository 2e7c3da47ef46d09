"""Record-level jobs: reading, deduplicating, decoding, routing and exporting.

Each job reads raw topic tables with the declared envelope schema. Decoding
is strict (see :mod:`keytime.functions.decode`); rejects are set aside with a
reason instead of being lost.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keytime.functions.decode import DROPPED_NULL, KEPT, MALFORMED, REJECTED, decode, field_types, is_null_value, payload_text
from keytime.functions.encode import job_key, title_json, utc_day
from keytime.plans import correlation, feeds, pipeline
from keytime.schemas import TOPIC_SPECS
from keytime.session import work_dir
from keytime.sources.topics import (
    RECORD_ID,
    STRAY_RECORDS,
    TIME_RECORDS,
    TITLE_RECORDS,
    distinct_records,
    key_text,
    read_topics,
)

log = logging.getLogger(__name__)

UNKNOWN_TOPIC = "unknown_topic"


def source_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both subscribed topics as one record stream, each record once, nothing decoded."""
    records = read_topics(spark, tables_dir).select(
        *RECORD_ID, F.col("record_ts").alias("ts"), key_text().alias("record_key"), "payload")
    return distinct_records(records)


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per message: copies under new offsets (same key, payload and time) collapse.

    The first delivery (smallest partition and offset) is kept and ``copies``
    counts the distinct offsets that carried the message. Both aggregates are
    partial, so a message copied many times never gathers in one task.
    """
    records = distinct_records(read_topics(spark, tables_dir).select(*RECORD_ID, "record_ts", "record_key", "payload"))
    grouped = records.groupBy("topic", "record_key", "payload", "record_ts").agg(
        F.min(F.struct("topic_partition", "record_offset")).alias("first"),
        F.count(F.lit(1)).alias("copies"),
    )
    return grouped.select(
        "topic", F.col("first.topic_partition").alias("topic_partition"), F.col("first.record_offset").alias("record_offset"),
        F.col("record_ts").alias("ts"), key_text().alias("record_key"), "payload", "copies",
    )


def drop_null_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both topics whose value is present: no null payload, not the text null.

    The test is on the record, not its fields, so ``{}`` and malformed
    payloads stay (they are decoded or rejected later). Each record once.
    """
    records = read_topics(spark, tables_dir).where(~is_null_value()).select(*RECORD_ID, F.col("record_ts").alias("ts"))
    return distinct_records(records)


def rekey_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded titles under the job's key: the id as decimal text, or ``null`` without an id."""
    return feeds.titles(spark, tables_dir).select(job_key("id").alias("key"), *feeds.TITLE_COLUMNS)


def rekey_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded work times under the job's key: the title id as decimal text, or ``null``."""
    return feeds.times(spark, tables_dir).select(job_key("title_id").alias("key"), *feeds.TIME_COLUMNS)


def decode_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title records the strict decoder keeps, typed."""
    return feeds.titles(spark, tables_dir).select(*feeds.TITLE_COLUMNS)


def decode_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-time records the strict decoder keeps, typed."""
    return feeds.times(spark, tables_dir).select(*feeds.TIME_COLUMNS)


def decode_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every refused payload of either topic with its reason, written to a quarantine table.

    The ingest step writes kept records and rejects side by side in one pass,
    so the main flow carries on past rejects; the quarantine is read back.
    """
    folder = work_dir(spark, "decode_rejects")
    pipeline.ingest(spark, tables_dir, folder)
    return pipeline.quarantine(spark, folder)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rejects per topic and reason, with that day's record count and the reject share."""
    counts = feeds.statuses(spark, tables_dir).groupBy("topic", "reason", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("rejects"))
    # Records that are not rejected have no reason; a day has a few rows here.
    of_day = F.sum("rejects").over(Window.partitionBy("topic", "day"))
    return counts.withColumn("records", of_day).where(F.col("reason").isNotNull()).select(
        "topic", "reason", "day", "rejects", "records", (F.col("rejects") / F.col("records")).alias("share"))


def encode_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded titles exported as canonical JSON, keyed like the job keys them."""
    return feeds.titles(spark, tables_dir).select(
        "topic_partition", "record_offset", job_key("id").alias("key"), title_json().alias("value"))


def route(records: DataFrame, quarantine_folder: str | None = None) -> DataFrame:
    """Decode a mixed envelope, choosing the schema by exact topic name.

    Records of a topic without a schema are not decoded: they are written to
    ``quarantine_folder`` with reason ``unknown_topic`` and counted. Returns
    the kept records of the known topics in routed form. Copies collapse after
    decoding, so no task has to hold payloads to find them.
    """
    records = records.select(*RECORD_ID, "record_ts", "payload")
    parts = []
    for topic, spec in TOPIC_SPECS.items():
        decoded = decode(records.where(F.col("topic") == topic), spec)
        cols = {f.column: F.col(f.column) for f in spec.fields}
        parts.append(decoded.where(F.col("decode_status") == KEPT).select(
            "topic", "topic_partition", "record_offset", F.col("record_ts").alias("ts"),
            (cols.get("id") if "id" in cols else cols["title_id"]).alias("id"),
            cols.get("name", F.lit(None).cast("string")).alias("name"),
            cols.get("role", F.lit(None).cast("string")).alias("role"),
            cols.get("is_manager", F.lit(None).cast("boolean")).alias("is_manager"),
            cols.get("hours", F.lit(None).cast("bigint")).alias("hours"),
        ))
    if quarantine_folder is not None:
        unknown = distinct_records(records.where(~F.col("topic").isin(*TOPIC_SPECS))).select(
            *RECORD_ID, F.col("record_ts").alias("ts"), payload_text().alias("payload"), F.lit(UNKNOWN_TOPIC).alias("reason"))
        seen = Observation("unknown_topics")
        unknown.observe(seen, F.count(F.lit(1)).alias("records")).write.mode("append").parquet(quarantine_folder)
        log.warning("records of unknown topics quarantined: %s", seen.get.get("records", 0))
    return distinct_records(parts[0].unionByName(parts[1]))


def route_by_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode titles, times and stray topics read as one envelope, by topic name."""
    records = read_topics(spark, tables_dir, (TITLE_RECORDS, TIME_RECORDS, STRAY_RECORDS))
    return route(records, work_dir(spark, "route_by_topic") + "/quarantine")


def unknown_topic_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per topic the job has no schema for, to find misrouted producers."""
    records = distinct_records(read_topics(spark, tables_dir, (TITLE_RECORDS, TIME_RECORDS, STRAY_RECORDS)).select(
        *RECORD_ID, "record_ts", F.col("payload").isNull().alias("null_payload")))
    return records.where(~F.col("topic").isin(*TOPIC_SPECS)).groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("null_payload").alias("null_payloads"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )


def key_payload_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept records whose incoming message key differs from the id the job keys by."""
    parts = []
    for table, spec, id_col in ((TITLE_RECORDS, TOPIC_SPECS["titles"], "id"), (TIME_RECORDS, TOPIC_SPECS["times"], "title_id")):
        raw = read_topics(spark, tables_dir, (table,)).select(*RECORD_ID, "record_key", "payload")
        kept = decode(raw, spec).where(F.col("decode_status") == KEPT).select(
            *RECORD_ID, key_text().alias("incoming_key"), job_key(id_col).alias("job_key"))
        parts.append(kept)
    both = distinct_records(parts[0].unionByName(parts[1]))
    return both.where(F.col("incoming_key").isNull() | (F.col("incoming_key") != F.col("job_key")))


def payload_field_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that producers send, per topic and day, and how many of those records are rejected.

    Covers every payload that is a JSON object, rejected ones too. A repeated
    field counts once, with its last value. ``known`` says whether the topic's
    schema has the field.
    """
    parts = []
    for table, (topic, spec) in zip((TITLE_RECORDS, TIME_RECORDS), TOPIC_SPECS.items()):
        raw = read_topics(spark, tables_dir, (table,)).select(*RECORD_ID, "record_ts", "payload")
        objects = decode(raw, spec).where((F.col("decode_status") == KEPT) | (F.col("reason") != MALFORMED))
        parts.append(objects.select(*RECORD_ID, utc_day("record_ts").alias("day"), (F.col("decode_status") == REJECTED).alias("rejected"),
                                    field_types().alias("fields")))
    each = distinct_records(parts[0].unionByName(parts[1])).select("topic", "day", "rejected", F.inline("fields"))
    known = F.lit(False)
    for topic, spec in TOPIC_SPECS.items():
        known = known | ((F.col("topic") == topic) & F.col("field").isin(*spec.json_names))
    return each.groupBy("topic", "day", "field", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("rejected").alias("rejected")).select(
        "topic", "day", "field", "json_type", known.alias("known"), "records", "rejected")


def audit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic and stage record counts of one exact-instant correlation run.

    Per topic, read = null_dropped + rejected + kept; the joined row (topic
    null) counts the output records.
    """
    outcome = feeds.outcomes(spark, tables_dir)
    per_topic = outcome.groupBy("topic").agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("decode_status") == DROPPED_NULL).alias("null_dropped"),
        F.count_if(F.col("decode_status") == REJECTED).alias("rejected"),
        F.count_if(F.col("decode_status") == KEPT).alias("kept"),
    )
    stages = per_topic.select("topic", F.expr(
        "stack(4, 'read', read, 'null_dropped', null_dropped, 'rejected', rejected, 'kept', kept) AS (stage, records)"))
    pairs = correlation.typed_pairs(feeds.titles(spark, tables_dir), feeds.times(spark, tables_dir), correlation.EXACT_MS)
    joined = pairs.agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(None).cast("string").alias("topic"), F.lit("joined").alias("stage"), "records")
    return stages.unionByName(joined)


# ---- the results as SQL (DuckDB dialect, tables registered as views by name) --

# Each record of both topics once, nothing decoded.
SOURCE_RECORDS_SQL = """
SELECT topic, topic_partition, record_offset, record_ts AS ts, decode(record_key) AS record_key, payload
FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, topic_partition, record_offset ORDER BY record_ts) AS rn
  FROM (SELECT * FROM title_records UNION ALL SELECT * FROM time_records)
) WHERE rn = 1
"""

# One row per message: the first delivery and the number of offsets carrying it.
DEDUPE_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) *
  FROM (SELECT * FROM title_records UNION ALL SELECT * FROM time_records)
), g AS (
  SELECT *,
         row_number() OVER (PARTITION BY topic, record_key, payload, record_ts ORDER BY topic_partition, record_offset) AS rn,
         count(*) OVER (PARTITION BY topic, record_key, payload, record_ts) AS copies
  FROM r
)
SELECT topic, topic_partition, record_offset, record_ts AS ts, decode(record_key) AS record_key, payload, copies
FROM g WHERE rn = 1
"""

# Records per topic without a schema.
UNKNOWN_TOPIC_REPORT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (topic, topic_partition, record_offset) *
  FROM (SELECT * FROM title_records UNION ALL SELECT * FROM time_records UNION ALL SELECT * FROM stray_records)
)
SELECT topic, count(*) AS records, count(*) FILTER (WHERE payload IS NULL) AS null_payloads,
       min(record_ts) AS first_ts, max(record_ts) AS last_ts
FROM r WHERE topic NOT IN ('titles', 'times') GROUP BY topic
"""
