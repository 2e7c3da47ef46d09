"""Readers for topic tables and the commit log.

A topic table holds raw records as a consumer receives them. Readers apply the
declared envelope schema (no inference), so column pruning and filters reach
the Parquet scan. The same readers serve batch backfills and streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytime.schemas import COMMIT_LOG, ENVELOPE

TITLE_RECORDS = "title_records"
TIME_RECORDS = "time_records"
STRAY_RECORDS = "stray_records"
COMMITTED_OFFSETS = "committed_offsets"

# Columns that identify one record; rows equal in them are copies landed twice.
RECORD_ID = ["topic", "topic_partition", "record_offset"]


def table_path(tables_dir: str, table: str) -> str:
    return f"{tables_dir.rstrip('/')}/{table}.parquet"


def read_topic_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Read one topic table with the envelope schema, from its earliest record."""
    return spark.read.schema(ENVELOPE).parquet(table_path(tables_dir, table))


def read_topics(spark: SparkSession, tables_dir: str, tables: tuple[str, ...] = (TITLE_RECORDS, TIME_RECORDS)) -> DataFrame:
    """Read several topic tables as one envelope stream of records."""
    frames = [read_topic_table(spark, tables_dir, t) for t in tables]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def stream_topic_table(spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one topic table as a stream with the declared envelope schema.

    The table may be one file or a folder of part files. The pattern in the
    path makes both readable: a stream takes a plain path for a folder, and a
    name filter would apply to the part files. A stream started without a
    checkpoint begins at the earliest file.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{table_path(tables_dir, table)[:-1]}[t]")


def stream_landing_folder(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder that producers keep adding Parquet files of records to."""
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_commit_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(COMMIT_LOG).parquet(table_path(tables_dir, COMMITTED_OFFSETS))


def distinct_records(records: DataFrame) -> DataFrame:
    """Collapse rows landed twice into one.

    Rows equal in topic, partition and offset are whole copies, so a
    whole-row distinct removes exactly them; it runs as a hash aggregate with
    map-side combine, and distinct rows spread evenly over the shuffle.
    Callers project to the columns they need first, so only those columns
    move.
    """
    return records.distinct()


def key_text(col: str = "record_key"):
    """The incoming message key as UTF-8 text; null stays null."""
    return F.make_valid_utf8(F.col(col))


def kafka_envelope(records: DataFrame) -> DataFrame:
    """Project records from Spark's Kafka source onto the envelope columns."""
    return records.select(
        F.col("key").alias("record_key"),
        F.col("value").alias("payload"),
        "topic",
        F.col("partition").alias("topic_partition"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
    )


def read_kafka(spark: SparkSession, bootstrap_servers: str, topics: list[str], streaming: bool = True,
               options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to ``topics`` from the earliest offset when no position is saved.

    Needs the Spark Kafka connector on the classpath. A streaming query keeps
    its own offsets in its checkpoint; a batch read covers earliest to latest.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", "earliest"))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return kafka_envelope(reader.load())
