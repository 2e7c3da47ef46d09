"""A live table of every position's current title and all hours reported for it.

The query keeps one row of state for each id and writes, with every batch, the
full rows of the ids that changed. Rows are values, not differences, and each
batch has its own folder, so a batch that is repeated after a crash writes the
same again. From time to time the changes are folded into a new version of the
table with one row for each id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keytime.schemas import TIMES_TOPIC, TITLES_TOPIC
from keytime.streaming import jobs
from keytime.streaming.exact import typed_stream

FOLD_EVERY = 100  # batches
ROW = "id bigint, name string, role string, is_manager boolean, sum_hours decimal(38,0)"
VERSIONS = f"{ROW}, kind string, batch long"


def totals(titles: DataFrame, times: DataFrame) -> DataFrame:
    """The latest title and the total hours of each id that has a title."""
    order = F.struct("ts", "topic_partition", "record_offset", "name", "role", "is_manager")
    nothing = F.lit(None)
    rows = titles.where(F.col("id").isNotNull()).select("id", order.alias("title"), nothing.cast("decimal(20,0)").alias("hours"))
    rows = rows.unionByName(times.where(F.col("id").isNotNull()).select(
        "id", nothing.cast(rows.schema["title"].dataType).alias("title"), F.col("hours").cast("decimal(20,0)").alias("hours")))
    per_id = rows.groupBy("id").agg(F.max("title").alias("title"), F.sum("hours").alias("hours"))
    return per_id.where(F.col("title").isNotNull()).select(
        "id", "title.name", "title.role", "title.is_manager", F.coalesce("hours", F.lit(0)).cast("decimal(38,0)").alias("sum_hours"))


def current(spark: SparkSession, folder: str, whole_before: int | None = None) -> DataFrame:
    """The table with one row for each id; with ``whole_before`` made without the whole tables from that batch on."""
    rows = spark.read.schema(VERSIONS).parquet(folder)
    if whole_before is not None:
        rows = rows.where((F.col("kind") != "whole") | (F.col("batch") < whole_before))
    # Both columns are folder names, so this reads no more than the changes since the last whole table.
    whole = rows.where("kind = 'whole'").agg(F.max("batch")).first()[0]
    if whole is not None:
        rows = rows.where((F.col("batch") > whole) | ((F.col("batch") == whole) & (F.col("kind") == "whole")))
    values = [c for c in rows.columns if c not in ("id", "kind", "batch")]
    return rows.groupBy("id").agg(F.max_by(F.struct(*values), "batch").alias("last")).select("id", "last.*")


def start_totals(spark: SparkSession, typed_table: str, folder: str, checkpoint: str, available_now: bool = False,
                 fold_every: int = FOLD_EVERY) -> StreamingQuery:
    """Follow a typed table that ingest fills and keep the totals in ``folder`` up to date."""

    def write(changed: DataFrame, batch: int) -> None:
        target = f"{folder}/kind={{}}/batch={batch}"
        changed.write.mode("overwrite").parquet(target.format("changes"))
        if batch % fold_every == fold_every - 1:
            # A repeated batch replaces its whole table, so it must not read it.
            current(spark, folder, batch).write.mode("overwrite").parquet(target.format("whole"))

    rows = totals(typed_stream(spark, typed_table, TITLES_TOPIC), typed_stream(spark, typed_table, TIMES_TOPIC))
    writer = rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    with jobs.state_settings_while_starting(spark, spark.sparkContext.defaultParallelism):
        return writer.start()
