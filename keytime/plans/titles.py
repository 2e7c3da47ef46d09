"""Title history: current state, changes, validity intervals and as-of lookups.

Titles are events: one position id is announced many times and its role or
manager flag may change. An id's announcements are ordered by event time,
then partition, then offset. Ordered scans run per (id, hour) chunk with a
small carry pass between hours (:mod:`keytime.operators.sequence`), so an id
with a long or busy history never lands in one task. Versions and hours grow
with the topics, so they are joined by a shuffle (``merge``), not broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytime.operators.sequence import time_chunk, previous_row, running_count
from keytime.functions.encode import utc_day
from keytime.plans import feeds
from keytime.session import work_dir

ORDER = ["ts", "topic_partition", "record_offset"]


def announcements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded titles with a non-null id."""
    return feeds.titles(spark, tables_dir).where(F.col("id").isNotNull())


def latest_per_id(titles: DataFrame) -> DataFrame:
    """The last announcement of each id and how many it has, as one partial aggregate."""
    last = F.max(F.struct(*[F.col(c) for c in ORDER], "name", "role", "is_manager")).alias("last")
    return titles.groupBy("id").agg(last, F.count(F.lit(1)).alias("announcements")).select(
        "id", "last.name", "last.role", "last.is_manager", "last.ts", "last.topic_partition", "last.record_offset",
        "announcements",
    )


def upsert_snapshot(spark: SparkSession, current_folder: str | None, new: DataFrame, target_folder: str) -> DataFrame:
    """Merge announcements into the current-state table and write the result.

    The latest announcement of an id replaces its stored row; counts add up.
    ``merged_to`` holds the highest offset merged for each id and partition.
    Partitions are read in offset order, so an announcement up to that offset
    is in the table already: merging a batch again changes nothing. The merged
    table is written to ``target_folder`` as a new version, so readers of the
    old one are never disturbed.
    """
    order = F.struct(*ORDER, "name", "role", "is_manager").alias("last")
    position = F.struct("topic_partition", "record_offset")
    rows = new.select("id", order, position.alias("position"), F.lit(1).cast("bigint").alias("announcements"))
    if current_folder is not None:
        current = spark.read.parquet(current_folder)
        fresh = F.coalesce(F.col("position.record_offset") > F.try_element_at("merged_to", F.col("position.topic_partition")), F.lit(True))
        rows = rows.join(current.select("id", "merged_to"), "id", "left").where(fresh).drop("merged_to")
        merged = F.transform(F.map_entries("merged_to"), lambda e: F.struct(e["key"].alias("topic_partition"), e["value"].alias("record_offset")))
        # The count goes with the first position alone.
        stored = current.select("id", order, "announcements", F.posexplode(merged).alias("at", "position"))
        rows = rows.unionByName(stored.withColumn("announcements", F.when(F.col("at") == 0, F.col("announcements")).otherwise(0)).drop("at"))
    per_partition = rows.groupBy("id", "position.topic_partition").agg(
        F.max("last").alias("last"), F.max("position.record_offset").alias("merged_to"), F.sum("announcements").alias("announcements"))
    by_id = per_partition.groupBy("id").agg(
        F.max("last").alias("last"), F.sum("announcements").alias("announcements"),
        F.map_from_entries(F.collect_list(F.struct("topic_partition", "merged_to"))).alias("merged_to"),
    ).select("id", "last.name", "last.role", "last.is_manager", "last.ts", "last.topic_partition", "last.record_offset",
             "announcements", "merged_to")
    by_id.write.parquet(target_folder)
    return spark.read.parquet(target_folder)


def title_snapshot(spark: SparkSession, tables_dir: str, current_folder: str | None = None) -> DataFrame:
    """Current title of every position id: the latest announcement wins.

    Merges into the state table in ``current_folder``, if given, and writes the next version of it.
    """
    folder = work_dir(spark, "title_snapshot")
    return upsert_snapshot(spark, current_folder, announcements(spark, tables_dir), f"{folder}/state").drop("merged_to")


def title_role_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announcements whose role or manager flag differs from the id's previous announcement."""
    r = previous_row(announcements(spark, tables_dir), ["id"], ORDER, ["role", "is_manager"], time_chunk())
    changed = ~F.col("role").eqNullSafe(F.col("previous_role")) | ~F.col("is_manager").eqNullSafe(F.col("previous_is_manager"))
    return r.where(F.col("previous_exists") & changed).select(
        "id", "ts", "topic_partition", "record_offset", "previous_role", "role", "previous_is_manager", "is_manager")


def history(titles: DataFrame) -> DataFrame:
    """Validity intervals: one version per run of identical announcements of an id."""
    r = previous_row(titles, ["id"], ORDER, ["name", "role", "is_manager"], time_chunk())
    same = (
        F.col("name").eqNullSafe(F.col("previous_name"))
        & F.col("role").eqNullSafe(F.col("previous_role"))
        & F.col("is_manager").eqNullSafe(F.col("previous_is_manager"))
    )
    r = r.withColumn("starts", ~F.col("previous_exists") | ~same)
    r = running_count(r, ["id"], ORDER, "starts", time_chunk(), "version")
    versions = r.groupBy("id", "version").agg(
        F.min(F.struct(*[F.col(c) for c in ORDER], "name", "role", "is_manager")).alias("first"),
        F.count(F.lit(1)).alias("announcements"),
    ).select("id", F.col("version").cast("int").alias("version"), "first.name", "first.role", "first.is_manager",
             F.col("first.ts").alias("valid_from"), "announcements")
    nxt = versions.select("id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(nxt.hint("merge"), ["id", "version"], "left").select(
        "id", "version", "name", "role", "is_manager", "valid_from", "valid_to", "announcements")


def title_history_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each position's title, written as a history table."""
    folder = work_dir(spark, "title_history_intervals")
    history(announcements(spark, tables_dir)).write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def headcount_by_role(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positions, managers and unknown-manager positions per current role."""
    snap = latest_per_id(announcements(spark, tables_dir))
    return snap.groupBy("role").agg(
        F.count(F.lit(1)).alias("positions"),
        F.count_if(F.col("is_manager") == F.lit(True)).alias("managers"),
        F.count_if(F.col("is_manager").isNull()).alias("unknown_manager"),
    )


def times_with_title_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each work-time report with the title its id had at that moment.

    An as-of join done as a merge of both feeds: titles and times of one id
    are ordered together by time (a title before a time at the same
    instant), and each time takes the latest title before it. The ordered
    scan runs per (id, hour) chunk with a carry between hours, so a busy id
    is spread over its hours; every time appears exactly once.
    """
    titles = announcements(spark, tables_dir).select(
        "id", "ts", F.lit(0).alias("kind"), "topic_partition", "record_offset",
        F.struct("name", "role", "is_manager", F.col("ts").alias("title_ts")).alias("title"),
        F.lit(None).cast("bigint").alias("hours"))
    times = feeds.times(spark, tables_dir)
    keyed_times = times.where(F.col("title_id").isNotNull()).select(
        F.col("title_id").alias("id"), "ts", F.lit(1).alias("kind"), "topic_partition", "record_offset",
        F.lit(None).cast(titles.schema["title"].dataType).alias("title"), "hours")
    merged = titles.unionByName(keyed_times)
    carried = _last_title(merged)
    matched = carried.where(F.col("kind") == 1).select(
        "topic_partition", "record_offset", "ts", F.col("id").alias("title_id"), "hours",
        "as_of.name", "as_of.role", "as_of.is_manager", "as_of.title_ts")
    orphans = times.where(F.col("title_id").isNull()).select(
        "topic_partition", "record_offset", "ts", "title_id", "hours",
        F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("role"),
        F.lit(None).cast("boolean").alias("is_manager"), F.lit(None).cast("timestamp").alias("title_ts"))
    return matched.unionByName(orphans)


def _last_title(merged: DataFrame) -> DataFrame:
    """Carry the latest non-null ``title`` forward in (ts, kind, partition, offset) order per id."""
    order = ["ts", "kind", "topic_partition", "record_offset"]
    c = merged.withColumn("_hour", time_chunk())
    within = Window.partitionBy("id", "_hour").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    c = c.withColumn("_in", F.last("title", ignorenulls=True).over(within))
    # The last title of each (id, hour); one row per hour, so the carry pass is small.
    per_hour = c.where(F.col("kind") == 0).groupBy("id", "_hour").agg(
        F.max(F.struct(*[F.col(o) for o in order], "title")).alias("_hlast"))
    hour_list = c.select("id", "_hour").distinct()
    marks = hour_list.join(per_hour.select("id", "_hour", F.col("_hlast.title").alias("_t")).hint("merge"), ["id", "_hour"], "left")
    earlier = Window.partitionBy("id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carry = marks.withColumn("_carry", F.last("_t", ignorenulls=True).over(earlier)).select("id", "_hour", "_carry")
    c = c.join(carry.hint("merge"), ["id", "_hour"], "left")
    return c.withColumn("as_of", F.coalesce("_in", "_carry")).drop("_in", "_carry", "_hour")


def hours_per_title_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-time reports and their total hours while each version of a title was valid.

    A report counts for the last version that began at or before it, so never
    twice; a version that ended as it began has none. Every version has a row.
    """
    versions = title_history_intervals(spark, tables_dir)
    starts = versions.select(
        "id", F.col("valid_from").alias("ts"), F.lit(0).alias("kind"), F.lit(0).alias("topic_partition"),
        F.col("version").cast("bigint").alias("record_offset"), F.struct("version").alias("title"),
        F.lit(None).cast("bigint").alias("hours"))
    times = feeds.times(spark, tables_dir).where(F.col("title_id").isNotNull()).select(
        F.col("title_id").alias("id"), "ts", F.lit(1).alias("kind"), "topic_partition", "record_offset",
        F.lit(None).cast(starts.schema["title"].dataType).alias("title"), "hours")
    reported = _last_title(starts.unionByName(times)).where((F.col("kind") == 1) & F.col("as_of").isNotNull())
    totals = reported.groupBy("id", F.col("as_of.version").alias("version")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("hours").cast("decimal(20,0)")).alias("hours"))
    return versions.join(totals.hint("merge"), ["id", "version"], "left").select(
        "id", "version", "name", "role", "is_manager", "valid_from", "valid_to",
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("hours", F.lit(0)).cast("decimal(38,0)").alias("hours"))


def hours_by_role_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reported hours per role, each report counted under the title its id had at that moment.

    Built on the as-of enrichment, so a position that changes role is
    counted under the old role before the change and the new one after.
    Reports whose id has no earlier announcement are grouped under a null
    role. One row per role (exact text, null its own group) and UTC day:
    reports, hours (sum of non-null hours, null beyond 64 bits), positions (distinct ids).
    """
    enriched = times_with_title_as_of(spark, tables_dir).where(F.col("title_id").isNotNull())
    return enriched.groupBy("role", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.coalesce(F.sum(F.col("hours").cast("decimal(20,0)")), F.lit(0)).try_cast("bigint").alias("hours"),
        F.countDistinct("title_id").alias("positions"),
    )
