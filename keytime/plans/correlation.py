"""Correlation of title announcements with work-time reports.

Titles and work times are matched by id within an event-time window W (see
:mod:`keytime.operators.interval_join`). The typed form keeps both records'
fields; the published form is the joined record as JSON under its key.

Windows: ``EXACT_MS`` (0 ms, the job as configured: same millisecond only),
``SEVEN_SECONDS_MS`` and ``SEVEN_DAYS_MS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytime.functions.encode import title_time_json, utc_day
from keytime.operators.interval_join import interval_join, interval_left_outer_join, unmatched
from keytime.operators.time_windows import at_moment, moments, nearest, totals_within
from keytime.plans import feeds

DAY_MS = 24 * 3600 * 1000
EXACT_MS = 0
SEVEN_SECONDS_MS = 7_000
SEVEN_DAYS_MS = 7 * DAY_MS

PAIR_COLUMNS = [
    "title_partition", "title_offset", "time_partition", "time_offset",
    "id", "name", "role", "is_manager", "hours", "title_ts", "time_ts",
]
TITLE_ID = ["title_partition", "title_offset"]


def _title_side(titles: DataFrame) -> DataFrame:
    return titles.select(
        F.col("topic_partition").alias("title_partition"), F.col("record_offset").alias("title_offset"),
        F.col("ts").alias("title_ts"), "id", "name", "role", "is_manager",
    )


def _time_side(times: DataFrame) -> DataFrame:
    return times.select(
        F.col("topic_partition").alias("time_partition"), F.col("record_offset").alias("time_offset"),
        F.col("ts").alias("time_ts"), "title_id", "hours",
    )


def typed_pairs(titles: DataFrame, times: DataFrame, window_ms: int, bucket_ms: int | None = None,
                hot: DataFrame | None = None) -> DataFrame:
    """One row per (title, time) pair of equal non-null id within ``window_ms``.

    ``hot`` (from :func:`keytime.operators.interval_join.heavy_keys` over the
    times) salts ids that hold a large share of the work-time reports.
    """
    pairs = interval_join(
        _title_side(titles), _time_side(times),
        left_key="id", right_key="title_id", left_time="title_ts", right_time="time_ts",
        window_ms=window_ms, bucket_ms=bucket_ms, hot=hot,
    )
    return pairs.select(*PAIR_COLUMNS)


def typed_pairs_with_lonely_titles(titles: DataFrame, times: DataFrame, window_ms: int) -> DataFrame:
    """Matched pairs plus every title without a time (time columns null)."""
    joined = interval_left_outer_join(
        _title_side(titles), _time_side(times), left_id=TITLE_ID,
        left_key="id", right_key="title_id", left_time="title_ts", right_time="time_ts",
        window_ms=window_ms,
    )
    return joined.select(*PAIR_COLUMNS)


def published(pairs: DataFrame) -> DataFrame:
    """The published form of matched pairs: key, JSON value, later record time.

    Only the title's id and name are carried; role, isManager and sumHours
    are written as JSON null, as the output record of the job defines.
    """
    return pairs.select(
        F.col("id").cast("string").alias("key"),
        title_time_json("id", "name").alias("value"),
        F.greatest("title_ts", "time_ts").alias("ts"),
    )


def hours_records(pairs: DataFrame) -> DataFrame:
    """Pairs carrying the one matched time's hours as ``sum_hours``."""
    return pairs.select(
        "title_partition", "title_offset", "time_partition", "time_offset", "id", "name",
        F.lit(None).cast("string").alias("role"), F.lit(None).cast("boolean").alias("is_manager"),
        F.col("hours").alias("sum_hours"), F.greatest("title_ts", "time_ts").alias("ts"),
    )


# ---- typed interval joins -------------------------------------------------

def window_join(spark: SparkSession, tables_dir: str, window_ms: int) -> DataFrame:
    return typed_pairs(feeds.titles(spark, tables_dir), feeds.times(spark, tables_dir), window_ms)


def window_join_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pairs of titles and times of one id at the same millisecond."""
    return window_join(spark, tables_dir, EXACT_MS)


def window_join_7s(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pairs of titles and times of one id at most seven seconds apart."""
    return window_join(spark, tables_dir, SEVEN_SECONDS_MS)


def window_join_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pairs of titles and times of one id at most seven days apart."""
    return window_join(spark, tables_dir, SEVEN_DAYS_MS)


def window_join_left_outer_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day pairs plus every title with no time, for coverage reports."""
    return typed_pairs_with_lonely_titles(feeds.titles(spark, tables_dir), feeds.times(spark, tables_dir), SEVEN_DAYS_MS)


def project_title_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-instant pairs projected to the output record type, unencoded.

    id and name come from the title; role, is_manager and sum_hours are
    always null, as the job's joiner sets only the first two.
    """
    pairs = window_join(spark, tables_dir, EXACT_MS)
    return pairs.select(
        F.col("id").cast("string").alias("key"), "id", "name",
        F.lit(None).cast("string").alias("role"), F.lit(None).cast("boolean").alias("is_manager"),
        F.lit(None).cast("bigint").alias("sum_hours"), F.greatest("title_ts", "time_ts").alias("ts"),
    )


# ---- carried hours (times joined to titles in the same window) ------------

def window_join_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact-instant pairs with that one time record's hours as ``sum_hours``."""
    return hours_records(window_join(spark, tables_dir, EXACT_MS))


def window_join_hours_outer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Like :func:`window_join_hours`, plus each title without a time, with 0 hours.

    A matched time whose hours are null keeps null; only titles with no
    partner get 0.
    """
    titles = feeds.titles(spark, tables_dir)
    pairs = typed_pairs(titles, feeds.times(spark, tables_dir), EXACT_MS)
    lonely = unmatched(_title_side(titles), pairs, TITLE_ID).select(
        "title_partition", "title_offset",
        F.lit(None).cast("int").alias("time_partition"), F.lit(None).cast("bigint").alias("time_offset"),
        "id", "name", F.lit(None).cast("string").alias("role"), F.lit(None).cast("boolean").alias("is_manager"),
        F.lit(0).cast("bigint").alias("sum_hours"), F.col("title_ts").alias("ts"),
    )
    return hours_records(pairs).unionByName(lonely)


# ---- coverage and totals --------------------------------------------------

def with_times_around(titles: DataFrame, times: DataFrame, window_ms: int) -> DataFrame:
    """Titles with the number of times within ``window_ms`` and their total hours, found without building pairs."""
    found = totals_within(moments(titles, "id", "ts"), times, "title_id", "ts", window_ms, window_ms,
                          {"times": F.lit(1), "sum_hours": F.col("hours")})
    return at_moment(titles, "id", "ts", found).withColumns({
        c: F.coalesce(c, F.lit(0)).cast("decimal(38,0)") for c in ("times", "sum_hours")})


def unmatched_titles_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title announcements with no work time of their id within seven days."""
    return with_times_around(feeds.titles(spark, tables_dir), feeds.times(spark, tables_dir), SEVEN_DAYS_MS).where("times = 0").select(
        "topic_partition", "record_offset", "ts", "id", "name")


def unmatched_times_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Work-time reports with no title announcement of their id within seven days."""
    times = feeds.times(spark, tables_dir)
    found = totals_within(moments(times, "title_id", "ts"), feeds.titles(spark, tables_dir), "id", "ts",
                          SEVEN_DAYS_MS, SEVEN_DAYS_MS, {"titles": F.lit(1)})
    return at_moment(times, "title_id", "ts", found).where(F.coalesce("titles", F.lit(0)) == 0).select(
        "topic_partition", "record_offset", "ts", "title_id", "hours")


def title_hours_sum_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title announcement: matching time records and their total hours within seven days.

    A total beyond 64 bits is null.
    """
    titles = with_times_around(feeds.titles(spark, tables_dir), feeds.times(spark, tables_dir), SEVEN_DAYS_MS)
    return titles.select("topic_partition", "record_offset", "ts", "id", "name",
                         F.col("times").cast("bigint").alias("times"), F.col("sum_hours").try_cast("bigint").alias("sum_hours"))


def busy_join_keys(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k ids producing the most seven-day pairs, with their title and time counts.

    Each title counts the times around it, so no pair is built. Only the top k
    rows are ranked in one task, which is a bounded report by design.
    """
    times = feeds.times(spark, tables_dir)
    titles = with_times_around(feeds.titles(spark, tables_dir), times, SEVEN_DAYS_MS)
    per_id = titles.where("times > 0 or id is not null").groupBy("id").agg(
        F.count(F.lit(1)).alias("titles"), F.sum("times").cast("bigint").alias("pairs")).where("pairs > 0")
    top = per_id.orderBy(F.desc("pairs"), F.asc("id")).limit(k)
    time_counts = times.where(F.col("title_id").isNotNull()).groupBy(F.col("title_id").alias("id")).agg(
        F.count(F.lit(1)).alias("times"))
    w = Window.orderBy(F.desc("pairs"), F.asc("id"))
    return F.broadcast(top).join(time_counts, "id").select(F.row_number().over(w).cast("int").alias("rank"), "id", "titles", "times", "pairs")


def nearest_time_per_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every title announcement the closest work time of its id, before or after, and how far away it is.

    Of two equally far the earlier one is taken, then the one first in its
    topic. Titles without an id or without any times have nulls.
    """
    titles = feeds.titles(spark, tables_dir)
    found = nearest(moments(titles, "id", "ts"), feeds.times(spark, tables_dir), "title_id", "ts", ["topic_partition", "record_offset", "ts"])
    time = F.col("nearest")
    return at_moment(titles, "id", "ts", found).select(
        "topic_partition", "record_offset", "ts", "id",
        time["topic_partition"].alias("time_partition"), time["record_offset"].alias("time_offset"), time["ts"].alias("time_ts"),
        (time["_at"] - F.unix_millis("ts")).alias("gap_ms"))


def peak_hours_7d(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every id the seven days with the most reported hours, of equal ones the earliest.

    Every report ends one period: itself and all reports of its id up to seven
    days before it.
    """
    times = feeds.times(spark, tables_dir)
    periods = totals_within(moments(times, "title_id", "ts"), times, "title_id", "ts", SEVEN_DAYS_MS, 0,
                            {"hours": F.col("hours"), "records": F.lit(1)})
    peak = F.max(F.struct("hours", (-F.col("_ms")).alias("before"), "records")).alias("peak")
    return periods.groupBy(F.col("_key").alias("title_id")).agg(peak).select(
        "title_id", F.timestamp_millis(-F.col("peak.before")).alias("period_end"), "peak.hours",
        F.col("peak.records").cast("bigint").alias("records"))


def join_state_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and times of each id that a seven-day streaming join holds at the end of each day.

    A record is held on its own day and for as many days after it as the window
    is wide. Days after the last record of either topic are left out.
    """
    daily = lambda df, key, kind: df.where(F.col(key).isNotNull()).select(
        F.col(key).alias("id"), utc_day("ts").alias("day"), F.lit(kind == "titles").cast("int").alias("titles"),
        F.lit(kind == "times").cast("int").alias("times"))
    rows = daily(feeds.titles(spark, tables_dir), "id", "titles").unionByName(daily(feeds.times(spark, tables_dir), "title_id", "times"))
    counts = rows.groupBy("id", "day").agg(F.sum("titles").alias("titles"), F.sum("times").alias("times"))
    held = counts.select("id", F.explode(F.sequence("day", F.date_add("day", SEVEN_DAYS_MS // DAY_MS))).alias("day"), "titles", "times")
    last = rows.agg(F.max("day").alias("last_day"))
    return held.join(F.broadcast(last), F.col("day") <= F.col("last_day")).groupBy("id", "day").agg(
        F.sum("titles").alias("titles"), F.sum("times").alias("times"))


def null_key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null-id titles and null-id times at the same millisecond.

    These would meet under the text key ``null``; the typed join never pairs
    them. The equi-join on the millisecond spreads them by time.
    """
    t = feeds.titles(spark, tables_dir).where(F.col("id").isNull()).select(
        F.col("topic_partition").alias("title_partition"), F.col("record_offset").alias("title_offset"),
        F.unix_millis("ts").alias("ms"), F.col("ts"))
    w = feeds.times(spark, tables_dir).where(F.col("title_id").isNull()).select(
        F.col("topic_partition").alias("time_partition"), F.col("record_offset").alias("time_offset"),
        F.unix_millis("ts").alias("ms"))
    return t.join(w.hint("merge"), "ms").select("title_partition", "title_offset", "time_partition", "time_offset", "ts")


def orphan_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that receive work times but are never announced by any title."""
    times = feeds.times(spark, tables_dir).where(F.col("title_id").isNotNull())
    per_id = times.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    announced = feeds.titles(spark, tables_dir).where(F.col("id").isNotNull()).select(
        F.col("id").alias("title_id")).distinct()
    return per_id.join(announced.hint("merge"), "title_id", "left_anti")


def hours_per_id_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily reported hours per position id; a total beyond 64 bits is null."""
    times = feeds.times(spark, tables_dir).where(F.col("title_id").isNotNull())
    return times.groupBy("title_id", utc_day("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(F.col("hours").cast("decimal(20,0)")), F.lit(0)).try_cast("bigint").alias("hours"),
        F.count_if(F.col("hours").isNull()).alias("null_hours"),
    )
