"""Interval equi-join of two record streams by key and event time.

A left row ``l`` and a right row ``r`` match when their keys are equal and
not null, and ``l.t - W <= r.t <= l.t + W`` at millisecond precision, both
ends inclusive. The result is a bag: m left and n right rows of one key in
range give m x n rows.

Plan: both sides are keyed by ``(key, time bucket)`` with buckets of width
``B`` (``W`` by default). Each left row is copied to the few buckets its
window overlaps, each right row lands in exactly one bucket, so every pair
meets exactly once and the range test runs only inside a bucket. This turns a
long key history into many small join groups and spreads a busy key over its
buckets; adaptive execution splits any bucket that is still oversized. With
``W = 0`` the bucket is the millisecond itself, so the join is a plain
equi-join on ``(key, time)``. Both sides are whole topics, so both are
shuffled: neither is ever gathered in the driver to be broadcast.

A key known to be heavy (see :func:`heavy_keys`) is salted as well: its right
rows are spread over ``salts`` sub-buckets by a hash of the row, and its left
rows are copied once per sub-bucket, so one key holding a large share of the
right side is split across many tasks while every pair still meets exactly
once.

Outer and anti forms are built from the inner join plus an equi-join on the
left row's unique identity, never by probing a busy key on the build side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_L_MS = "_l_ms"
_R_MS = "_r_ms"
_BUCKET = "_bucket"
_SALT = "_salt"
_SALTS = "_salts"


def millis(col: str | Column) -> Column:
    """Event time in epoch milliseconds (sub-millisecond digits dropped)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.unix_millis(c)


def bucket_width(window_ms: int, bucket_ms: int | None = None) -> int:
    if bucket_ms is not None:
        if bucket_ms <= 0:
            raise ValueError("bucket width must be positive")
        return bucket_ms
    return max(window_ms, 1)


def interval_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    window_ms: int,
    bucket_ms: int | None = None,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Inner interval join; returns the columns of both sides.

    Column names of the two sides must be distinct. ``hot`` lists heavy keys
    and their salt counts (columns ``key`` and ``salts``, as returned by
    :func:`heavy_keys`); it is small by construction and is broadcast.
    """
    if window_ms < 0:
        raise ValueError("window must not be negative")
    width = bucket_width(window_ms, bucket_ms)
    lw = left.where(F.col(left_key).isNotNull()).withColumn(_L_MS, millis(left_time))
    rw = right.where(F.col(right_key).isNotNull()).withColumn(_R_MS, millis(right_time))

    if width == 1:
        lb = lw.withColumn(_BUCKET, F.col(_L_MS))
    else:
        first = F.floor((F.col(_L_MS) - F.lit(window_ms)) / F.lit(width))
        last = F.floor((F.col(_L_MS) + F.lit(window_ms)) / F.lit(width))
        lb = lw.withColumn(_BUCKET, F.explode(F.sequence(first, last)))
    rb = rw.withColumn(_BUCKET, F.floor(F.col(_R_MS) / F.lit(width)))
    if hot is not None:
        lb, rb = _salt(lb, rb, left_key, right_key, right.columns, hot)
    else:
        lb = lb.withColumn(_SALT, F.lit(0))
        rb = rb.withColumn(_SALT, F.lit(0))

    lb, rb = lb.alias("_l"), rb.alias("_r")

    def lc(c):
        return F.col(f"_l.`{c}`")

    def rc(c):
        return F.col(f"_r.`{c}`")

    cond = (
        (lc(left_key) == rc(right_key))
        & (lc(_BUCKET) == rc(_BUCKET))
        & (lc(_SALT) == rc(_SALT))
        & (rc(_R_MS) >= lc(_L_MS) - F.lit(window_ms))
        & (rc(_R_MS) <= lc(_L_MS) + F.lit(window_ms))
    )
    joined = lb.join(rb.hint("merge"), cond, "inner")
    return joined.select(*[lc(c).alias(c) for c in left.columns], *[rc(c).alias(c) for c in right.columns])


def _salt(lb: DataFrame, rb: DataFrame, left_key: str, right_key: str, right_cols: list[str], hot: DataFrame):
    """Spread heavy keys' right rows over sub-buckets; copy their left rows to each."""
    salts = F.broadcast(hot.select(F.col("key").cast("bigint").alias("_hot_key"), F.col("salts").cast("int").alias(_SALTS)))
    lb = lb.join(salts, F.col(left_key).cast("bigint") == F.col("_hot_key"), "left").drop("_hot_key")
    lb = lb.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1))).drop(_SALTS)
    rb = rb.join(salts, F.col(right_key).cast("bigint") == F.col("_hot_key"), "left").drop("_hot_key")
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in right_cols]), F.coalesce(F.col(_SALTS), F.lit(1)).cast("bigint"))
    rb = rb.withColumn(_SALT, spread.cast("int")).drop(_SALTS)
    return lb, rb


def heavy_keys(df: DataFrame, key: str, min_share: float = 0.001, max_salts: int = 64,
               tracked: int = 10_000) -> DataFrame:
    """Keys holding at least ``min_share`` of the non-null rows, with a salt count for each.

    Found with a frequent-items sketch in one partial aggregation; the result
    has at most ``1 / min_share`` rows (the sketch reports no more), so it is
    safe to broadcast. A key gets enough salts that each sub-bucket holds
    about ``min_share`` of the rows, up to ``max_salts``.
    """
    limit = int(1 / min_share)
    summary = df.where(F.col(key).isNotNull()).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(`{key}`, {limit}, {max(tracked, 4 * limit)})").alias("_top"),
    )
    items = summary.select("_n", F.explode("_top").alias("_item")).select(
        F.col("_item.item").alias("key"), F.col("_item.count").alias("_count"), "_n")
    heavy = items.where(F.col("_count") >= F.col("_n") * F.lit(min_share))
    return heavy.select(
        "key",
        F.least(F.lit(max_salts), F.ceil(F.col("_count") / (F.col("_n") * F.lit(min_share)))).cast("int").alias("salts"),
    )


def interval_left_outer_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_id: list[str],
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    window_ms: int,
    bucket_ms: int | None = None,
) -> DataFrame:
    """Every matched pair, plus each left row without a partner (right columns null).

    ``left_id`` must identify a left row uniquely.
    """
    pairs = interval_join(
        left, right, left_key=left_key, right_key=right_key,
        left_time=left_time, right_time=right_time, window_ms=window_ms, bucket_ms=bucket_ms,
    )
    lonely = unmatched(left, pairs, left_id)
    for field in right.schema.fields:
        lonely = lonely.withColumn(field.name, F.lit(None).cast(field.dataType))
    return pairs.unionByName(lonely)


def unmatched(rows: DataFrame, pairs: DataFrame, row_id: list[str]) -> DataFrame:
    """Rows of ``rows`` whose identity does not occur in ``pairs``.

    The anti-join runs on the unique row identity, so no key is hot.
    """
    matched = pairs.select(*row_id).distinct()
    return rows.join(matched.hint("merge"), on=row_id, how="left_anti")
