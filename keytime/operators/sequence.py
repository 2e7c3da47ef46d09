"""Ordered scans within groups, split into bounded chunks.

Questions such as "largest event time among earlier offsets of this
partition" or "the previous announcement of this id" are prefix scans over an
ordered group. A plain window over the group puts the whole group in one
task, and one Kafka partition or one busy id can hold a large share of all
records. Here every group is cut into chunks by a column that grows with the
order (an offset range, an hour of event time): the scan runs per (group, chunk) window, and
a small chunk-level pass carries the state of earlier chunks forward. Chunk
tables have one row per chunk, so the carry pass is small; with many groups it
still has too many rows to broadcast, so it is joined by a shuffle (``merge``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "_seq_rn"
_CHUNK = "_seq_chunk"


def offset_chunk(col: str = "record_offset", size: int = 1_000_000) -> Column:
    """Chunks of ``size`` consecutive offsets."""
    return F.floor(F.col(col) / F.lit(size))


def time_chunk(col: str = "ts", width_ms: int = 3_600_000) -> Column:
    """Chunks of ``width_ms`` of event time (one hour by default).

    Rows per chunk grow with the data rate, not with history length; an hour
    keeps even a busy id's chunk small while the carry pass over chunks stays
    at a few hundred rows per id for a month of history.
    """
    return F.floor(F.unix_millis(F.col(col)) / F.lit(width_ms))


def running_max_before(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the same group.

    Null for a group's first row. ``chunk`` must not decrease along ``order``.
    """
    c = df.withColumn(_CHUNK, chunk)
    within = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_seq_in", F.max(value).over(within))
    per_chunk = c.groupBy(*keys, _CHUNK).agg(F.max(value).alias("_seq_cmax"))
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.withColumn("_seq_carry", F.max("_seq_cmax").over(earlier)).drop("_seq_cmax")
    c = c.join(carry.hint("merge"), [*keys, _CHUNK], "left")
    return c.withColumn(out, F.greatest("_seq_in", "_seq_carry")).drop("_seq_in", "_seq_carry", _CHUNK)


def previous_row(df: DataFrame, keys: list[str], order: list[str], carry: list[str], chunk: Column, prefix: str = "previous_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the group.

    Also adds ``prefix + "exists"``, true when the row has a predecessor.
    ``chunk`` must not decrease along ``order``.
    """
    c = df.withColumn(_CHUNK, chunk)
    within = Window.partitionBy(*keys, _CHUNK).orderBy(*order)
    c = c.withColumn(_RN, F.row_number().over(within))
    for col in carry:
        c = c.withColumn(f"_seq_lag_{col}", F.lag(col).over(within))
    last = c.groupBy(*keys, _CHUNK).agg(
        F.max(F.struct(*[F.col(o) for o in order], *[F.col(x).alias(f"v_{x}") for x in carry])).alias("_seq_last"))
    chunks = Window.partitionBy(*keys).orderBy(_CHUNK)
    prev_last = last.withColumn("_seq_prev", F.lag("_seq_last").over(chunks)).drop("_seq_last")
    c = c.join(prev_last.hint("merge"), [*keys, _CHUNK], "left")
    first = F.col(_RN) == F.lit(1)
    for col in carry:
        c = c.withColumn(prefix + col, F.when(first, F.col("_seq_prev")[f"v_{col}"]).otherwise(F.col(f"_seq_lag_{col}")))
    c = c.withColumn(prefix + "exists", ~first | F.col("_seq_prev").isNotNull())
    return c.drop(_RN, _CHUNK, "_seq_prev", *[f"_seq_lag_{col}" for col in carry])


def running_count(df: DataFrame, keys: list[str], order: list[str], flag: str, chunk: Column, out: str) -> DataFrame:
    """Add ``out``: how many rows up to and including this one have ``flag`` true."""
    c = df.withColumn(_CHUNK, chunk)
    within = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    as_int = F.col(flag).cast("bigint")
    c = c.withColumn("_seq_in", F.sum(as_int).over(within))
    per_chunk = c.groupBy(*keys, _CHUNK).agg(F.sum(as_int).alias("_seq_csum"))
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.withColumn("_seq_carry", F.sum("_seq_csum").over(earlier)).drop("_seq_csum")
    c = c.join(carry.hint("merge"), [*keys, _CHUNK], "left")
    return c.withColumn(out, F.col("_seq_in") + F.coalesce("_seq_carry", F.lit(0))).drop("_seq_in", "_seq_carry", _CHUNK)
