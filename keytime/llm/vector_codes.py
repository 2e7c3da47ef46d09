"""Vectors as short codes: one byte for each part of a vector.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in that part's codebook. Codebooks are trained on all
vectors in a fixed number of rounds.

The nearest entry is found by slices and bitmasks. The coordinates of the
entries are sorted in every dimension, and each place in that order carries
the set of entries before it as a 64-bit mask. The distance to a guessed entry
is the initial radius; it selects a range of places in each dimension. The
masks of these ranges, ANDed, leave every entry that can be as near as the
guess and few others, which are compared exactly.

All arithmetic is in whole numbers, so codes do not depend on how rows are
split or added up. Vectors that are null or hold a null, NaN or infinite
component are dropped, and so are those of another length than the first one
(that of the smallest id). Repeated rows and ids are coded like any others; an
empty table has no codebooks and no codes. Components must be below 2^20 in
size, so that squared distances fit into 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from keytime.llm.tables import read, written

PARTS = 16
ENTRIES = 64  # at most: one bit of a mask for each
ROUNDS = 2
SCALE = 256
SALTS = 32


class SliceIndex:
    """Exact nearest-entry search in one codebook of up to 64 entries (rows of whole numbers)."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, self.order, axis=1)
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        none = np.zeros((len(bits), 1), np.uint64)
        self.before = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=1)], axis=1)

    def _distance(self, x: np.ndarray, entry: np.ndarray) -> np.ndarray:
        return ((x - self.entries[entry]) ** 2).sum(axis=1)

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """For each row a mask of entries that holds all nearest ones."""
        near = None
        for order, coordinates, own in zip(self.order, self.sorted, x.T, strict=True):
            guess = order[np.minimum(np.searchsorted(coordinates, own), len(order) - 1)]
            found = self._distance(x, guess)
            near = found if near is None else np.minimum(near, found)
        radius = np.sqrt(near).astype(np.int64) + 1
        mask = np.full(len(x), ~np.uint64(0))
        for before, coordinates, own in zip(self.before, self.sorted, x.T, strict=True):
            low = np.searchsorted(coordinates, own - radius, "left")
            high = np.searchsorted(coordinates, own + radius, "right")
            mask &= before[high] & ~before[low]
        return mask

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry of each row, the lowest of equal ones, and its squared distance."""
        code, least = np.zeros(len(x), np.int64), np.full(len(x), np.iinfo(np.int64).max)
        rows, mask = np.arange(len(x)), self.candidates(x)
        while len(rows):
            lowest = mask & (~mask + np.uint64(1))
            entry = np.log2(lowest.astype(np.float64)).astype(np.int64)
            distance = self._distance(x[rows], entry)
            better = distance < least[rows]
            code[rows[better]], least[rows[better]] = entry[better], distance[better]
            mask ^= lowest
            rows, mask = rows[mask != 0], mask[mask != 0]
        return code, least


def whole_numbers(column: pa.ListArray, length: int) -> np.ndarray:
    """The vectors as rows of floor(256 * x)."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(values * SCALE).astype(np.int64).reshape(-1, length)


def usable(vectors: DataFrame, vector: str = "embedding", id_column: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """The rows that can be coded, and the vectors of the smallest ids as whole numbers."""
    infinite = [F.lit(float("inf")), F.lit(float("-inf"))]
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | x.isin(*infinite))
    kept = vectors.where(F.col(vector).isNotNull() & ~bad)
    first = [r[0] for r in kept.orderBy(id_column, vector).select(vector).limit(ENTRIES).collect()]
    length = len(first[0]) if first else 0
    if length % PARTS:
        raise ValueError(f"vectors of {length} components have no {PARTS} equal parts")
    first = [v for v in first if len(v) == length]
    start = np.floor(np.array(first, np.float64).reshape(len(first), length) * SCALE).astype(np.int64)
    return kept.where(F.size(vector) == length), start


def by_part(x: np.ndarray) -> np.ndarray:
    """Rows of vectors as (part, row, position within the part)."""
    return x.reshape(len(x), PARTS, -1).transpose(1, 0, 2)


def _improved(vectors: DataFrame, codebooks: np.ndarray, vector: str) -> np.ndarray:
    """Codebooks whose entries are the floored means of the parts nearest to them; unused entries stay.

    Each task adds up its own rows, so that only one row for each entry and
    component leaves it.
    """
    shape = codebooks.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [SliceIndex(c) for c in codebooks]
        total, n = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            for part, own in enumerate(by_part(whole_numbers(batch.column(vector), shape[0] * shape[2]))):
                code, _ = search[part].nearest(own)
                np.add.at(total[part], code, own)
                n[part] += np.bincount(code, minlength=shape[1])
        at = np.arange(total.size)
        used = np.repeat(n.ravel(), shape[2]) > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(at[used]), pa.array(total.ravel()[used]), pa.array(np.repeat(n.ravel(), shape[2])[used])], names=["at", "total", "n"])

    sums = vectors.select(vector).mapInArrow(run, "at long, total long, n long").groupBy("at").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    better = codebooks.copy().ravel()
    for row in sums.collect():  # at most one row for each number in the codebooks
        better[row["at"]] = int(row["total"]) // row["n"]
    return better.reshape(shape)


def trained(vectors: DataFrame, start: np.ndarray, vector: str = "embedding", rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position within the part) after ``rounds`` over all vectors."""
    codebooks = by_part(start)
    for _ in range(rounds):
        codebooks = _improved(vectors, codebooks, vector)
    return codebooks


def encoded(vectors: DataFrame, codebooks: np.ndarray, vector: str = "embedding") -> DataFrame:
    """Replace the vector by ``code`` (two hex digits for each part) and ``error`` (sum of squared distances).

    Columns of these names that the table already has are replaced, others stay.
    """
    kept = [c for c in vectors.columns if c not in (vector, "code", "error")]
    digits = np.array([f"{i:02x}" for i in range(ENTRIES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [SliceIndex(c) for c in codebooks]
        for batch in batches:
            x = by_part(whole_numbers(batch.column(vector), codebooks.shape[0] * codebooks.shape[2]))
            found = [s.nearest(own) for s, own in zip(search, x, strict=True)]
            code = ["".join(row) for row in digits[np.stack([c for c, _ in found], axis=1)]]
            error = np.sum([e for _, e in found], axis=0)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(code, pa.string()), pa.array(error)], names=[*kept, "code", "error"])

    schema = StructType([vectors.schema[c] for c in kept]).add("code", StringType()).add("error", LongType())
    return vectors.select(*kept, vector).mapInArrow(run, schema)


def with_group_error(codes: DataFrame, group: str) -> DataFrame:
    """Add ``label_error``, the errors summed over all rows with the same ``group`` (nulls together).

    The sums meet the rows on the group and a salt, so that a group with a
    large share of the rows is spread over tasks.
    """
    salt = F.pmod(F.hash("code", "error"), F.lit(SALTS))
    totals = codes.groupBy(F.col(group).alias("_group")).agg(F.sum("error").alias("label_error"))
    totals = totals.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = F.col(group).eqNullSafe(F.col("_group")) & (salt == F.col("_salt"))
    return codes.drop("label_error").join(totals, same).drop("_group", "_salt")


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable embedding, its error, that of its label, and a digest of the codebooks."""
    vectors, start = usable(read(spark, tables_dir, "embeddings", "vec_id", "embedding", "label"))
    codebooks = trained(vectors, start) if len(start) else start
    codes = encoded(vectors, codebooks) if len(start) else vectors.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return with_group_error(written(codes, "vector-codes"), "label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
