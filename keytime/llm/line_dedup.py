"""Removal of lines that many documents repeat.

The exact record is a table of references (line key, doc_id). From it follow
the repeated keys and, for each, the last document, which keeps its lines.
Cuckoo filters, one for each shard of the key space, say of most lines without
any join that they are not repeated; only the rest is compared exactly.
Adding documents adds references and enters new keys into the filters, taking
documents away removes them again, so every step can be undone.

A line's key ignores white space at both ends and the case of A-Z. Keys under
20 code points never count. Rows with one doc_id are one document; null ids
are one document that comes before all others. Null texts have one empty line
and stay null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keytime.llm.tables import read, text_of

LEAST_LENGTH = 20
LEAST_DOCUMENTS = 3
SHARD_KEYS = 100_000
FILTER_BYTES = 64 * 2**20  # filters are broadcast up to this size in all
LEAST_ID = -(2**63)
FILTERS = "shard int, slots binary, spare binary"


class CuckooFilter:
    """Approximate set of 16-byte keys with deletion: 16-bit marks, four to a bucket, two buckets for each key.

    Marks that find no place go to a spare list, so an insertion never fails
    and no key that was entered is ever missed.
    """

    def __init__(self, slots: np.ndarray, spare: list[tuple[int, int]] | None = None):
        self.slots, self.spare = slots, spare or []

    @classmethod
    def for_keys(cls, n: int) -> CuckooFilter:
        return cls(np.zeros((1 << max(2, int(n / 3).bit_length()), 4), np.uint16))

    @classmethod
    def load(cls, slots: bytes, spare: bytes) -> CuckooFilter:
        return cls(np.frombuffer(slots, np.uint16).reshape(-1, 4).copy(), list(map(tuple, np.frombuffer(spare, np.int64).reshape(-1, 2).tolist())))

    def dump(self) -> tuple[bytes, bytes]:
        return self.slots.tobytes(), np.array(self.spare, np.int64).tobytes()

    def _other(self, bucket, mark):
        return bucket ^ (mark * 0x5BD1) & (len(self.slots) - 1)

    def _at(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First bucket and mark (never 0) of each key, given as rows of two 64-bit numbers."""
        return (keys[:, 1] & np.uint64(len(self.slots) - 1)).astype(np.int64), (keys[:, 1] >> np.uint64(48)).astype(np.int64) % 65535 + 1

    def insert(self, keys: np.ndarray) -> None:
        for bucket, mark in zip(*(x.tolist() for x in self._at(keys)), strict=True):
            for step in range(200):
                if len(free := np.flatnonzero(self.slots[bucket] == 0)):
                    self.slots[bucket, free[0]] = mark
                    break
                if step:
                    mark, self.slots[bucket, step % 4] = int(self.slots[bucket, step % 4]), mark
                bucket = self._other(bucket, mark)
            else:
                self.spare.append((min(bucket, self._other(bucket, mark)), mark))

    def delete(self, keys: np.ndarray) -> None:
        """Take out keys that were entered before."""
        for bucket, mark in zip(*(x.tolist() for x in self._at(keys)), strict=True):
            for b in (bucket, self._other(bucket, mark)):
                if len(own := np.flatnonzero(self.slots[b] == mark)):
                    self.slots[b, own[0]] = 0
                    break
            else:
                self.spare.remove((min(bucket, self._other(bucket, mark)), mark))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        bucket, mark = self._at(keys)
        other = self._other(bucket, mark)
        found = (self.slots[bucket] == mark[:, None]).any(1) | (self.slots[other] == mark[:, None]).any(1)
        if self.spare:
            spare = set(self.spare)
            found |= [x in spare for x in zip(np.minimum(bucket, other).tolist(), mark.tolist(), strict=True)]
        return found


def _numbers(keys) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def line_keys(text: str | None) -> list[bytes | None]:
    """The 128-bit key of every line, None for those that never count."""
    keys = []
    for line in (text or "").encode().lower().split(b"\n"):  # of bytes, only A-Z are lower-cased
        line = line.strip(b" \t\n\x0b\x0c\r")
        long = len(line) >= LEAST_LENGTH and (len(line) >= 4 * LEAST_LENGTH or len(line.decode()) >= LEAST_LENGTH)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def references(docs: DataFrame, filters: dict[int, CuckooFilter] | None = None, shards: int = 1) -> DataFrame:
    """A row (doc_id, key) for each key in each document; given filters, only for keys that may be in them."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [set(line_keys(t)) - {None} for t in batch.column("text").to_pylist()]
            keys = [k for ks in own for k in ks]
            ids = np.repeat(batch.column("doc_id").to_numpy(zero_copy_only=False), [len(ks) for ks in own])
            if shared.value is not None and keys:
                numbers = _numbers(keys)
                shard = (numbers[:, 0] % np.uint64(shards)).astype(int)
                may = np.zeros(len(keys), bool)
                for s in set(shard.tolist()) & set(shared.value):
                    may[shard == s] = shared.value[s].contains(numbers[shard == s])
                keys, ids = [k for k, m in zip(keys, may, strict=True) if m], ids[may]
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "key"])

    ids = F.coalesce("doc_id", F.lit(LEAST_ID)).alias("doc_id")
    return docs.select(ids, "text").mapInArrow(run, "doc_id long, key binary")


def repeated_keys(references: DataFrame) -> DataFrame:
    """The keys that enough documents hold, with their number and the last of them."""
    counts = references.groupBy("key").agg(F.count_distinct("doc_id").alias("n_documents"), F.max("doc_id").alias("last_doc"))
    return counts.where(F.col("n_documents") >= LEAST_DOCUMENTS)


def updated_filters(filters: DataFrame | None, added: DataFrame, removed: DataFrame | None = None, shards: int = 1) -> DataFrame:
    """The filters after entering the keys of ``added`` and taking out those of ``removed``."""
    spark = added.sparkSession
    filters = filters if filters is not None else spark.createDataFrame([], FILTERS)
    changes = added.select("key", F.lit(True).alias("enter"))
    if removed is not None:
        changes = changes.union(removed.select("key", F.lit(False)))

    @F.pandas_udf("int")
    def shard_of(keys: pd.Series) -> pd.Series:
        return pd.Series((_numbers(keys)[:, 0] % np.uint64(shards)).astype("int32"))

    def update(key: tuple, old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        own = CuckooFilter.load(old["slots"][0], old["spare"][0]) if len(old) else CuckooFilter.for_keys(len(new))
        own.delete(_numbers(new["key"][~new["enter"]]))
        own.insert(_numbers(new["key"][new["enter"]]))
        return pd.DataFrame([(key[0], *own.dump())], columns=["shard", "slots", "spare"])

    changes = changes.withColumn("shard", shard_of("key"))
    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, FILTERS)


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """Drop repeated lines from ``text`` and add ``n_lines`` (before) and ``n_dropped``; other columns stay."""
    docs = docs.drop("n_lines", "n_dropped")
    repeated = repeated_keys(references(docs)).select("key", "last_doc").persist()
    n = repeated.count()
    shards = -(-n // SHARD_KEYS) or 1
    filters = None
    if n * 8 <= FILTER_BYTES:  # beyond it every line goes into the exact comparison
        filters = {r.shard: CuckooFilter.load(r.slots, r.spare) for r in updated_filters(None, repeated, shards=shards).collect()}
    drop = (
        references(docs, filters, shards).join(repeated, "key").where("doc_id < last_doc")
        .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias("_drop"))
    )
    joined = docs.join(drop, F.coalesce("doc_id", F.lit(LEAST_ID)) == F.col("_id"), "left").drop("_id")
    place = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_lines, n_dropped = [], [], []
            for text, keys in zip(batch.column("text").to_pylist(), batch.column("_drop").to_pylist(), strict=True):
                n_lines.append((text or "").count("\n") + 1)
                if keys:
                    gone = set(keys)
                    kept = [line for line, k in zip((text or "").split("\n"), line_keys(text), strict=True) if k not in gone]
                    n_dropped.append(n_lines[-1] - len(kept))
                    text = None if text is None else "\n".join(kept)
                else:
                    n_dropped.append(0)
                texts.append(text)
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_lines, pa.int64()), pa.array(n_dropped, pa.int64())], names=out.names)

    out = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return joined.mapInArrow(run, out)


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without repeated lines: its numbers of lines and a digest of what stays."""
    docs = without_repeated_lines(read(spark, tables_dir, "documents", "doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2(text_of(), 256).alias("kept_sha256"))
