"""Quality scores by positive-unlabelled learning.

The classifier sees texts that are trusted to be good and a sample of web text
of which nothing is known. It minimises the non-negative unbiased risk: the
loss of the trusted texts as good ones, weighted by the class prior, plus the
loss of the unlabelled ones as bad ones less what the good texts among them
account for, never below zero. The prior is the share of good texts among the
labelled rows.

Features are shares of characters and words, so they do not depend on the
language or the length of a text. Null texts count as empty and get a score
like any other; without a single trusted text every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from keytime.llm.near_dedup import blocks, word_hashes
from keytime.llm.tables import read

SAMPLE = 10_000  # rows at most of each kind, trusted and unlabelled, to fit on
ACCEPTED = 0.3  # texts with this score or more are taken for good
FOLDS = 5
# Upper and lower case letters, digits and white space count as one class each, every other ASCII character by itself.
_kind = np.array([0 if b >= 128 else 1 if chr(b).isupper() else 2 if chr(b).islower() else 3 if chr(b).isdigit() else 4 if chr(b).isspace() else b + 5 for b in range(256)])
KINDS = 133


def features(texts: list[bytes]) -> np.ndarray:
    """A row for each text: roots of the shares of character classes, then measures of its words."""
    sizes = np.array([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    shares = np.bincount(owner * KINDS + _kind[data], minlength=len(texts) * KINDS).reshape(-1, KINDS) / np.maximum(sizes, 1)[:, None]
    words, n = word_hashes(texts)
    whose = np.repeat(np.arange(len(texts)), n)
    count = lambda which: np.bincount(whose[which], minlength=len(texts))
    again = np.append(False, (words[1:] == words[:-1]) & (whose[1:] == whose[:-1]))[:len(words)]
    keys = np.sort(whose.astype(np.uint64) << np.uint64(40) | words >> np.uint64(24))
    distinct = np.bincount((np.unique(keys) >> np.uint64(40)).astype(np.int64), minlength=len(texts))
    some = np.maximum(n, 1)
    return np.column_stack([
        np.sqrt(shares),
        np.sqrt(count(again) / some),
        np.log(some / np.maximum(distinct, 1)),
        np.log1p(sizes / some) / 3,
    ]).astype(np.float32)


def held_out(doc_id: Column) -> Column:
    """Whether a row's label is kept from learning; one fold in five, by id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def sample_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """The features of the documents with the smallest hashes among ``ids``, ``SAMPLE`` at most."""
    chosen = ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for texts in blocks(batch.column("text").to_pylist()) for r in features(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.binary())], names=["doc_id", "row"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").mapInArrow(run, "doc_id long, row binary")
    rows = sorted((r.doc_id, bytes(r.row)) for r in found.dropDuplicates(["doc_id"]).collect())
    return np.frombuffer(b"".join(r for _, r in rows), np.float32).reshape(-1, KINDS + 3)


def fit(trusted: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.05) -> np.ndarray:
    """Weights of a logistic model (the constant last) with the smallest non-negative risk."""
    p, u = (np.column_stack([x, np.ones(len(x))]) for x in (trusted, unlabelled))
    weights = np.zeros(p.shape[1])
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = p @ weights, u @ weights
        as_good = -prior * (1 - sigmoid(zp)) @ p / len(p)
        as_bad = sigmoid(zu) @ u / len(u) - prior * sigmoid(zp) @ p / len(p)
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        # Below zero the model fits the sample too closely: that part is undone.
        slope = (as_good + as_bad if bad_risk >= 0 else -as_bad) + 1e-4 * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def trained(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit on the labelled rows that are not held out, and on documents whose label is not looked at."""
    known = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    prior = known.agg(F.avg("quality")).first()[0]
    trusted = sample_features(docs, known.where("quality = 1").select("doc_id")) if prior else np.zeros((0, KINDS + 3))
    unlabelled = sample_features(docs, docs.where(~held_out(F.col("doc_id"))).select("doc_id"))
    return fit(trusted, unlabelled, prior) if len(trusted) and len(unlabelled) else np.zeros(KINDS + 4)


def scored(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add ``score``, from 0 to 1: how likely a text is good."""
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            z = [features(texts) @ weights[:-1] + weights[-1] for texts in blocks(batch.column("text").to_pylist())]
            score = 1 / (1 + np.exp(-np.clip(np.concatenate([*z, np.zeros(0)]), -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], names=[*batch.schema.names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("score", DoubleType()))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document, and whether it is taken for good."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    weights = trained(docs, read(spark, tables_dir, "labels", "doc_id", "quality"))
    return scored(docs, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
