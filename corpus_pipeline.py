"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage works on everything the one before it kept. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytime.llm import bpe, decontamination, line_dedup, near_dedup, quality
from keytime.llm.tables import read, written


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    weights = quality.trained(docs, read(spark, tables_dir, "labels", "doc_id", "quality"))
    return quality.scored(docs, weights).where(F.col("score") >= quality.ACCEPTED).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the lines that many of them repeat; ``n_chars`` follows the text."""
    kept = line_dedup.without_repeated_lines(docs)
    return kept.withColumn("n_chars", F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return near_dedup.one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontamination.without_benchmark(docs, read(spark, tables_dir, "benchmark", "item_id", "text"))


def to_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, with its id, language and source."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), bpe.vocabulary()).drop("text")


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder and read again."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
