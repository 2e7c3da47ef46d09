"""Reading the corpus tables and keeping intermediate ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytime.session import work_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A word is a run of letters A-Z and a-z, digits and anything outside ASCII.
# These two classes match several times faster than a list of ranges.
WORD = r"[\p{Alnum}\P{ASCII}]+"


def read(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    """The named columns of one table."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet").select(*columns)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: what follows reads the files even if executors are lost.
    """
    path = f"{work_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_of(column: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, so that every other code point keeps its place and length."""
    return F.translate(text, UPPER, LOWER)


ROW_KEY = ["_row_of_id_and_text", "_row_of_text_and_id"]


def with_row_key(df: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Add a key of 96 bits made from id and text, to join results back to the rows.

    It is the same whenever a lost task is run again, takes nulls, and only
    rows with equal id and text, which get equal results, share it.
    """
    return df.withColumn(ROW_KEY[0], F.xxhash64(id_column, text)).withColumn(ROW_KEY[1], F.hash(text, id_column))


SLICE_BYTES = 1_000_000  # of text that a Python worker takes apart at a time


def slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``SLICE_BYTES`` of text each; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def parts(text: str) -> list[str]:
    """Cut a long text in front of spaces into parts of about ``SLICE_BYTES`` characters."""
    out, start = [], 0
    while len(text) - start > SLICE_BYTES and (end := text.find(" ", start + SLICE_BYTES)) > 0:
        out.append(text[start:end])
        start = end
    return [*out, text[start:]]
