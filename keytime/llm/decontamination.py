"""Benchmark decontamination by winnowing.

A window is ten consecutive words of a benchmark item; an item with fewer
words is one window. Both sides are winnowed: of the hashes of all runs of k
words, the smallest in each span of window length is kept, so every shared
window leaves a shared fingerprint. Documents that share one are extended to
exact hits: their words are compared with whole windows.

Everything runs as DataFrame expressions. Arrays are unnested with the outer
generators: for the others the optimizer adds a test of the array's size below
the projections, which builds each array a second time, once per element. Null and empty texts have no words;
repeated rows and repeated items count like one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytime.llm.tables import ROW_KEY, WORD, ascii_lower, read, text_of, with_row_key, written

WINDOW = 10


def words(lower: Column) -> Column:
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def runs(df: DataFrame, items: str, n: int, make, out: str) -> DataFrame:
    """Add ``make(i)`` for the start i of every run of ``n`` elements of the array ``items``."""
    last = F.size(items) - n
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return df.withColumn(out, F.transform(at, make))


def fingerprints(df: DataFrame, text: str, windows: list[int]) -> DataFrame:
    """Replace ``text`` by ``n_words`` and, for each window length, the fingerprints that any shared window must share.

    They are in the columns ``_prints_<length>``. Lower-cases all letters, which
    can only add hits; both sigmas count as one, since the final form depends on
    the letters around a word. Neither changes where words begin and end.
    """
    df = df.withColumn("_words", F.transform(words(F.replace(F.lower(text_of(text)), F.lit("ς"), F.lit("σ"))), lambda w: F.xxhash64(w))).drop(text)
    df = df.withColumn("n_words", F.size("_words").cast("long"))
    for window in windows:
        k = (window + 1) // 2
        span = window - k + 1
        out = f"_prints_{window}"
        df = runs(df, "_words", k, lambda i: F.xxhash64(*(F.get("_words", i + j) for j in range(k))), "_grams")
        df = runs(df, "_grams", span, lambda i: F.least(*(F.get("_grams", i + j) for j in range(span))) if span > 1 else F.get("_grams", i), out)
        df = df.withColumn(out, F.array_distinct(out)).drop("_grams")
    return df.drop("_words")


def spans(df: DataFrame, text: str, window: int) -> DataFrame:
    """A row for each run of ``window`` words: its start (words from 0) and its words."""
    df = df.withColumn("_words", words(ascii_lower(text_of(text)))).drop(text)
    df = runs(df, "_words", window, lambda i: F.struct(i.alias("start"), F.array_join(F.slice("_words", i + 1, window), " ").alias("span")), "_spans")
    return df.drop("_words").select("*", F.inline_outer("_spans")).drop("_spans")


def with_length(benchmark: DataFrame) -> tuple[DataFrame, list[int]]:
    """The items that have words, with the length of their windows, and all lengths that occur (ten at most)."""
    benchmark = benchmark.withColumn("_length", F.least(F.lit(WINDOW), F.regexp_count(text_of(), F.lit(WORD)))).where("_length > 0")
    return benchmark, sorted(r[0] for r in benchmark.select("_length").distinct().collect())


def hits(docs: DataFrame, marked: DataFrame, benchmark: DataFrame, lengths: list[int]) -> DataFrame:
    """Every place where a window of the benchmark stands in a document.

    Returns the row key of the document, ``start`` and ``length`` in words, and
    ``items``, the ids of all items with this window. ``docs`` has the row key
    and ``text``, ``marked`` the row key and the fingerprints of the same
    documents; ``benchmark`` and ``lengths`` are those of :func:`with_length`.
    """
    found = docs.limit(0).select(*ROW_KEY, F.lit(0).alias("start"), F.lit(0).alias("length"), F.array(F.lit("")).alias("items"))
    for length in lengths:
        own = benchmark.where(F.col("_length") == length).drop("_length")
        prints = F.explode_outer(f"_prints_{length}").alias("_print")
        marks = fingerprints(own, "text", [length]).select(prints).distinct()
        near = marked.select(*ROW_KEY, prints).join(marks, "_print", "left_semi").select(*ROW_KEY).distinct()
        windows = spans(own, "text", length).groupBy("span").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        these = (
            spans(docs.join(near, ROW_KEY, "left_semi"), "text", length).join(windows, "span")
            .select(*ROW_KEY, "start", F.lit(length).alias("length"), "items")
        )
        found = these if length == lengths[0] else found.union(these)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Replace the text by ``n_words``, ``n_hit`` (words inside any window that occurs) and ``items`` (sorted ids, as text).

    The fingerprints are written once, so that the words of most documents are taken apart a single time.
    """
    keyed = with_row_key(docs.drop("n_words", "n_hit", "items"))
    benchmark, lengths = with_length(benchmark)
    marked = written(fingerprints(keyed, "text", lengths), "fingerprints")
    covered = F.flatten(F.transform("at", lambda a: F.sequence(a["start"], a["start"] + a["length"] - 1)))
    found = (
        hits(keyed.select(*ROW_KEY, "text"), marked, benchmark, lengths).groupBy(*ROW_KEY)
        .agg(F.collect_set(F.struct("start", "length")).alias("at"), F.flatten(F.collect_set("items")).alias("items"))
        .select(*ROW_KEY, F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.array_sort(F.array_distinct("items")).alias("items"))
    )
    rows = marked.drop(*(f"_prints_{n}" for n in lengths))
    return rows.join(found, ROW_KEY, "left").drop(*ROW_KEY).fillna(0, ["n_hit"])


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of the benchmark stands, with their columns as they are."""
    keyed = with_row_key(docs)
    texts = keyed.select(*ROW_KEY, "text")
    benchmark, lengths = with_length(benchmark)
    leaks = hits(texts, fingerprints(texts, "text", lengths), benchmark, lengths).select(*ROW_KEY).distinct()
    return keyed.join(leaks, ROW_KEY, "left_anti").drop(*ROW_KEY)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    items = F.coalesce("items", F.array().cast("array<string>"))
    return contamination(
        read(spark, tables_dir, "documents", "doc_id", "text"), read(spark, tables_dir, "benchmark", "item_id", "text")
    ).select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
