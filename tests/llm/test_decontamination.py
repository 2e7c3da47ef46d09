"""Hits against a plain reading of all windows."""

import hashlib
import re

from pyspark.sql import Row

from keytime.llm import decontamination, near_dedup


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if own := windows.get(tuple(w[i:i + n])):
                    hit |= set(range(i, i + n))
                    found |= own
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def test_equals_plain_reading(spark, corpus, sf001, documents_of):
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").collect()]
    long = items[0][1]
    items += [(1000, "one"), (1001, "Two  words"), (1002, "a b c d e f g h i"), (1003, ""), (1004, None), (1005, long), (1006, "ΑΣ ΑΣ' x Kelvin é É 1 2 3 4 5"), (7, items[7][1])]
    odd = [None, "", "One", "two,\nWORDS words two", "x a b c d e f g h i j", long.upper(), (long + " ") * 300, " ".join(words(long)[3:13]), " ".join(words(long)[3:12]),
           "ΑΣ.ΑΣ'x kelvin é É 1 2 3 4 5", "ας ας x kelvin é é 1 2 3 4 5"]
    docs = list(enumerate([t for _, t in documents_of(sf001)] + odd * 2))
    folder = corpus(documents=docs, benchmark=items)
    rows = decontamination.document_contamination(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain(docs, items)
    assert len(rows) == len(docs)
    kept = decontamination.without_benchmark(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if not r.contaminated}
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([Row(doc_id=None, text="a b", items=1)] * 3, "doc_id long, text string, items int")
    bench = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert [r.n_hit for r in decontamination.contamination(docs, bench).collect()] == [2, 2, 2]
    assert decontamination.contamination(docs.limit(0), bench).count() == 0
    assert [r.n_hit for r in decontamination.contamination(docs, bench.limit(0)).collect()] == [0, 0, 0]


def test_clashing_columns_stay(spark):
    docs = spark.createDataFrame([(1, "some clean text", "mine")], "doc_id long, text string, _key string")
    items = spark.createDataFrame([("a", "nothing of this is in there")], "item_id string, text string")
    assert decontamination.without_benchmark(docs, items).collect() == docs.collect()
    assert near_dedup.one_of_each(docs).collect() == docs.collect()
