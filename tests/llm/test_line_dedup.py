import hashlib
import re
from collections import defaultdict

import numpy as np

from keytime.llm import line_dedup


def plain(docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+\Z", "", line))
    holders = defaultdict(set)
    for i, t in docs:
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, t in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        out[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_equals_plain_reading(spark, corpus, sf001, documents_of):
    line = "this line is long enough é"
    odd = [None, "", "\n\n", line, f" {line.upper()}\t\n{line}\nown", f"\v{line}\r\n\n{line}", line.replace("é", "É"), "é" * 19, "é" * 19, "é" * 19,
           "é" * 20, "é" * 20, " \x1c" + "é" * 20, "é" * 20 + "\x0c", "x" * 100_000]
    docs = [(i * 3 - 7, t) for i, t in enumerate([t for _, t in documents_of(sf001)] + odd)]
    rows = line_dedup.deduplicated_lines(spark, corpus(documents=docs)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == plain(docs)
    assert sum(r.n_dropped for r in rows) > 5


def test_repeated_ids_nulls_and_other_columns(spark):
    line = "a line of at least twenty letters"
    docs = spark.createDataFrame([(None, line, 1), (1, line, 2), (1, line, 3), (2, line, 4)], "doc_id long, text string, n_lines int")
    rows = line_dedup.without_repeated_lines(docs).collect()
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, ""), (1, ""), (1, ""), (2, line)]
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0


def test_filter_forgets_what_is_taken_out():
    rng = np.random.default_rng(1)
    keys = rng.integers(0, 2**63, (20_000, 2)).astype(np.uint64)
    f = line_dedup.CuckooFilter.for_keys(8000)  # too small on purpose: the rest is spare
    f.insert(keys[:16_000])
    f = line_dedup.CuckooFilter.load(*f.dump())
    assert f.contains(keys[:16_000]).all()
    assert f.contains(keys[16_000:]).mean() < 0.05
    f.delete(keys[:8000])
    assert f.contains(keys[8000:16_000]).all() and f.contains(keys[:8000]).mean() < 0.05
    f.delete(keys[8000:16_000])
    assert not f.slots.any() and not f.spare


def test_documents_come_and_go(spark):
    shared = "a line that three documents share"
    docs = spark.createDataFrame([(i, f"{shared}\nown line number {i:020}") for i in range(4)], "doc_id long, text string")
    repeated = line_dedup.repeated_keys(line_dedup.references(docs))
    assert [(r.n_documents, r.last_doc) for r in repeated.collect()] == [(4, 3)]
    filters = line_dedup.updated_filters(None, repeated, shards=2)
    fewer = line_dedup.repeated_keys(line_dedup.references(docs.where("doc_id < 2")))
    gone = repeated.join(fewer, "key", "left_anti")
    left = line_dedup.updated_filters(filters, fewer.join(repeated, "key", "left_anti"), gone, shards=2).collect()
    assert not any(line_dedup.CuckooFilter.load(r.slots, r.spare).slots.any() for r in left)


def test_null_text_beside_dropped_lines(spark):
    """Rows with a null id are one document, and one of them may have no text."""
    shared = "a line that three documents share"
    docs = spark.createDataFrame([(None, None), (None, shared), (1, shared), (2, shared)], "doc_id long, text string")
    got = sorted(((r.doc_id, r.text, r.n_dropped) for r in line_dedup.without_repeated_lines(docs).collect()), key=repr)
    assert got == sorted([(None, None, 0), (None, "", 1), (1, "", 1), (2, shared, 0)], key=repr)
