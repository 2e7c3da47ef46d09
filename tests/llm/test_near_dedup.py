"""Classes against all pairs of shingle sets, and the registers against the similarity they estimate."""

import random
import re
from collections import Counter

import numpy as np

from keytime.llm import near_dedup
from keytime.llm.components import components


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs):
    sets = {}
    for i, t in docs:
        w = words(t)
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else {t or ""}
    parent = {i: i for i in sets}

    def top(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            common = len(sets[a] & sets[b])
            if common >= 0.8 * (len(sets[a]) + len(sets[b]) - common):
                x, y = sorted((top(a), top(b)))
                parent[y] = x
    return {i: top(i) for i in ids}


def test_equals_all_pairs(spark, corpus, sf001, documents_of):
    rng = random.Random(3)
    source = [rng.choice("abcdefghij") * rng.randrange(1, 9) for _ in range(300)]
    edited = []
    for _ in range(60):  # a large bucket of texts that differ from each other
        w = list(source)
        for _ in range(rng.randrange(1, 14)):
            w[rng.randrange(300)] = str(rng.random())
        edited.append(" ".join(w))
    odd = [None, "", "", "!!!", "!!!", "??", "one", "One", "one two", "a b c d", "a b c d", "a b c d e", "same words here. now then", "Same WORDS here now\nthen", "é" * 50_000]
    docs = list(enumerate([t for _, t in documents_of(sf001)] + odd + edited))
    rows = near_dedup.document_classes(spark, corpus(documents=docs)).collect()
    want = plain(docs)
    assert {r.doc_id: r.class_id for r in rows} == want
    sizes = Counter(want.values())
    assert all(r.class_size == sizes[r.class_id] for r in rows) and len(rows) == len(docs)


def test_one_of_each(spark):
    docs = spark.createDataFrame([(1, "a b c", "x"), (1, "a b c", "x"), (None, "a b c", "y"), (0, "A B C", "z"), (None, None, None)], "doc_id long, text string, node string")
    assert sorted(map(str, near_dedup.one_of_each(docs).collect())) == ["Row(doc_id=0, text='A B C', node='z')", "Row(doc_id=None, text=None, node=None)"]
    assert near_dedup.one_of_each(docs.limit(0)).count() == 0


def test_registers_estimate_weighted_similarity():
    a = {i: 1 + i % 3 for i in range(200)}
    b = {i: 1 + i % 3 for i in range(40, 240)}
    hashes = near_dedup.mix(np.array([*a, *b], np.uint64))
    both = near_dedup.registers(np.repeat([0, 1], 200), hashes, np.array([*a.values(), *b.values()]), 2, 4000)
    # The probability Jaccard similarity: for each common element, how often it comes first in both.
    exact = sum(1 / sum(max(a.get(j, 0) / a[i], b.get(j, 0) / b[i]) for j in a | b) for i in a.keys() & b.keys())
    assert abs((both[0] == both[1]).mean() - exact) < 0.04


def test_long_chain(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(200, 201)], "a long, b long")
    assert {r.node: r["class"] for r in components(chain).collect()} == {i: 0 for i in range(101)} | {200: 200, 201: 200}


def test_pairs_among_many_texts_of_one_template(spark, corpus):
    rng = random.Random(5)
    template, docs = [f"w{i}" for i in range(300)], []
    for pair in range(100):  # texts of a pair are near each other (0.82), but to no other text (0.71)
        places = rng.sample(range(2, 58), 8)
        for own in (places[2:5], places[5:]):
            w = list(template)
            for p in places[:2]:
                w[5 * p] = f"pair{pair}"
            for p in own:
                w[5 * p] = f"text{len(docs)}"
            docs.append((len(docs), " ".join(w)))
    rows = near_dedup.document_classes(spark, corpus(documents=docs)).collect()
    assert {r.doc_id: r.class_id for r in rows} == plain(docs)


def test_equal_sets_with_other_counts_meet():
    single = " ".join(f"w{i}" for i in range(200))
    for n in range(30):
        passage = " ".join(f"p{n}x{i}" for i in range(10)) + " "
        texts = [(passage * k + single).encode() for k in (2, 40)]
        a, b = near_dedup.band_hashes(*near_dedup.shingles(texts)[:3], 2)
        assert set(a) & set(b)
    assert near_dedup.band_hashes(*near_dedup.shingles([b"", b"!"])[:3], 2) == [[], []]
