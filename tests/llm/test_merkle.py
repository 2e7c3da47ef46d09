import hashlib
from string import ascii_lowercase

from pyspark.sql import functions as F

from keytime.llm import merkle


def expected(docs):
    docs = sorted(((i, t or "") for i, t in docs), reverse=True)
    out = {}
    for (i, t), (_, following) in zip(docs, docs[1:] + docs[:1], strict=True):
        k = len(t) // 3
        edited = t[:len(t) - k] + following[:k]
        out[i] = (len(t), hashlib.sha256(edited.encode()).hexdigest(), edited == t, edited)
    return out


def test_edited_texts(spark, corpus, sf001, documents_of):
    odd = [None, "", "a", "é🙂\n\n\nb", "x" * 100_000, "same", "same", "a\n\nb", "a\n \nb"]
    docs = [(i * i * 7 - 50, t) for i, t in enumerate([t for _, t in documents_of(sf001)] + odd)]
    rows = merkle.document_fingerprints(spark, corpus(documents=docs)).collect()
    want, texts = expected(docs), {i: t or "" for i, t in docs}
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in rows} == {i: w[:2] for i, w in want.items()}
    prints = {}
    for r in rows:
        assert prints.setdefault(r.fingerprint, texts[r.doc_id]) == texts[r.doc_id]
        assert (r.fingerprint == r.edited_fingerprint) == want[r.doc_id][2]
        assert 0 <= r.near_next <= 1 and 0 <= r.near_edited <= 1
        if r.n_chars >= 150 and r.near_next < 0.3:
            assert r.near_edited > 0.5
    assert len(prints) == len(set(texts.values()))


def test_few_ranges_and_repeated_ids(spark):
    docs = spark.createDataFrame([(i // 2, f"text {i}") for i in range(50)] + [(None, "none")], "doc_id long, text string")
    orders = [sorted(map(tuple, merkle.with_next_document(docs, ranges).collect()), key=str) for ranges in (1, 2, 7, 1000)]
    assert all(o == orders[0] for o in orders) and len(orders[0]) == 51
    assert len({o[3] for o in orders[0]}) == 51
    assert merkle.with_next_document(docs.limit(0)).count() == 0


def test_repeated_rows_are_one_document(spark):
    docs = spark.createDataFrame([(1, "abc"), (1, "abc"), (1, "abc"), (2, "xyz"), (None, None), (None, "")], "doc_id long, text string")
    rows = merkle.with_next_document(docs).collect()
    assert sorted((r.doc_id or 0, r.text, r.opening) for r in rows) == [(0, "", "")] * 2 + [(1, "abc", "")] * 3 + [(2, "xyz", "a")]


def test_likeness_survives_insertions_and_follows_stored_fingerprints(spark, sf001, documents_of):
    texts = [t.replace("\n", " ") for _, t in documents_of(sf001) if t and len(t) > 1500]
    pairs = [(t, "I" + t) for t in texts] + [(t, t[:700] + "put in " + t[700:]) for t in texts] + [(t, t) for t in texts]
    other_letters = str.maketrans(ascii_lowercase, ascii_lowercase[1:] + "a")
    df = spark.createDataFrame([(a, b, a.translate(other_letters)) for a, b in pairs], "a string, b string, other string")
    df = df.select(*(merkle.fingerprint(merkle.tree(F.col(c))).alias(c) for c in df.columns))
    like = lambda b: merkle.likeness(merkle.pieces(F.col("a")), merkle.pieces(F.col(b)))
    for r in df.select((F.col("a") == F.col("b")).alias("same"), like("b").alias("near"), like("other").alias("far")).collect():
        assert r.near == 1 if r.same else 0.85 < r.near < 1
        assert r.far < 0.2


def test_repeated_pieces_count_each_time(spark):
    df = spark.createDataFrame([("abcdefghijklmno " * 6, "abcdefghijklmno " * 3, "")], "a string, b string, none string")
    pieces = [merkle.pieces(merkle.fingerprint(merkle.tree(F.col(c)))) for c in df.columns]
    row = df.select(*(F.size(p) for p in pieces), merkle.likeness(*pieces[:2]), merkle.likeness(*pieces[1:])).first()
    assert tuple(row) == (6, 3, 0, 2 * 3 / 9, 0)


def test_sections_and_paragraphs_have_nodes(spark):
    df = spark.createDataFrame([("one\n\ntwo\nthree", "one\n\ntwo\nthird")], "a string, b string")
    a, b = (x.split("/") for x in df.select(*(merkle.fingerprint(merkle.tree(F.col(c))) for c in "ab")).first())
    assert len(a) == len(b) == 3
    assert [x == y for x, y in zip(a, b, strict=True)] == [False, True, False]
    paragraphs = [x[2].split(":")[1].split(",") for x in (a, b)]
    assert [x == y for x, y in zip(*paragraphs, strict=True)] == [True, False]


def test_changes_are_located(spark):
    df = spark.createDataFrame([("a\nb\n\nc\nd", "a\nX\n\nc\nd\ne")], "a string, b string")
    df = df.select(*(merkle.nodes(merkle.tree(F.col(c))).alias(c) for c in "ab"))
    changed = df.select(merkle.changed_paragraphs(F.col("a"), F.col("b"))).first()[0]
    assert [tuple(x) for x in changed] == [(0, 1), (1, 1), (1, 2)]
