"""Vector codes against a plain computation with Python integers."""

import hashlib
import math
import random

from keytime.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows):
    """Codes, errors and codebooks digest of (vec_id, vector, label) rows, one part and one entry at a time."""
    kept = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v)]
    d = len(kept[0][1]) // 16
    books = [[v[p * d:(p + 1) * d] for _, v, _ in sorted(kept)[:64]] for p in range(16)]

    def nearest(p, x):
        return min((sum((a - b) ** 2 for a, b in zip(x, e)), i) for i, e in enumerate(books[p]))

    for _ in range(2):
        for p in range(16):
            own = {}
            for _, v, _ in kept:
                x = v[p * d:(p + 1) * d]
                own.setdefault(nearest(p, x)[1], []).append(x)
            books[p] = [[sum(c) // len(own[i]) for c in zip(*own[i])] if i in own else e for i, e in enumerate(books[p])]
    out = {}
    for i, v, label in kept:
        found = [nearest(p, v[p * d:(p + 1) * d]) for p in range(16)]
        out[i] = ("".join(f"{c:02x}" for _, c in found), sum(e for e, _ in found), label)
    totals = {}
    for _, error, label in out.values():
        totals[label] = totals.get(label, 0) + error
    numbers = [x for b in books for e in b for x in e]
    return {i: (c, e, totals[label]) for i, (c, e, label) in out.items()}, hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def check(spark, folder, rows):
    got = vector_codes.embedding_codes(spark, folder).collect()
    expected, digest = plain(rows)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == expected
    assert len(got) == len(expected) and {r.codebooks_sha256 for r in got} == {digest}


def test_equals_plain_computation(spark, sf001):
    check(spark, sf001, [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding", "label").collect()])


def test_odd_rows(spark, tmp_path):
    rng = random.Random(3)
    rows = [(i, [rng.choice((-0.5, 0.0, 0.25, 0.251)) for _ in range(32)], rng.choice((None, 1, 2))) for i in range(120)]
    rows += [(1000 + i, v, 1) for i, v in enumerate([None, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, rows[0][1], rows[0][1]])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    check(spark, str(tmp_path), rows)


def test_few_and_no_vectors(spark, tmp_path):
    for name, rows in (("few", [(5, [0.5] * 16, None), (2, [-0.1] * 16, None)]), ("none", [(1, None, 1)])):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/embeddings.parquet")
        got = vector_codes.embedding_codes(spark, f"{tmp_path}/{name}").collect()
        assert {r.vec_id: (r.code, r.error) for r in got} == ({2: ("00" * 16, 0), 5: ("01" * 16, 0)} if name == "few" else {})


def test_masks_hold_the_nearest_entries(spark):
    import numpy as np

    rng = np.random.default_rng(1)
    entries, x = rng.integers(-20, 20, (64, 4)), rng.integers(-30, 30, (500, 4))
    index = vector_codes.SliceIndex(entries)
    distances = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
    code, least = index.nearest(x)
    assert (code == distances.argmin(axis=1)).all() and (least == distances.min(axis=1)).all()
    assert np.mean([bin(m).count("1") for m in index.candidates(x).tolist()]) < 32


def test_extra_columns_stay(spark):
    df = spark.createDataFrame([(1, [0.5] * 16, "a", "mine")], "vec_id long, embedding array<float>, extra string, code string")
    vectors, start = vector_codes.usable(df)
    row = vector_codes.encoded(vectors, vector_codes.trained(vectors, start)).first()
    assert (row.vec_id, row.extra, row.code) == (1, "a", "00" * 16)
