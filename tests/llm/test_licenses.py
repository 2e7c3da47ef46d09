"""Phrase places against a plain reading, and the signatures' priorities."""

import re

import regex

from keytime.llm import licenses

TEXTS = [
    None, "", "MIT License", "the mit\nlicense, MIT (License) mit license", "CC BY-NC 4.0. cc-by", "ACC by cc byte", "é cc 🙂 by cc\x7f*by",
    "Licensed under the Apache License, Version 2.0.", "gnu general public license gnu general  public-license version 3", "mit", "cc",
    "SPDX-License-Identifier: zlib License\nunder the Mozilla Public License, v. 2.0", "x" * 70_000 + " Apache License", "photo_cc_by_4.png", "_CC BY 4.0_", "ſmit license ſ",
]


def plain(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    at, labels = [], set()
    for phrase, label in licenses.PHRASES.items():
        p = phrase.split()
        own = [i for i in range(len(words)) if words[i:i + len(p)] == p]
        at += own
        labels |= {label} if own else set()
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))


def test_phrases(spark, corpus, sf001, documents_of):
    texts = [t for _, t in documents_of(sf001)] + TEXTS * 2
    rows = licenses.document_licenses(spark, corpus(documents=list(enumerate(texts)))).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)
    labels = {texts[r.doc_id]: (r.labels, r.score) for r in rows}
    assert labels["Licensed under the Apache License, Version 2.0."] == ("apache,apache-2.0", 0.95)
    assert labels["CC BY-NC 4.0. cc-by"][0] == "cc-by,cc-by-nc"
    assert labels[""] == ("", 0.0)


def test_contained_detection_is_suppressed(spark):
    df = spark.createDataFrame([("released under gnu general public license version 3 or agpl",)], "text string")
    found = licenses.detect(df).collect()[0].detections
    assert [(d.label, d.priority) for d in found] == [("gpl-3.0", 3)]


def test_signature_patterns_pass_the_gate():
    gate = re.compile(licenses.GATE)
    assert len(licenses.signatures()) > 200
    for label, (key, name) in licenses.NAMES.items():
        plain_name = re.sub(r"\(\?:([^()|]*)[^()]*\)\??", r"\1", name).replace("[cs]", "c").replace("[1-4]", "4")
        assert key in plain_name, label
        assert gate.search(plain_name), label


def plain_detections(text):
    """All matches of all rules over the whole text at once, then the suppression."""
    words = " ".join(["", *re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), ""])
    hits = {(words[:m.start()].count(" "), words[:m.end()].count(" "), priority, label)
            for priority, label, key, pattern, _ in licenses.signatures() if key in words for m in regex.finditer(pattern, words)}
    return {b for b in hits if not any(a[0] <= b[0] and a[1] >= b[1] and (a[2] < b[2] or a[2] == b[2] and a[1] - a[0] > b[1] - b[0]) for a in hits)}


def test_signatures_equal_a_plain_search(spark, sf001, documents_of):
    """Texts made up for the test: wrapped notices, identifiers, repeats across window borders."""
    wrapped = "/* This is free software under the GNU Lesser General Public\n * License version 2.1, or the\n * BSD\n * license */"
    texts = [t for _, t in documents_of(sf001)] + TEXTS + [
        wrapped, "SPDX-License-Identifier: MIT", "# SPDX-License-Identifier: Apache-2.0 OR GPL-3.0-only", "SPDX-License-Identifier: MPL-2.0\nint x;",
        *("w " * n + "is licensed under the terms of the Apache License, Version 2.0 " * 40 for n in (0, 150, 171, 199)), "apache license 2.0 " * 3000,
    ]
    rows = licenses.detect(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {r.doc_id: [(d.start, d.end, d.priority, d.label) for d in r.detections or []] for r in rows}
    for i, text in enumerate(texts[:-1]):
        assert sorted(got[i]) == sorted(plain_detections(text)), text
    assert len(got[len(texts) - 1]) == 3000
    labels = {texts[i]: {d[3] for d in found} for i, found in got.items()}
    assert labels[wrapped] == {"lgpl-2.1", "bsd"}
    assert labels["SPDX-License-Identifier: MIT"] == {"mit"}
    assert labels["# SPDX-License-Identifier: Apache-2.0 OR GPL-3.0-only"] == {"apache-2.0", "gpl-3.0"}
    assert labels["SPDX-License-Identifier: MPL-2.0\nint x;"] == {"mpl-2.0"}


def test_empty_table_and_clashing_columns(spark):
    rows = licenses.detect(spark.createDataFrame([("MIT License", "own", "mine")], "text string, places string, words string")).collect()
    assert [(r.words, r.detections[0].label) for r in rows] == [("mine", "mit")]
    assert licenses.detect(spark.createDataFrame([], "text string")).count() == 0
