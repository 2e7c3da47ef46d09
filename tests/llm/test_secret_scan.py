"""Spans against the plain reading of the rules. All credentials here are made up for the test."""

import hashlib
import re

from keytime.llm import secret_scan

HEX = "0123456789abcdef" * 2
MADE_UP = [
    None, "", "nothing here", f'Token = "{HEX}" and token: short', "API_KEY='abc.def-1' apikey=x", "AKIA" + "A1" * 8, "AKIAAKIA" + "Z" * 9,
    "AKIA" + "Z" * 15, f"é🙂 {HEX}g{HEX[:23]}", "secret=token=abcdefgh passwd : 123456", "paſſword=abcdef toKen=abcdef",
    "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a1B2" * 9, "password\n=abcdef password=\x20\x20abcdef", f"{HEX}{HEX}",
]


def plain(text):
    text, spans = text or "", []
    for m in re.finditer(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text):
        if len(m[2]) >= 6:
            spans.append((m.start(), 0, f"assign:{m.start()}:{m.end()}"))
    spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    spans.sort()
    return (*(sum(s[1] == k for s in spans) for k in range(3)), hashlib.sha256(",".join(s[2] for s in spans).encode()).hexdigest())


def test_base_spans(spark, corpus, sf001, documents_of):
    texts = [t for _, t in documents_of(sf001)] + MADE_UP * 2
    rows = secret_scan.document_secrets(spark, corpus(documents=list(enumerate(texts)))).collect()
    assert {r.doc_id: tuple(r)[1:5] for r in rows} == {i: plain(t) for i, t in enumerate(texts)}
    assert len(rows) == len(texts)
    by = {texts[r.doc_id]: r.spans for r in rows}
    assert by["-----BEGIN RSA PRIVATE KEY-----"] == "private_key:0:31"


def test_only_unseen_blobs_are_scanned(spark):
    first = spark.createDataFrame([(1, f"token={HEX}"), (2, f"token={HEX}"), (3, "secret = none")], "doc_id long, text string")
    ledger = secret_scan.scan_unseen(first)
    assert ledger.count() == 2
    second = first.union(spark.createDataFrame([(4, "password=hunter22")], first.schema))
    new = secret_scan.scan_unseen(second, ledger)
    assert new.count() == 1
    rows = {r.doc_id: len(r.spans or []) for r in secret_scan.findings(second, ledger.union(new)).collect()}
    assert rows == {1: 2, 2: 2, 3: 0, 4: 1}
    assert secret_scan.findings(second.limit(0), ledger).count() == 0


def test_stored_ledger_grows_by_unseen_texts_only(spark, tmp_path):
    """The secrets are made up for the test."""
    folder = str(tmp_path / "ledger")
    first = [(1, "password = hunter22"), (2, "password = hunter22"), (3, None), (4, "x" * 300_000 + " token: abcdef9")]
    later = [*first, (5, "secret: zyxwvu1"), (6, "")]
    sizes = []
    for rows in (first, first, later):
        docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, spans string")
        found = secret_scan.findings(docs, secret_scan.extended_ledger(docs, folder)).collect()
        assert {r.doc_id: [(s.start, s.end) for s in r.spans or []] for r in found} == {
            i: [(s[0], s[3]) for s in secret_scan.find_spans(t or "")] for i, t in rows}
        sizes.append(spark.read.parquet(folder).count())
    assert sizes == [2, 2, 3]
    spark.read.parquet(folder).limit(1).write.mode("append").parquet(folder)  # a run that overlapped
    assert secret_scan.findings(docs, secret_scan.read_ledger(spark, folder)).count() == len(later)
