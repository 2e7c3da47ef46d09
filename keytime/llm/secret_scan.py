"""Secret scanning with a ledger of the texts already scanned.

Every version of a text is addressed by its SHA-256. The ledger holds one row
for each blob and rule version that was scanned, with the spans found. A run
scans only pairs that the ledger lacks, each blob once however many documents
hold it, and joins the spans back to all documents.

The ledger is a Parquet folder that each run reads and extends. Set
``keytime.secrets.ledger`` in the session to a shared folder to keep it between
runs; without the setting a run starts a ledger of its own. Runs that overlap
may scan a blob twice, which changes no result.

A keyword test in the scan of the table keeps texts that cannot match any rule
from being moved: they have no spans under this rule version. Very long texts are
scanned whole, null texts are empty, repeated rows each get their spans, and
columns named ``blob`` or ``spans`` are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytime.llm.tables import read, text_of
from keytime.session import work_dir

RULES_VERSION = "2"

# Kinds in the order that breaks ties between spans with one start; a rule is
# (pattern, group whose length counts, least length).
RULES = {
    "assign": (re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]{16,}"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
    "private_key": (re.compile(r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"), 0, 1),
    "web_token": (re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"), 0, 1),
    "host_token": (re.compile(r"(?:gh[pousr]_[A-Za-z0-9]{36}|glpat-[A-Za-z0-9_-]{20}|xox[abprs]-[A-Za-z0-9-]{10,})"), 0, 1),
}
BASE = ("assign", "access", "hex")
# Holds for every text in which a rule can match.
GATE = r"(?i:passw|secret|token|api_?key)|AKIA|[0-9a-f]{24}|PRIVATE KEY|eyJ|gh[pousr]_|glpat-|xox[abprs]-"

SPANS = "array<struct<start:int,kind_no:int,kind:string,end:int>>"
LEDGER = f"blob string, rules_version string, spans {SPANS}"
LEDGER_SETTING = "keytime.secrets.ledger"


def find_spans(text: str) -> list[tuple[int, int, str, int]]:
    """All spans of a text in code points (start, kind number, kind, end), by start and kind."""
    return sorted(
        (m.start(), no, kind, m.end())
        for no, (kind, (pattern, group, least)) in enumerate(RULES.items())
        for m in pattern.finditer(text)
        if len(m[group]) >= least
    )


def with_blob(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``blob``, the address of the text's content; a null text is the empty blob."""
    return df.withColumn("blob", F.sha2(text_of(text), 256))


def scan_unseen(docs: DataFrame, ledger: DataFrame | None = None, text: str = "text") -> DataFrame:
    """Ledger rows (blob, rules_version, spans) for the blobs of ``docs`` not yet scanned.

    Blobs without a span get a row only if they pass the keyword test; the
    others are settled by the test itself.
    """
    blobs = with_blob(docs.select(text).where(F.col(text).rlike(GATE)), text).groupBy("blob").agg(F.first(text).alias("text"))
    if ledger is not None:
        blobs = blobs.join(ledger.where(F.col("rules_version") == RULES_VERSION).select("blob"), "blob", "left_anti")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [[dict(zip(("start", "kind_no", "kind", "end"), s, strict=True)) for s in find_spans(t)] for t in b["text"]]
            yield pd.DataFrame({"blob": b["blob"], "rules_version": RULES_VERSION, "spans": found})

    return blobs.mapInPandas(run, LEDGER)


def read_ledger(spark: SparkSession, path: str) -> DataFrame | None:
    """The ledger in a folder, each blob and rule version once; None before the first run."""
    try:
        return spark.read.schema(LEDGER).parquet(path).dropDuplicates(["blob", "rules_version"])
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def extended_ledger(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """Scan what the ledger in ``path`` lacks, add it there, and return the whole ledger."""
    spark = docs.sparkSession
    scan_unseen(docs, read_ledger(spark, path), text).write.mode("append").parquet(path)
    return read_ledger(spark, path)


def findings(docs: DataFrame, ledger: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` without its text, with the spans the ledger has for it (null: none).

    Repeated rows and copies of a text each get the spans.
    """
    found = ledger.where((F.col("rules_version") == RULES_VERSION) & (F.size("spans") > 0)).select("blob", "spans")
    return with_blob(docs.drop("blob", "spans"), text).drop(text).join(found, "blob", "left")


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts per base kind, a digest of the base spans, and all spans."""
    docs = read(spark, tables_dir, "documents", "doc_id", "text")
    ledger = extended_ledger(docs, spark.conf.get(LEDGER_SETTING, None) or f"{work_dir(spark, 'secrets')}/ledger")
    spans = F.coalesce("spans", F.array().cast(SPANS))
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    return findings(docs, ledger).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in BASE),
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )
