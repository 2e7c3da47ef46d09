"""License detection with ordered signature rules.

A signature is a regular expression over normalised words, behind a keyword
that a plain string search finds first. The rules are made of the license names
and identifiers below and the forms in which a license is stated. They see the
whole text, so a notice may be wrapped or stand between comment signs, and every
match counts. Where the interval of one detection lies within that of another of
higher priority, or of a longer one of equal priority, it is suppressed.
Everything runs as DataFrame expressions.

Long texts are searched in overlapping windows of words, wide enough that no
detection, nor one that suppresses it, is cut. Null texts count as empty: no
words, no labels, score 0. Repeated rows are labelled alike. Columns named as
those that ``detect`` adds are replaced.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytime.llm.tables import WORD, ascii_lower, read, text_of

# Phrases whose every occurrence is reported, with the label of each.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label: (keyword, names in normalised words). A name ends where its words end.
NAMES = {
    "agpl-3.0": ("affero", "gnu affero general public license(?: version)? 3"),
    "agpl": ("affero", "gnu affero general public license"),
    "apache-1.1": ("apache", "apache (?:software )?license(?: version)? 1 1"),
    "apache-2.0": ("apache", "apache (?:software )?license(?: version)? 2(?: 0)?"),
    "artistic-2.0": ("artistic", "(?:the )?artistic license 2(?: 0)?"),
    "artistic": ("artistic", "(?:the )?artistic license"),
    "bsd-2-clause": ("bsd", "(?:simplified bsd|2 clause bsd|bsd 2 clause)(?: license)?"),
    "bsd-3-clause": ("bsd", "(?:new bsd|3 clause bsd|bsd 3 clause)(?: license)?"),
    "bsd": ("bsd", "bsd license"),
    "bsl-1.0": ("boost", "boost software license(?: version)?(?: 1 0)?"),
    "busl-1.1": ("business", "business source license(?: 1 1)?"),
    "cc-by-nc-nd": ("nd", "(?:cc|creative commons) by nc nd(?: [1-4] 0)?"),
    "cc-by-nc-sa": ("sa", "(?:cc|creative commons) by nc sa(?: [1-4] 0)?"),
    "cc-by-nc": ("nc", "(?:cc|creative commons) by nc(?: [1-4] 0)?"),
    "cc-by-nd": ("nd", "(?:cc|creative commons) by nd(?: [1-4] 0)?"),
    "cc-by-sa": ("sa", "(?:cc|creative commons) by sa(?: [1-4] 0)?"),
    "cc-by-4.0": ("by", "(?:cc|creative commons) by 4 0"),
    "cc0-1.0": ("cc0", "cc0(?: 1 0)?"),
    "cddl-1.0": ("common development", "common development and distribution license(?: 1 0)?"),
    "ecl-2.0": ("educational", "educational community license(?: version)?(?: 2 0)?"),
    "epl-1.0": ("eclipse", "eclipse public license(?: version| v)? 1(?: 0)?"),
    "epl-2.0": ("eclipse", "eclipse public license(?: version| v)? 2(?: 0)?"),
    "eupl-1.2": ("european", "european union public licen[cs]e(?: 1 2)?"),
    "gfdl": ("documentation", "gnu free documentation license"),
    "gpl": ("general public", "gnu general public license"),
    "gpl-2.0": ("general public", "gnu general public license(?: version| v)? 2"),
    "gpl-3.0": ("general public", "gnu general public license(?: version| v)? 3"),
    "isc": ("isc", "isc license"),
    "lgpl-2.1": ("lesser", "gnu lesser general public license(?: version| v)? 2 1"),
    "lgpl-3.0": ("lesser", "gnu lesser general public license(?: version| v)? 3"),
    "lgpl": ("lesser", "gnu lesser general public license"),
    "mit": ("mit", "mit license"),
    "mit-0": ("attribution", "mit no attribution(?: license)?"),
    "mpl-1.1": ("mozilla", "mozilla public license(?: version| v)? 1 1"),
    "mpl-2.0": ("mozilla", "mozilla public license(?: version| v)? 2(?: 0)?"),
    "ms-pl": ("microsoft", "microsoft public license"),
    "ncsa": ("illinois", "university of illinois ncsa open source license"),
    "odbl-1.0": ("database", "open database license"),
    "ofl-1.1": ("open font", "(?:sil )?open font license(?: 1 1)?"),
    "osl-3.0": ("open software", "open software license(?: 3 0)?"),
    "postgresql": ("postgresql", "postgresql license"),
    "python-2.0": ("python", "python software foundation license"),
    "unlicense": ("unlicense", "(?:the )?unlicense"),
    "upl-1.0": ("universal", "universal permissive license"),
    "wtfpl": ("what the", "do what the fuck you want to public license"),
    "zlib": ("zlib", "zlib license"),
    "zpl-2.1": ("zope", "zope public license(?: 2 1)?"),
}
# How a license is stated, and how sure each form is. The order is the priority.
# After forms that speak of a license themselves, its identifier is enough.
UNDER = "under (?:the )?(?:terms of )?(?:the )?"
FORMS = [
    ("(?:spdx )?license identifier ", 1.0, True),
    ("(?:or|and)(?<=license identifier .{1,50}) ", 1.0, True),  # joined to other identifiers
    (f"(?:is |are )?licensed {UNDER}", 0.95, True),
    (f"(?:is |are )?(?:released|distributed|published|available) {UNDER}", 0.95, False),
    ("(?:subject to|governed by|under) (?:the )?(?:terms of )?(?:the )?", 0.8, False),
    ("license ", 0.7, True),
    ("", 0.5, False),
]
PHRASE_SCORE = 0.5
# Holds for every text in which a phrase or a signature can match.
GATE = r"(?i)licen[cs]e|cc0|(?<![A-Za-z0-9])cc[\x00-\x2F\x3A-\x60\x7B-\x7F]+by|creative[^a-z0-9]+commons|bsd|mit[^a-z0-9]+no[^a-z0-9]+attribution"


# The same for normalised words.
WORDS_GATE = "licen[cs]e|cc0|cc by|creative commons|bsd|mit no attribution"
WINDOW = 200  # words in which detections begin
MARGIN = 32  # words around them; no signature is longer


def identifier(label: str) -> str:
    """A license identifier in normalised words, with or without its version's addition."""
    return re.sub("[-.]", " ", label) + ("(?: only| or later)?" if "gpl" in label or "gfdl" in label else "")


def signatures() -> list[tuple[int, str, str, str, float]]:
    """The rules in order: (priority, label, keyword, regular expression, score)."""
    rules = []
    for priority, (form, score, short) in enumerate(FORMS):
        for label, (keyword, name) in NAMES.items():
            rules.append((priority, label, keyword, f" {form}{name}(?= )", score))
            if short:
                rules.append((priority, label, f"{re.split('[-.]', label)[0]} ", f" {form}{identifier(label)}(?= )", score))
    return rules


def _places(words: Column, phrase: str) -> Column:
    """Positions at which the phrase's words stand consecutively."""
    first, *rest = phrase.split(" ")

    def begins(i: Column) -> Column:
        found = F.get(words, i) == first
        for k, word in enumerate(rest, 1):
            found = found & F.coalesce(F.get(words, i + k) == word, F.lit(False))
        return found

    at = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1)).otherwise(F.array().cast("array<int>"))
    return F.when(F.array_contains(words, first), F.filter(at, begins)).otherwise(F.array().cast("array<int>"))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(text: Column, rule: Column) -> Column:
    """All matches of a rule in normalised words, by first word and the word after the last."""
    found = F.regexp_extract_all(text, rule["pattern"], F.lit(0))
    between = F.split(text, rule["pattern"])

    def place(match: Column, i: Column) -> Column:
        # Every word follows a space, so spaces count words.
        start = _spaces(F.concat(F.array_join(F.slice(between, F.lit(1), i + 1), ""), F.array_join(F.slice(found, F.lit(1), i), "")))
        return F.struct(rule["priority"].alias("priority"), rule["label"].alias("label"), rule["score"].alias("score"),
                        start.alias("start"), (start + _spaces(match)).alias("end"))

    return F.transform(found, place)


def _detections(words: Column) -> Column:
    """What the signatures find in a text's words, without suppressed detections."""
    fields = ("priority", "label", "key", "pattern", "score")
    # One literal: building a column for every field of every rule takes many seconds.
    rules = F.from_json(F.lit(json.dumps([dict(zip(fields, r, strict=True)) for r in signatures()])),
                        "array<struct<priority:int,label:string,key:string,pattern:string,score:double>>")

    def window(core: Column) -> Column:
        first = F.greatest(core - MARGIN, F.lit(0))
        text = F.array_join(F.slice(words, first + 1, core - first + WINDOW + MARGIN), " ")
        return F.struct(core.alias("core"), first.alias("first"), F.concat(F.lit(" "), text, F.lit(" ")).alias("text"))

    def above(a: Column, b: Column) -> Column:
        return (a["priority"] < b["priority"]) | ((a["priority"] == b["priority"]) & (a["end"] - a["start"] > b["end"] - b["start"]))

    def scan(w: Column) -> Column:
        own = F.filter(rules, lambda r: F.contains(w["text"], r["key"]) & F.regexp_like(w["text"], r["pattern"]))
        return F.struct(w["core"].alias("core"), w["first"].alias("first"), F.flatten(F.transform(own, lambda r: _matches(w["text"], r))).alias("hits"))

    def left(w: Column) -> Column:
        inside = lambda b: (b["start"] + w["first"] >= w["core"]) & (b["start"] + w["first"] < w["core"] + WINDOW)
        free = lambda b: ~F.exists(w["hits"], lambda a: (a["start"] <= b["start"]) & (a["end"] >= b["end"]) & above(a, b))
        return F.transform(
            F.filter(w["hits"], lambda b: inside(b) & free(b)),
            lambda b: b.withField("start", b["start"] + w["first"]).withField("end", b["end"] + w["first"]))

    cores = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1, F.lit(WINDOW))).otherwise(F.array().cast("array<int>"))
    windows = F.filter(F.transform(cores, window), lambda w: w["text"].rlike(WORDS_GATE))
    return F.array_distinct(F.flatten(F.transform(F.transform(windows, scan), left)))


def detect(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``places`` (phrase positions by label) and ``detections``; the text is dropped.

    A detection has the rule's priority, label and score, and its first word
    and the word after its last, counted from 0. Texts that pass no gate get
    null places and detections without further work.
    """
    gated = F.when(F.col("_text").rlike(GATE), ascii_lower(F.col("_text")))
    return (
        docs.withColumn("_text", text_of(text))
        .withColumn("_words", F.regexp_extract_all(gated, F.lit(WORD), F.lit(0)))
        .select(
            *(c for c in docs.columns if c not in (text, "n_words", "places", "detections")),
            F.regexp_count("_text", F.lit(WORD)).cast("long").alias("n_words"),
            F.when(F.col("_words").isNotNull(), F.array(*(
                F.struct(F.lit(label).alias("label"), _places(F.col("_words"), phrase).alias("at")) for phrase, label in PHRASES.items()
            ))).alias("places"),
            F.when(F.col("_words").isNotNull(), _detections(F.col("_words"))).alias("detections"),
        )
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and labels of every document, with a score of how plainly a license is stated."""
    found = F.filter("places", lambda p: F.size(p["at"]) > 0)
    at = F.flatten(F.transform("places", lambda p: p["at"]))
    base = F.coalesce(F.transform("_found", lambda p: p["label"]), F.array().cast("array<string>"))
    more = F.coalesce(F.transform("detections", lambda d: d["label"]), F.array().cast("array<string>"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return (
        detect(read(spark, tables_dir, "documents", "doc_id", "text"))
        .withColumn("_found", found).withColumn("_at", at)
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.size("_at"), F.lit(0)).cast("long").alias("n_base"),
            F.array_min("_at").cast("long").alias("first_word"),
            F.array_max("_at").cast("long").alias("last_word"),
            listed(base).alias("base_labels"),
            listed(F.concat(base, more)).alias("labels"),
            F.greatest(
                F.when(F.size("_found") > 0, PHRASE_SCORE).otherwise(0.0),
                F.coalesce(F.array_max(F.transform("detections", lambda d: d["score"])), F.lit(0.0)),
            ).alias("score"),
        )
    )
