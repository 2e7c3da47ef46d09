"""Main text of web pages by template deduction.

Pages of one host share a template. Its tokens are found by their occurrence
vectors: how often a token occurs on each page of the host. Tokens with equal
vectors form an equivalence class, and a class that covers all pages of the
host is valid. An element is a token by its path, and so is a text at its path,
so the valid classes nest into each other as their paths do, and make up the
template. What the template leaves open are its slots.

The article is the element marked as such or else the smallest one that holds
all slots. Inside it only whole boxes go: named containers whose every text
belongs to the template, or whose name says that they hold adverts, notices,
comments and the like. Single paragraphs stay even if every page has them, and
so does any box with most of the article's text.

Vectors are compared by sums of hashes, so a host's pages never meet in one
task. Pages with equal texts count as one page of their host, and each gets its
text; the rules are the same for every number of pages. Null and empty pages
have an empty text. Pages without a host, and hosts with a single page, have no
template; their elements speak for themselves.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from keytime.llm.tables import read

BROADCAST_TOKENS = 2_000_000

MARKUP = re.compile(
    r"""(?is)<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>|<(/?)([a-z][^\s/>]*+)((?:"[^"]*+"|'[^']*+'|[^'">])*+)>""")
NAMED = re.compile(r"""(?is)\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "img", "wbr", "br"}
CONTAINERS = {"body", "div", "section", "td", "center", "main", "article"}
# Elements, and classes or ids, that hold no part of an article.
ASIDE = {"nav", "footer", "aside", "form", "head", "menu", "dialog", "button"}
ASIDE_NAMES = {"ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "footer",
               "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "share", "sidebar", "social", "sponsored", "subscribe",
               "comment-list", "cookie-banner", "cookie-notice", "main-nav", "nav-menu", "related-posts", "share-buttons", "site-footer", "site-nav", "social-share"}
# Names made of parts, like ad-box or user-comments, unless they tell how a page is laid out.
PARTS = re.compile(r"[-_]+")
LAYOUT_PARTS = {"no", "has", "with", "without", "hide", "show"}
NEVER_ASIDE = {"html", "body", "main", "article"}  # whatever their names say
# An element that ends when another of its kind begins.
ENDS_ITSELF = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}


class Page:
    """Elements of a page as (parent, tag, path, aside) and its blocks of text as (element, text)."""

    def __init__(self, source: str):
        self.elements: list[tuple[int, str, str, bool]] = [(-1, "", "", False)]
        self.blocks: list[tuple[int, str]] = []
        parts: list[str] = []
        owner, stack, done = 0, [0], 0
        hinted: list[int] = []  # elements with a part of their name that speaks of an aside

        def close_block() -> None:
            if text := " ".join(html.unescape("".join(parts)).split()):
                self.blocks.append((owner, text))
            parts.clear()

        for m in MARKUP.finditer(source):
            if m.start() > done:
                parts.append(source[done:m.start()])
            done = m.end()
            tag = (m[3] or "").lower()
            if not tag:
                continue
            if tag in INLINE:
                if tag == "br":
                    parts.append(" ")
                continue
            close_block()
            if m[2]:
                for depth in range(len(stack) - 1, 0, -1):
                    if self.elements[stack[depth]][1] == tag:
                        del stack[depth:]
                        break
            elif tag not in VOID:
                if self.elements[stack[-1]][1] in ENDS_ITSELF.get(tag, {"p"}):
                    stack.pop()
                names = " ".join(x for found in NAMED.findall(m[4]) for x in found if x).lower() if "=" in m[4] else ""
                parent = stack[-1]
                aside = self.elements[parent][3] or tag in ASIDE or tag not in NEVER_ASIDE and not ASIDE_NAMES.isdisjoint(names.split())
                aside = aside or tag == "header" and not self.inside(parent, {"article", "main"})
                self.elements.append((parent, tag + (" article" if "articlebody" in names else ""), f"{self.elements[parent][2]}/{tag}.{names}", aside))
                stack.append(len(self.elements) - 1)
                if names and not aside and tag not in NEVER_ASIDE and any(
                        not ASIDE_NAMES.isdisjoint(own) and LAYOUT_PARTS.isdisjoint(own) for own in map(PARTS.split, names.split())):
                    hinted.append(stack[-1])
            owner = stack[-1]
        parts.append(source[done:])
        close_block()
        if hinted:
            held = self.held([(e, t) for e, t in self.blocks if not self.elements[e][3]])
            gone = {e for e in hinted if 2 * held[e] <= held[0]}
            for i, (parent, tag, path, aside) in enumerate(self.elements):
                if not aside and (i in gone or parent >= 0 and self.elements[parent][3]):
                    self.elements[i] = (parent, tag, path, True)

    def held(self, blocks: list[tuple[int, str]]) -> list[int]:
        """How much text of the blocks each element holds."""
        held = [0] * len(self.elements)
        for e, text in blocks:
            held[e] += len(text)
        for e in range(len(held) - 1, 0, -1):  # parents come before their children
            held[self.elements[e][0]] += held[e]
        return held

    def inside(self, element: int, tags: set[str]) -> bool:
        while element >= 0:
            if self.elements[element][1] in tags:
                return True
            element = self.elements[element][0]
        return False

    def tokens(self) -> Counter:
        """How often each element path, and each text at its path, occurs."""
        return Counter([e[2] for e in self.elements[1:]] + [f"{self.elements[e][2]}\n{t}" for e, t in self.blocks if not self.elements[e][3]])

    def main_text(self, template: set[int]) -> str:
        """The blocks of the article, one per line; ``template`` holds token hashes."""
        blocks = [(e, t) for e, t in self.blocks if not self.elements[e][3]]
        fixed = [bool(template) and token_hash(f"{self.elements[e][2]}\n{t}") in template for e, t in blocks]
        held = self.held(blocks)
        slots = self.held([b for b, f in zip(blocks, fixed, strict=True) if not f])
        best, rank = 0, (0, False, 0)
        for i, (_, tag, path, aside) in enumerate(self.elements):
            if aside or not held[i]:
                continue
            if "article" in tag or tag == "main":
                own = (2 if "article" in tag else 1, not template or token_hash(path) in template, held[i])
                if own > rank:
                    best, rank = i, own
            elif not rank[0] and slots[0] and slots[i] == slots[0] and tag in CONTAINERS:
                best = i  # the smallest one so far that holds all slots
        # What lies in the article, and in none of its boxes that are all template.
        kept = [False] * len(self.elements)
        kept[best] = True
        for i in range(best + 1, len(kept)):
            parent, tag, path, _ = self.elements[i]
            box = tag in CONTAINERS and not path.endswith(f"/{tag}.") and held[i] and not slots[i] and 2 * held[i] <= held[best]
            kept[i] = kept[parent] and not box
        return "\n".join(t for e, t in blocks if kept[e])


def token_hash(token: str) -> int:
    return xxhash.xxh3_64_intdigest(token) - 2**63


def host() -> Column:
    return F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1))


def with_host(pages: DataFrame) -> DataFrame:
    return pages.withColumn("host", host())


def templates(pages: DataFrame) -> DataFrame:
    """For each host with several pages the tokens of its template: those in valid equivalence classes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, source in zip(batch["host"], batch["html"], strict=True):
                page = Page(source)
                content = token_hash("\n".join(t for e, t in page.blocks if not page.elements[e][3]))
                # The host itself is a token of every page, and so counts them.
                rows += [(host, token_hash(t), content, n) for t, n in (page.tokens() | Counter({"": 1})).items()]
            yield pd.DataFrame(rows, columns=["host", "token", "page", "n"])

    counts = pages.where("host != '' and html is not null").select("host", "html").mapInPandas(run, "host string, token long, page long, n int")
    counts = counts.groupBy("host", "token", "page").agg(F.max("n").alias("n"))
    vectors = counts.groupBy("host", "token").agg(F.count("*").alias("pages"), F.sum(F.xxhash64("page", "n").cast("decimal(20,0)")).alias("vector"))
    classes = vectors.where("pages > 1").groupBy("host", "vector", "pages").agg(F.collect_list("token").alias("tokens"))
    # A class covers the host if it occurs on as many pages as the host has.
    whole = vectors.where(F.col("token") == token_hash("")).select("host", F.col("pages").alias("all_pages"))
    valid = classes.join(whole, "host").where("pages = all_pages")
    return valid.groupBy("host").agg(F.flatten(F.collect_list("tokens")).alias("template"))


def main_texts(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page; other columns stay as they are."""
    kept = [c for c in pages.columns if c not in ("html", "text")]
    found = templates(with_host(pages.select("page_id", "url", "html"))).select(F.col("host").alias("_host"), F.col("template").alias("_template")).persist()
    if (found.agg(F.sum(F.size("_template") + 4)).first()[0] or 0) <= BROADCAST_TOKENS:
        found = F.broadcast(found)
    joined = pages.join(found, host() == F.col("_host"), "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[bytes, set[int]] = {}
            texts = []
            for source, template in zip(batch.column("html").to_pylist(), batch.column("_template"), strict=True):
                own = template.values.to_numpy().tobytes() if template.is_valid else b""
                if own not in sets:
                    sets[own] = set(template.as_py() or ())
                texts.append(Page(source).main_text(sets[own]) if source else "")
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    schema = StructType([pages.schema[c] for c in kept]).add("text", StringType())
    return joined.select(*kept, "html", "_template").mapInArrow(run, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return main_texts(read(spark, tables_dir, "pages", "page_id", "url", "html")).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
