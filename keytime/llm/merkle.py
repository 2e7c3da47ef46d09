"""Document fingerprints as Merkle trees over sections and paragraphs.

A text is cut into sections (after an empty line), paragraphs (after a line
end) and pieces; nothing is left out, so texts with equal trees are equal.
Every node hashes its children: equal roots mean equal texts, and following
only the branches that differ leads to the edits.

Pieces end where words end, not at fixed places. An inserted letter or
sentence changes the pieces around it and leaves the others, so the share of common pieces says how alike two texts are. The
pieces' hashes are part of the fingerprint: stored ones can be compared
without the texts.

Everything runs as DataFrame expressions. Null texts count as empty; very long
ones are taken whole. Repeated rows are one document, rows with one id and
different texts are several. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keytime.llm.tables import read, text_of

# 12 code points and what follows up to the end of the word; 32 where no word ends.
PIECE = r"(?s).{11}[^\s\u0964\u3001\u3002\uFF0C]{0,20}+.?|.{1,11}"
LEAST_ID = -(2**63)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed a single time however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def tree(text: Column) -> Column:
    """Hashes of the pieces by section and paragraph: array<array<array<bigint>>>."""
    paragraph = lambda text: F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda piece: F.xxhash64(piece))
    return F.transform(F.split(text, r"(?<=\n\n)"), lambda section: F.transform(F.split(section, r"(?<=\n)"), paragraph))


def node(children: Column) -> Column:
    """The hash of a list of hashes."""
    return F.xxhash64(children, F.size(children))


def nodes(tree: Column) -> Column:
    """The paragraphs' nodes by section: array<array<bigint>>."""
    return F.transform(tree, lambda section: F.transform(section, node))


def fingerprint(tree: Column) -> Column:
    """The whole tree in hexadecimal: ``root/section:paragraph.pieces,paragraph.pieces/section:...``.

    Of each piece's hash, which only serves to compare texts, the last six
    digits are given: one in 16 million different pieces looks the same.
    """
    digits = lambda x: F.lower(F.hex(x))
    marks = lambda p: F.array_join(F.transform(p, lambda x: F.lpad(digits(x.bitwiseAND(0xFFFFFF)), 6, "0")), "")
    paragraph = lambda p: F.concat(digits(node(p)), F.lit("."), marks(p))
    section = lambda s: F.concat(digits(once(F.transform(s, node), node)), F.lit(":"), F.array_join(F.transform(s, paragraph), ","))
    sections = F.array_join(F.transform(tree, section), "/")
    return once(sections, lambda x: F.concat_ws("/", F.md5(x), x))


def pieces(fingerprint: Column) -> Column:
    """The pieces that a fingerprint lists, equal ones numbered, so that words repeated over and over count as often as they stand there."""
    def numbered(listed: Column) -> Column:
        firsts = F.filter(F.sequence(F.lit(0), F.size(listed) - 1), lambda i: ~F.get(listed, i).eqNullSafe(F.get(listed, i - 1)))
        return once(firsts, lambda firsts: F.flatten(F.transform(firsts, lambda first, j: F.transform(
            F.sequence(first, F.coalesce(F.get(firsts, j + 1), F.size(listed)) - 1), lambda i: F.concat(F.get(listed, first), F.when(i > first, (i - first).cast("string")).otherwise(""))))))

    listed = F.regexp_extract_all(fingerprint, F.lit(r"(?:\.|(?!^)\G)([0-9a-f]{6})"), F.lit(1))
    return once(listed, lambda x: F.when(F.size(F.array_distinct(x)) == F.size(x), x).otherwise(once(F.sort_array(x), numbered)))


def likeness(a: Column, b: Column) -> Column:
    """Share of common pieces from 0 to 1, given the pieces of two fingerprints; 1 for two empty texts."""
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where two trees' nodes differ, as (section, paragraph) from 0; equal sections are not entered."""
    size = F.greatest(F.size(a), F.size(b))
    none = F.array().cast("array<bigint>")

    def inside(i: Column) -> Column:
        x, y = F.coalesce(F.get(a, i), none), F.coalesce(F.get(b, i), none)
        at = F.sequence(F.lit(0), F.greatest(F.size(x), F.size(y)) - 1)
        differ = F.filter(at, lambda j: ~F.get(x, j).eqNullSafe(F.get(y, j)))
        return F.when(x == y, F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(
            F.transform(differ, lambda j: F.struct(i.alias("section"), j.alias("paragraph"))))

    return F.flatten(F.transform(F.sequence(F.lit(0), size - 1), inside))


def next_documents(keys: DataFrame, ranges: int = 1000) -> DataFrame:
    """Each document with the one after it by descending id, the first one after the last.

    Takes ``own_id``, ``own_hash`` and other columns, and returns each distinct
    row with ``next_id`` and ``next_hash``. Rows with one id are ordered by
    their hash. Only these numbers are sorted: the ids are cut into ``ranges``
    of about equal size at ids that occur, so that each is ordered by itself,
    and the row at a cut also goes to the range before it. The driver holds the
    cuts only.
    """
    cuts, top = keys.agg(F.percentile_approx("own_id", [i / ranges for i in range(1, ranges)], 10 * ranges), F.max("own_id")).first()
    cuts = F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<bigint>")
    place = lambda part, guest: F.struct(part.alias("part"), F.lit(guest).alias("guest"))
    places = F.array_compact(F.array(
        place(F.col("_part"), 0),
        F.when(F.array_contains(cuts, F.col("own_id")), place(F.col("_part") + 1, 1)),
        F.when(F.col("own_id") == F.lit(top), place(F.lit(0), 1)),
    ))
    order = Window.partitionBy("_at.part").orderBy("_at.guest", F.desc("own_id"), "own_hash")
    following = lambda column: F.lead(column).over(order)
    return (
        keys.distinct()
        .withColumn("_part", F.size(F.filter(cuts, lambda c: c < F.col("own_id"))))
        .withColumn("_at", F.explode(places))
        .withColumns({"next_id": following("own_id"), "next_hash": following("own_hash")})
        .where("_at.guest = 0").drop("_part", "_at")
    )


def with_next_document(docs: DataFrame, ranges: int = 1000) -> DataFrame:
    """Add what the edited form needs of the next document: ``opening``, as long as a third of the own text, and ``next_fingerprint``.

    Texts move by id: whole to their own row's place, and as far as needed to
    the document before them. No task holds a range of texts. Both joins take
    the same columns of the documents, so that one shuffle of the texts serves both.
    """
    docs = docs.select(F.coalesce("doc_id", F.lit(LEAST_ID)).alias("own_id"), F.xxhash64(text_of(), F.isnull("doc_id")).alias("own_hash"), text_of().alias("text"))
    order = next_documents(docs.select("own_id", "own_hash", F.length("text").alias("n_chars")), ranges)
    openings = (
        docs.withColumnsRenamed({"own_id": "next_id", "own_hash": "next_hash"}).join(order, ["next_id", "next_hash"])
        .select("own_id", "own_hash", F.substring("text", F.lit(1), F.floor(F.col("n_chars") / 3).cast("int")).alias("opening"), fingerprint(tree(F.col("text"))).alias("next_fingerprint"))
        .dropDuplicates(["own_id", "own_hash"])
    )
    doc_id = F.when((F.col("own_id") > LEAST_ID) | (F.col("own_hash") == F.xxhash64("text", F.lit(False))), F.col("own_id"))
    return docs.join(openings, ["own_id", "own_hash"]).select(doc_id.alias("doc_id"), "text", "opening", "next_fingerprint")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are.

    In the edited form the last third of the text is replaced by the beginning
    of the next document, which gives known edits to measure the likeness by.
    """
    n = F.length("text")
    edited = F.concat(F.substring("text", F.lit(1), n - F.floor(n / 3).cast("int")), F.col("opening"))
    df = with_next_document(read(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(tree(F.col("text"))).alias("fingerprint"), fingerprint(tree(edited)).alias("edited_fingerprint"), "next_fingerprint",
    )
    done = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint"]
    df = df.select(*done, *(pieces(F.col(c)).alias(f"{c}_pieces") for c in ("fingerprint", "edited_fingerprint", "next_fingerprint")))
    return df.select(
        *done,
        likeness(F.col("fingerprint_pieces"), F.col("edited_fingerprint_pieces")).alias("near_edited"),
        likeness(F.col("fingerprint_pieces"), F.col("next_fingerprint_pieces")).alias("near_next"),
    )
