"""Near-duplicate documents by ProbMinHash, banding and exact comparison.

A text is the set of its shingles of five words, weighted by how often each
occurs. Every shingle sends out arrivals of a Poisson process with its weight
as rate; each arrival falls on one of the registers, which keeps the earliest.
A shingle stops as soon as its next arrival would come after all registers are
set. Equal registers estimate the probability Jaccard similarity; texts that
agree on a band of registers are compared by their whole shingle sets, and
those with a Jaccard similarity of 0.8 or more are linked. Linked texts form
classes. As that similarity does not count repeats, a text with repeated
shingles also gets the bands it has when each shingle weighs one.

Texts with the same words in the same order count as one text, so groups of
copies cost as little as one document. In a large bucket the texts are not
paired with each other: one is compared with all others, and what is then not
in one class is compared where it shares one of its rarest shingles. Two near
texts always do, so no link within a bucket is lost.

Texts without words are near only to equal texts; null counts as empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytime.llm.components import components
from keytime.llm.tables import ROW_KEY, read, with_row_key, written

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 4  # a pair at the limit misses all bands once in 38,000 times
PAIRED = 16  # buckets up to this size are paired at once
CELL = 1000  # texts with a common shingle that meet in one part of the join
COUNTERS = 2**20  # for how often shingles occur; sharing one costs time, not links
BROADCAST_ROWS = 1_000_000  # of 16 bytes each
BLOCK = 2**21  # bytes of text hashed at once

_random = np.random.default_rng(20).integers(0, 2**63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_byte, _odd = _random[:256].copy(), _random[256:]
_byte[ord("A"):ord("Z") + 1] = _byte[ord("a"):ord("z") + 1]
_in_word = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word of all texts in a row, and the number of words of each text."""
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    inside = _in_word[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    with np.errstate(over="ignore"):
        # A polynomial over the bytes of each word, read off the running sum over all.
        powers = np.cumprod(np.full(len(data), _odd[0]))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_byte[data] * powers)])
        back = np.cumprod(np.full(len(data), np.uint64(pow(int(_odd[0]), -1, 2**64))))
        hashes = mix((sums[ends] - sums[starts]) * back[starts])
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, bounds), prepend=0)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """Distinct shingles of all texts: text number, hash of 44 bits and count; and an address of each text's words.

    A text of fewer than five words is one shingle.
    """
    words, n = word_hashes(texts)
    ends = np.cumsum(n)
    address = [xxhash.xxh3_128_digest(words[e - k:e].tobytes() if k else b"-" + t) for t, e, k in zip(texts, ends.tolist(), n.tolist(), strict=True)]
    owner = np.repeat(np.arange(len(texts)), n)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    with np.errstate(over="ignore"):
        total = np.zeros(len(words), np.uint64)
        for j in range(SHINGLE):
            there = np.arange(len(words)) + j < ends[owner]
            total += np.where(there, padded[j:j + len(words)] * _odd[j + 1], np.uint64(0))
        total = mix(total)
    first = np.arange(len(words)) == (ends - n)[owner]
    whole = (np.arange(len(words)) + SHINGLE <= ends[owner]) | first
    keys = np.sort(owner[whole].astype(np.uint64) << np.uint64(44) | total[whole] >> np.uint64(20))
    new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    count = np.diff(new, append=len(keys))
    return (keys[new] >> np.uint64(44)).astype(np.int64), keys[new] & np.uint64(2**44 - 1), count, address


def registers(owner: np.ndarray, hashes: np.ndarray, weight: np.ndarray, texts: int, size: int) -> np.ndarray:
    """The ProbMinHash registers of each text: the shingle of the earliest arrival in each."""
    earliest = np.full(texts * size, np.inf)
    winner = np.zeros(texts * size, np.uint64)
    at, turn = np.zeros(len(owner)), 0
    with np.errstate(over="ignore"):
        while len(owner):
            turn += 1
            draw = mix(hashes + np.uint64(turn) * _odd[9])
            at = at - np.log(((draw >> np.uint64(12)).astype(np.float64) + 1) / 2**52) / weight
            place = owner * size + (mix(draw) % np.uint64(size)).astype(np.int64)
            np.minimum.at(earliest, place, at)
            won = earliest[place] == at
            winner[place[won]] = hashes[won]
            going = at < earliest.reshape(texts, size).max(1)[owner]
            owner, hashes, weight, at = owner[going], hashes[going], weight[going], at[going]
    return winner.reshape(texts, size)


def band_hashes(owner: np.ndarray, hashes: np.ndarray, count: np.ndarray, texts: int) -> list[list[int]]:
    """The distinct bands of each text, with every shingle weighing one and with its count as weight."""

    def bands(owner: np.ndarray, hashes: np.ndarray, weight: np.ndarray, texts: int) -> list[list[int]]:
        rows = registers(owner, hashes, weight, texts, BANDS * ROWS).reshape(texts, BANDS, ROWS)
        with np.errstate(over="ignore"):
            return mix((rows * _odd[20:20 + ROWS]).sum(2) + _odd[40:40 + BANDS]).view(np.int64).tolist()

    some = np.unique(owner)
    found: list[list[int]] = [[] for _ in range(texts)]
    for i, own in zip(some.tolist(), bands(np.searchsorted(some, owner), hashes, np.ones(len(owner)), len(some)), strict=True):
        found[i] = own
    repeats = np.unique(owner[count > 1])  # without repeats both are the same
    there = np.isin(owner, repeats)
    for i, own in zip(repeats.tolist(), bands(np.searchsorted(repeats, owner[there]), hashes[there], count[there], len(repeats)), strict=True):
        found[i] = list(dict.fromkeys(found[i] + own))
    return found


def blocks(texts: list[str | None]) -> Iterator[list[bytes]]:
    """The encoded texts in blocks of bounded size, each text whole."""
    block, size = [], 0
    for text in texts:
        block.append((text or "").encode())
        size += len(block[-1])
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def sketches(docs: DataFrame) -> DataFrame:
    """For each row its key, doc_id, the address of its words, and the hashes of its bands (none without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            addresses, bands = [], []
            for texts in blocks(batch.column("text").to_pylist()):
                owner, hashes, count, address = shingles(texts)
                bands += [b or None for b in band_hashes(owner, hashes, count, len(texts))]
                addresses += address
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (*ROW_KEY, "doc_id")), pa.array(addresses, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=[*ROW_KEY, "doc_id", "node", "bands"])

    return with_row_key(docs.select("doc_id", "text")).mapInArrow(run, f"{ROW_KEY[0]} long, {ROW_KEY[1]} int, doc_id long, node binary, bands array<long>")


def shingle_sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The sorted shingles of the texts of ``nodes`` (node and the key of a row that has it)."""
    if nodes.count() <= BROADCAST_ROWS:
        nodes = F.broadcast(nodes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for texts in blocks(batch.column("text").to_pylist()):
                owner, hashes, _, _ = shingles(texts)
                cuts = np.searchsorted(owner, np.arange(1, len(texts)))
                sets += [s.tobytes() for s in np.split((hashes >> np.uint64(12)).astype(np.uint32), cuts)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array(sets, pa.binary())], names=["node", "shingles"])

    return with_row_key(docs.select("doc_id", "text")).join(nodes, ROW_KEY).select("node", "text").mapInArrow(run, "node binary, shingles binary")


def near_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) of nodes whose shingle sets are similar enough."""
    both = (
        pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), "a")
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb")), "b").select("a", "b", "sa", "sb")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("sa"), batch.column("sb"), strict=True):
                a, b = (np.unique(np.frombuffer(x.as_buffer(), np.uint32)) for x in (a, b))
                common = 0
                if min(len(a), len(b)) >= SIMILARITY * max(len(a), len(b)):
                    merged = np.sort(np.concatenate([a, b]))
                    common = int((merged[1:] == merged[:-1]).sum())
                near.append(common >= SIMILARITY * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return both.mapInArrow(run, "a binary, b binary")


def rarest_shingles(texts: DataFrame) -> DataFrame:
    """The rarest shingles of each text (node, class, shingles), so many that two near texts have one in common.

    All texts order their shingles alike, from rare to frequent. ``rest`` is the
    number of shingles from this one on, ``size`` that of all; ``typical`` says how
    frequent a text's shingles are on average.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for s in batch.column("shingles"):
                np.add.at(total, np.unique(np.frombuffer(s.as_buffer(), np.uint32)) % COUNTERS, 1)
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int32()), pa.array(total[slots], pa.int64())], names=["slot", "n"])

    counts = texts.select("shingles").mapInArrow(count, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    often = np.zeros(COUNTERS, np.int64)
    often[counts["slot"].to_numpy()] = counts["n"].to_numpy()

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                part = batch.slice(start, 100)
                rows, found, rest, size, typical = [], [], [], [], []
                for i, s in enumerate(part.column("shingles")):
                    s = np.unique(np.frombuffer(s.as_buffer(), np.uint32))
                    n = often[s % COUNTERS]
                    first = np.lexsort((s, n))[:len(s) - math.ceil(SIMILARITY * len(s) - 1e-6) + 1]
                    shared = np.flatnonzero(n[first] > 1)
                    rows.append(np.full(len(shared), i))
                    found.append(s[first[shared]].astype(np.int64))
                    rest.append(len(s) - shared)
                    size.append(np.full(len(shared), len(s)))
                    typical.append(np.full(len(shared), int(1000 * n.mean())))
                own = part.select(["node", "class"]).take(pa.array(np.concatenate(rows), pa.int64()))
                yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(np.concatenate(x), pa.int64()) for x in (found, rest, size, typical))],
                    names=["node", "class", "shingle", "rest", "size", "typical"])

    return texts.select("node", "class", "shingles").mapInArrow(pick, "node binary, class binary, shingle long, rest long, size long, typical long")


def pairs_with_typical(rare: DataFrame) -> DataFrame:
    """Pairs (a, b) of the most typical text of each rare shingle and those of other classes."""
    hubs = rare.groupBy("shingle").agg(F.max(F.struct("typical", "node", "class")).alias("hub"))
    return rare.join(hubs, "shingle").where(F.col("class") != F.col("hub.class")).select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b"))


def pairs_by_shingle(rare: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes with a common rare shingle, without those that cannot be near.

    Of each shingle's texts those outside its largest class are compared with
    all; many texts are dealt over a grid of parts.
    """
    main = rare.groupBy("shingle", "class").agg(F.count("*").alias("n")).groupBy("shingle").agg(F.max(F.struct("n", "class")).alias("main"), F.sum("n").alias("all"))
    rows = rare.join(main.where(F.col("all") > F.col("main.n")), "shingle").withColumn("in_main", F.col("class") == F.col("main.class"))
    down, across = F.ceil((F.col("all") - F.col("main.n")) / CELL), F.ceil(F.col("all") / CELL)
    own = lambda parts: F.pmod(F.xxhash64("node"), parts)
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    a = rows.where("not in_main").select("shingle", own(down).alias("i"), every(across).alias("j"), *(F.col(c).alias(f"a_{c}") for c in ("node", "class", "rest", "size")))
    b = rows.select("shingle", every(down).alias("i"), own(across).alias("j"), "in_main", *(F.col(c).alias(f"b_{c}") for c in ("node", "class", "rest", "size")))
    common = SIMILARITY / (1 + SIMILARITY) * (F.col("a_size") + F.col("b_size")) - 1e-6  # shingles that near texts share at least
    near = (F.col("a_class") != F.col("b_class")) & (F.col("in_main") | (F.col("a_node") < F.col("b_node"))) & (F.least("a_rest", "b_rest") >= common)
    return a.join(b, ["shingle", "i", "j"]).where(near).select(F.least("a_node", "b_node").alias("a"), F.greatest("a_node", "b_node").alias("b"))


def with_class(rows: DataFrame, found: DataFrame) -> DataFrame:
    """Add to the rows of nodes the class of each, itself where it has no link."""
    return rows.join(found, "node", "left").withColumn("class", F.coalesce("class", "node"))


def classes(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The sketches of all rows, and for each node linked with another the smallest node of its class."""
    rows = written(sketches(docs), "sketches")
    nodes = rows.where("bands is not null").groupBy("node").agg(F.min(F.struct(*ROW_KEY)).alias("row"), F.min("bands").alias("bands"))
    buckets = nodes.select("node", "row", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    buckets = written(buckets.join(shared, "band"), "buckets")
    sets = written(shingle_sets(docs, buckets.select("node", "row.*").distinct()).dropDuplicates(["node"]), "shingles")
    # One comparison for each text of a bucket finds most classes; only what they leave apart is paired.
    hubs = buckets.groupBy("band").agg(F.min("node").alias("a"))
    star = buckets.join(hubs, "band").where("node != a").select("a", F.col("node").alias("b"))
    links = written(near_pairs(star.distinct(), sets), "near")
    found = components(links)
    # Only buckets that still hold more than one class have anything to compare.
    buckets = with_class(buckets.select("band", "node"), found)
    size = buckets.groupBy("band").agg(F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    still = written(buckets.join(size.where("low != high").drop("low", "high"), "band"), "open-buckets")
    small = still.where(F.col("n") <= PAIRED).groupBy("band").agg(F.collect_list(F.struct("node", "class")).alias("all"))
    small = small.select(F.explode("all").alias("x"), "all").select("x", F.explode(F.filter("all", lambda y: (F.col("x.node") < y["node"]) & (F.col("x.class") != y["class"]))).alias("y"))
    large = written(still.where(F.col("n") > PAIRED).select("node", "class").distinct().join(sets, "node"), "large-buckets")
    rare = written(rarest_shingles(large), "rare-shingles")
    pairs = small.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).union(pairs_with_typical(rare))
    links = written(links.union(near_pairs(pairs.distinct(), sets)), "near")
    found = components(links)
    new = written(near_pairs(pairs_by_shingle(written(with_class(rare.drop("class"), found), "rare-shingles")).distinct(), sets), "near")
    return rows, found if new.isEmpty() else components(links.union(new))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """A row for each row of ``docs``: its key, doc_id, and ``class_id``, the smallest doc_id of its class.

    ``keeper`` is the key of the one row that stands for the class; a null
    doc_id comes after all others.
    """
    rows, found = classes(docs)
    rows = with_class(rows.drop("bands"), found)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEY)
    first = rows.groupBy("class").agg(F.min(order).alias("first"), F.count("*").alias("class_size"))
    return rows.join(first, "class").select(
        *ROW_KEY, "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", F.struct(*(F.col(f"first.{k}") for k in ROW_KEY)).alias("keeper"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class the row with the smallest doc_id, unchanged."""
    kept = near_duplicates(docs).where(F.struct(*ROW_KEY) == F.col("keeper")).select(*ROW_KEY).distinct()
    return with_row_key(docs).join(kept, ROW_KEY, "left_semi").dropDuplicates(ROW_KEY).drop(*ROW_KEY)


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, named by its smallest doc_id, and the class's size."""
    return near_duplicates(read(spark, tables_dir, "documents", "doc_id", "text")).select("doc_id", "class_id", "class_size")
