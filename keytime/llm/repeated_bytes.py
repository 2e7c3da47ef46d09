"""Removal of long byte strings that occur more than once, by suffix arrays.

All strings of 200 bytes are compared, wherever they start. So that equal ones
meet, each goes with its anchor, the position in it whose 16 bytes have the
smallest hash. Strings with one anchor follow each other and form a segment of
the text. Only the hashes of segments are shuffled at first:

* an anchor that occurs once has no repeated string;
* a segment that occurs twice is repeated as a whole;
* different segments around equal anchors, as at the ends of a copied passage,
  are compared byte by byte in suffix arrays of bounded size.

The suffix arrays are built by two-stage sorting: only suffixes smaller than
their successors are sorted directly, the others are induced from them in one
scan over the buckets. Two neighbours whose common prefix has 200 bytes are
repeated. Where very many different segments share one anchor, the digests of
their strings are counted instead, which splits such a group over all tasks.

Null texts count as empty; repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from keytime.llm.near_dedup import blocks, mix
from keytime.llm.tables import ROW_KEY, read, with_row_key, written

LENGTH = 200
GRAM = 16
CROWDED = 5000  # segments around one anchor from which on digests are counted
GROUP_SEGMENTS = 2000  # about half a megabyte in each suffix array
BROADCAST_ROWS = 1_000_000


def small(df: DataFrame) -> DataFrame:
    """A table marked for broadcast if it has few rows, so that the other side need not move; else as it is."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, bytes]:
    """For all texts in a row: text number, start, number of strings and anchor hash of each segment; and the joined texts."""
    joined = b"".join(texts)
    none = np.zeros(0, np.int64)
    if max(map(len, texts), default=0) < LENGTH:
        return none, none, none, none, joined
    width = LENGTH - GRAM + 1
    eight = np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, np.uint8), 8).copy().view(np.uint64).ravel()
    with np.errstate(over="ignore"):
        grams = mix(eight[:-8] * np.uint64(0x9E3779B97F4A7C15) + mix(eight[8:]))
    # Smallest hash in each span of ``width`` places, the leftmost if equal: the place is kept in the low half.
    packed = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    rows = np.concatenate([packed, np.full(-len(packed) % width, 2**64 - 1, np.uint64)]).reshape(-1, width)
    ahead = np.minimum.accumulate(rows, 1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], 1)[:, ::-1].ravel()
    n = len(grams) - width + 1
    anchor = (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & np.uint64(2**32 - 1)).astype(np.int64)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)[:n]
    inside = np.arange(n) + LENGTH <= ends[owner]
    new = inside & ((np.diff(anchor, prepend=-1) != 0) | (np.diff(owner, prepend=-1) != 0))
    starts = np.flatnonzero(new)
    counts = np.add.reduceat(inside, starts) if len(starts) else none
    return owner[starts], starts - (ends - sizes)[owner[starts]], counts, grams[anchor[starts]].view(np.int64), joined


def segment_rows(docs: DataFrame) -> DataFrame:
    """A row for each segment: key of the document, start, number of strings, hashes of the anchor and of the whole segment."""
    names = [*ROW_KEY, "start", "n", "anchor", "segment"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            keys = [batch.column(k).to_numpy() for k in ROW_KEY]
            for texts in blocks(batch.column("text").to_pylist()):
                owner, start, n, anchor, joined = segments(texts)
                first = start + np.concatenate([[0], np.cumsum([len(t) for t in texts])])[owner]
                whole = [xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(first.tolist(), (first + n - 1 + LENGTH).tolist(), strict=True)]
                columns = [*(k[done + owner] for k in keys), start.astype(np.int32), n.astype(np.int32), anchor, np.array(whole, np.uint64).view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)
                done += len(texts)

    return docs.select(*ROW_KEY, "text").mapInArrow(run, f"{ROW_KEY[0]} long, {ROW_KEY[1]} int, start int, n int, anchor long, segment long")


def suffix_array(data: bytes, places: np.ndarray) -> np.ndarray:
    """The given places of ``data`` in the order of the suffixes that begin there, compared by ``LENGTH`` bytes at least.

    With a place whose suffix is larger than its successor, the successor must be given too.
    """
    text = np.frombuffer(data + b"\0", np.uint8).astype(np.int16)
    text[-1] = -1
    # Smaller than the successor: by the next byte that differs.
    change = np.flatnonzero(np.diff(text))
    smaller = (text[change] < text[change + 1])[np.searchsorted(change, np.arange(len(data)))]
    given = np.zeros(len(data) + 1, bool)
    given[places] = True
    direct = np.array(sorted(places[smaller[places]].tolist(), key=lambda i: data[i:i + LENGTH + 1]), np.int64)
    direct = direct[np.argsort(text[direct], kind="stable")]
    cuts = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    out = []

    def induce(found: np.ndarray, byte: int) -> np.ndarray:
        """Place the larger suffixes one step to the left; those with the same first byte are returned."""
        before = found[found > 0] - 1
        before = before[given[before] & ~smaller[before]]
        first = text[before]
        later = before[first != byte]
        order = np.argsort(text[later], kind="stable")
        for part in np.split(later[order], np.flatnonzero(np.diff(text[later[order]])) + 1):
            if len(part):
                induced[text[part[0]]].append(part)
        return before[first == byte]

    last = len(data) - 1
    if last >= 0 and given[last]:  # its successor is the end of the text, which comes before all
        induced[text[last]].append(np.array([last]))
    for byte in range(256):
        part = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        while len(part):
            out.append(part)
            part = induce(part, byte)
        part = direct[cuts[byte]:cuts[byte + 1]]
        if len(part):
            out.append(part)
            induce(part, byte)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def repeated_starts(pieces: list[bytes], counts: list[int]) -> list[np.ndarray]:
    """For each segment the strings, by number, that also occur elsewhere in the segments."""
    data = b"".join(pieces)
    sizes, counts = np.array([len(p) for p in pieces]), np.array(counts)
    begin = np.cumsum(sizes) - sizes
    own = np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    text = np.frombuffer(data, np.uint8)
    # After the last string of each segment, go on to the first suffix that is smaller than its successor.
    rising = np.append(np.flatnonzero(text[:-1] < text[1:]), len(text) - 1)
    until = rising[np.searchsorted(rising, begin + counts - 1)] + 1
    more = until - (begin + counts)
    more = np.maximum(more, 0)
    extra = np.repeat(begin + counts - (np.cumsum(more) - more), more) + np.arange(more.sum())
    order = suffix_array(data, np.union1d(own, extra))
    counted = np.zeros(len(data), bool)
    counted[own] = True
    order = order[counted[order]].tolist()
    common = np.array([data[a:a + LENGTH] == data[b:b + LENGTH] for a, b in zip(order, order[1:], strict=False)], bool)
    repeated = np.zeros(len(data), bool)
    repeated[np.array(order)[np.append(common, False) | np.append(False, common)]] = True
    return [np.flatnonzero(repeated[b:b + n]) for b, n in zip(begin.tolist(), counts.tolist(), strict=True)]


def with_bytes(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add to the rows of ``wanted`` (key, start, n, ...) the bytes of their segments."""
    others = [c for c in wanted.columns if c not in ROW_KEY]
    lists = wanted.groupBy(*ROW_KEY).agg(F.collect_list(F.struct(*others)).alias("_wanted"))
    texts = docs.select(*ROW_KEY, F.encode("text", "UTF-8").alias("_bytes")).join(small(lists), ROW_KEY).dropDuplicates(ROW_KEY)
    cut = lambda w: F.struct(*(w[c].alias(c) for c in others), F.substring("_bytes", w["start"] + 1, w["n"] + (LENGTH - 1)).alias("piece"))
    return texts.select(*ROW_KEY, F.inline_outer(F.transform("_wanted", cut)))


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """Where strings that also occur elsewhere begin: key of the document, first start, and end of the starts.

    ``docs`` has the row key and ``text``.
    """
    rows = written(segment_rows(docs), "segments")
    place = F.struct(*ROW_KEY, "start", "n")
    distinct = rows.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(place).alias("at"))
    varied = distinct.groupBy("anchor").agg(F.count("*").alias("variants"), F.max("copies").alias("most")).where("variants > 1 or most > 1")
    found = written(distinct.join(varied.drop("most"), "anchor"), "repeated-segments")

    copied = found.where("copies > 1").select("anchor", "segment")
    whole = rows.join(small(copied), ["anchor", "segment"]).select(*ROW_KEY, "start", (F.col("start") + F.col("n")).alias("end"))

    mixed = found.where("variants > 1").select("anchor", "copies", "variants", "at.*")
    mixed = written(with_bytes(docs, mixed), "pieces")
    groups = max(1, mixed.where(F.col("variants") < CROWDED).count() // GROUP_SEGMENTS)

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        out = []
        found = repeated_starts([bytes(p) for p in group["piece"]], group["n"].tolist())
        for key, key2, start, copies, at in zip(*(group[c] for c in (*ROW_KEY, "start", "copies")), found, strict=True):
            if copies == 1 and len(at):
                cuts = np.flatnonzero(np.diff(at) != 1)
                firsts, lasts = at[np.concatenate([[0], cuts + 1])], at[np.append(cuts, len(at) - 1)]
                out += [(key, key2, start + a, start + b + 1) for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True)]
        return pd.DataFrame(out, columns=[*ROW_KEY, "start", "end"])

    kind = f"{ROW_KEY[0]} long, {ROW_KEY[1]} int, start int, end int"
    compared = mixed.where(F.col("variants") < CROWDED).groupBy(F.pmod(F.xxhash64("anchor"), F.lit(groups))).applyInPandas(compare, kind)

    strings = F.transform(F.sequence(F.lit(0), F.col("n") - 1), lambda i: F.struct(
        (F.col("start") + i).alias("start"), F.md5(F.substring("piece", i + 1, F.lit(LENGTH))).alias("digest")))
    digests = mixed.where(F.col("variants") >= CROWDED).select(*ROW_KEY, "copies", F.inline_outer(strings))
    twice = digests.groupBy("digest").agg(F.count("*").alias("times")).where("times > 1").select("digest")
    crowded = digests.where("copies = 1").join(twice, "digest").select(*ROW_KEY, "start", (F.col("start") + 1).alias("end"))
    return whole.union(compared).union(crowded)


def without_repeats(docs: DataFrame, text: Column | str = "text") -> DataFrame:
    """Add ``removed``, the byte ranges that go (pairs of start and end, in order), and ``kept``, the bytes that stay."""
    keyed = with_row_key(docs.drop("removed", "kept").withColumn("text", text if isinstance(text, Column) else F.col(text)))
    ranges = repeated_ranges(keyed.select(*ROW_KEY, "text"))
    lists = written(ranges.groupBy(*ROW_KEY).agg(F.collect_set(F.struct("start", "end")).alias("_ranges")), "ranges")
    joined = keyed.join(small(lists), ROW_KEY, "left").drop(*ROW_KEY)
    out = StructType([f for f in joined.schema.fields if f.name != "_ranges"]).add("removed", ArrayType(ArrayType(IntegerType()))).add("kept", BinaryType())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept = [], []
            for value, ranges in zip(batch.column("text").to_pylist(), batch.column("_ranges").to_pylist(), strict=True):
                data, runs = (value or "").encode(), []
                for start, end in sorted((r["start"], r["end"] - 1 + LENGTH) for r in ranges or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], end)
                    else:
                        runs.append([start, end])
                edges = [0, *(x for r in runs for x in r), len(data)]
                removed.append(runs)
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            columns = [batch.column(f.name) for f in out.fields[:-2]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary())], names=out.names)

    return joined.mapInArrow(run, out)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without repeated strings: its size, what was removed, and a digest of the rest."""
    length = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r[1] - r[0])
    return without_repeats(read(spark, tables_dir, "documents", "doc_id", "text")).select(
        "doc_id", (F.length("kept") + length).cast("long").alias("n_bytes"), length.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
