"""Alignment of the tokens that two tokenizers make of one text.

Both cut the bytes of the same text. All tokens of both sides are sorted by
their first byte, and the running maximum of their ends is kept; a group
breaks where a token starts at that maximum, so groups are the shortest
stretches that both sides begin and end together. Within a group, every pair of
tokens whose bytes overlap is a link.

No token of either side reaches over a space that follows other text, so
groups lie within words, and each distinct word is aligned only once.

How many documents link a pair of token ids is counted over the whole corpus.
The most frequent pairs, a bounded number, are sent to all tasks; the others
meet their documents in a join, where none of them is frequent.

Texts that are null or empty, or that a tokenizer does not give back byte for
byte, have no tokens. Repeated rows are documents of their own. Long texts are
taken in one piece but word by word. Other columns stay, unless they have the
name of a result. An empty table has an empty result.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType
from tokenizers import Tokenizer

from keytime.llm.bpe import byte_symbols
from keytime.llm.tables import read, slices, written
from keytime.llm.words import WordMemory, one_thread, words

FREQUENT_PAIRS = 1_000_000  # sent to all tasks at most, 13 bytes each
PAIR = 2**32  # a pair of ids is first * PAIR + second


class ByteLevelTokens:
    """First side: a byte-level vocabulary file of the tokenizers library; words are encoded with the space before them."""

    def __init__(self, model: str):
        one_thread()
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        byte = {c: i for i, c in enumerate(byte_symbols())}
        vocab = self.tokenizer.get_vocab(with_added_tokens=True)
        self.bytes = [b""] * (max(vocab.values()) + 1)
        for token, i in vocab.items():
            self.bytes[i] = bytes(byte[c] for c in token)

    def encode(self, own: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast([f" {w}" for w in own], add_special_tokens=False)]


class PieceTokens:
    """Second side: a sentencepiece model, which puts the space before a word itself."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [
            bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i) else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.model.get_piece_size())
        ]

    def encode(self, own: list[str]) -> list[list[int]]:
        found = self.model.encode(own, num_threads=1)
        return [ids or [self.model.piece_to_id("▁")] for ids in found]  # a space at the end of a text is a word of its own


def coalesced(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of the group of each interval: a group ends where the next start reaches the largest end so far."""
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    breaks = np.concatenate([[0], starts[order][1:] >= reached[:-1]])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks)
    return groups


class Aligner:
    """Aligns texts word by word and remembers the words it has met.

    A word is kept as its groups in text form, its links as 64-bit pairs, and
    its numbers of tokens of both sides, groups and links. A word that does
    not come back byte for byte is kept as None.
    """

    def __init__(self, first: str, second: bytes):
        self.sides = ByteLevelTokens(first), PieceTokens(second)
        self.length = [np.array([len(b) for b in side.bytes]) for side in self.sides]
        self.known = WordMemory(self._learn)

    def _learn(self, new: list[str]) -> Iterator[tuple[str, tuple[str, bytes, bytes] | None, int]]:
        """Align words, all laid out in one row of bytes."""
        good, ids = [], ([], [])
        for word, *found in zip(new, *(side.encode(new) for side in self.sides), strict=True):
            raw = f" {word}".encode()
            if all(b"".join([side.bytes[i] for i in own]) == raw for side, own in zip(self.sides, found, strict=True)):
                good.append(word)
                ids[0].append(found[0])
                ids[1].append(found[1])
            else:
                yield word, None, len(word) + 200
        if not good:
            return
        flat = [np.fromiter((i for own in side for i in own), np.int64) for side in ids]
        ends = [np.cumsum(length[own]) for length, own in zip(self.length, flat, strict=True)]
        starts = [e - length[own] for e, length, own in zip(ends, self.length, flat, strict=True)]

        # Each token of the first side is linked to a run of tokens of the second.
        low = np.searchsorted(ends[1], starts[0], "right")
        n = np.searchsorted(starts[1], ends[0], "left") - low
        second = np.repeat(low - (np.cumsum(n) - n), n) + np.arange(n.sum())
        pairs = np.repeat(flat[0], n) * PAIR + flat[1][second]

        group = coalesced(np.concatenate(starts), np.concatenate(ends))
        side = np.repeat([0, 1], [len(flat[0]), len(flat[1])])
        order = np.lexsort((np.concatenate(starts), side, group))
        group, side = np.append(group[order], -1), np.append(side[order], 0)
        after = np.where(group[1:] != group[:-1], ";", np.where(side[1:] != side[:-1], "|", ",")).tolist()
        text = [f"{i}{mark}" for i, mark in zip(np.concatenate(flat)[order].tolist(), after, strict=True)]

        per_word = np.array([[len(a), len(b)] for a, b in zip(*ids, strict=True)])
        at = np.concatenate([[[0, 0]], np.cumsum(per_word, axis=0)])
        links = np.concatenate([[0], np.cumsum(n)])[at[:, 0]]
        groups = np.concatenate([[0], np.cumsum(group[1:] != group[:-1])])[at.sum(axis=1)]
        sizes = np.column_stack([per_word, np.diff(groups), np.diff(links)])
        data, at, links = pairs.tobytes(), at.sum(axis=1).tolist(), (8 * links).tolist()
        for i, word in enumerate(good):
            entry = ("".join(text[at[i]:at[i + 1]]), data[links[i]:links[i + 1]], sizes[i].tobytes())
            yield word, entry, len(word) + len(entry[0]) + len(entry[1]) + 400

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Numbers (tokens of both sides, groups, links) and groups of each text, then its distinct pairs.

        The pairs of all texts come in a row: text, pair, links.
        """
        own = [words(t) if t else [] for t in texts]
        self.known.meet(own)
        numbers, groups, pairs = np.zeros((len(texts), 4), np.int64), [], []
        for i, ws in enumerate(own):
            entries = [self.known[w] for w in ws]
            if not entries or None in entries:
                groups.append("")
                continue
            text, links, sizes = zip(*entries, strict=True)
            groups.append("".join(text)[:-1])
            pairs.append(b"".join(links))
            numbers[i] = np.frombuffer(b"".join(sizes), np.int64).reshape(-1, 4).sum(axis=0)
        pair = np.frombuffer(b"".join(pairs), np.int64)
        text = np.repeat(np.arange(len(texts)), numbers[:, 3])
        order = np.lexsort((pair, text))
        pair, text = pair[order], text[order]
        first = np.flatnonzero(np.diff(pair, prepend=-1) | np.diff(text, prepend=-1))
        return numbers, groups, text[first], pair[first], np.diff(first, append=len(pair))


@lru_cache(maxsize=1)
def aligner(first: str, second: bytes) -> Aligner:
    """One aligner for all tasks of a worker, with the words it remembers."""
    return Aligner(first, second)


NUMBERS = ["n_a", "n_b", "n_groups", "n_links"]


def aligned(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """Replace the text by its alignment.

    ``first`` and ``second`` are the paths of the two vocabulary files. Adds
    the numbers of tokens, groups and links, ``groups`` (ids of both sides,
    such as ``5,7|9;2|3``), the distinct linked ``pairs`` and how many
    ``links`` each has.
    """
    with open(first, encoding="utf-8") as a, open(second, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    kept = [c for c in docs.columns if c not in (text, *NUMBERS, "groups", "pairs", "links")]
    schema = StructType([docs.schema[c] for c in kept])
    for name in NUMBERS:
        schema = schema.add(name, LongType())
    schema = schema.add("groups", StringType()).add("pairs", ArrayType(LongType())).add("links", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = aligner(*shared.value)
        for whole in batches:
            for batch in slices(whole, text):
                numbers, groups, owner, pairs, links = own.align(batch.column(text).to_pylist())
                ends = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (pairs, links.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in kept), *(pa.array(n) for n in numbers.T.copy()), pa.array(groups, pa.string()), *lists], names=schema.names)

    return docs.select(*kept, text).mapInArrow(run, schema)


def pair_counts(alignments: DataFrame) -> DataFrame:
    """For each linked pair the number of documents that hold it, and whether no other pair of its first id has more."""
    counts = written(alignments.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")), "pair-counts")
    first = F.shiftright("pair", 32).alias("first")
    most = counts.groupBy(first).agg(F.max("n").alias("most"))  # no more rows than the first vocabulary has ids
    return counts.select("pair", "n", first).join(F.broadcast(most), "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def frequent_from(counts: DataFrame, limit: int) -> int:
    """The least power of two that at most ``limit`` pairs reach as their number of documents."""
    steps = counts.groupBy(F.floor(F.log2("n")).alias("step")).agg(F.count("*").alias("pairs")).collect()  # 64 rows at most
    least, total = 62, 0
    for row in sorted(steps, key=lambda r: -r["step"]):
        total += row["pairs"]
        if total > limit:
            break
        least = row["step"]
    return 2**least


def with_link_counts(alignments: DataFrame, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Replace ``pairs`` and ``links`` by ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is in more documents than any other
    pair of its first id, or in as many; ``count_sum`` adds up the numbers of
    documents over all links. ``alignments`` is read more than once, so it
    should be a written table.
    """
    counts = written(pair_counts(alignments), "pair-ranks")
    least = frequent_from(counts, frequent_pairs)
    top = counts.where(F.col("n") >= least).orderBy("pair").toArrow()
    columns = [top.column(c).to_numpy() for c in ("pair", "n", "best")]
    shared = alignments.sparkSession.sparkContext.broadcast(columns)
    kept = [c for c in alignments.columns if c not in ("pairs", "links", "n_best", "count_sum")]
    schema = StructType([alignments.schema[c] for c in kept])
    schema = schema.add("n_best", LongType()).add("count_sum", LongType()).add("rare", ArrayType(LongType())).add("rare_links", ArrayType(IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = shared.value
        for batch in batches:
            lists = batch.column("pairs")
            sizes = np.diff(lists.offsets.to_numpy())
            pairs, links = lists.flatten().to_numpy(), batch.column("links").flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(len(batch)), sizes)
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            sums = [np.zeros(len(batch), np.int64) for _ in range(2)]
            np.add.at(sums[0], owner[found], links[found] * best[at[found]])
            np.add.at(sums[1], owner[found], links[found] * n[at[found]])
            ends = pa.array(np.searchsorted(owner[~found], np.arange(len(batch) + 1)), pa.int32())
            rare = [pa.ListArray.from_arrays(ends, pa.array(x)) for x in (pairs[~found], links[~found].astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *map(pa.array, sums), *rare], names=schema.names)

    # Stored with a number for each row, to which the sums over rare pairs return.
    rows = written(alignments.select(*kept, "pairs", "links").mapInArrow(run, schema).withColumn("_row", F.monotonically_increasing_id()), "frequent-links")
    rare = rows.select("_row", F.explode(F.arrays_zip("rare", "rare_links")).alias("link")).select("_row", "link.*")
    sums = rare.join(counts.where(F.col("n") < least), F.col("rare") == F.col("pair")).groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("rare_links")).otherwise(0)).alias("_best"), F.sum(F.col("rare_links") * F.col("n")).alias("_sum"))
    total = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return rows.join(sums, "_row", "left").select(*kept, total("n_best", "_best"), total("count_sum", "_sum"))


def document_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numbers of tokens, groups and links of every document in both vocabularies, and a digest of its groups."""
    first, second = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256")
    rows = aligned(read(spark, tables_dir, "documents", "doc_id", "text"), first, second)
    stored = written(rows.select("doc_id", *NUMBERS, digest, "pairs", "links"), "token-alignments")
    return with_link_counts(stored).select("doc_id", *NUMBERS, "n_best", "count_sum", "groups_sha256")
