"""BPE encoding with an index from each symbol pair to its places.

The distinct words of an Arrow batch are laid out as one array of symbols. An
index maps every mergeable pair to all its places in that array; the active
ranks are applied in ascending order, each to all its places at once, and only
the pairs next to a merge enter the index anew. Each worker remembers the
tokens of the words it has met, so a common word is merged once. A worker takes
apart a bounded amount of text at a time, whatever the size of its batches.

Null and empty texts have no tokens. Rows keep their other columns untouched;
repeated rows are encoded alike.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from keytime.llm.tables import SLICE_BYTES, parts, read, slices

WORD_END = "</w>"
REMEMBERED_BYTES = 64 * 2**20  # of words and their tokens that a worker keeps at most; then it starts anew
ENTRY_BYTES = 200  # what a remembered word takes beside its letters and ids


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for the code points from 256 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class PairIndexEncoder:
    """Encoder for a word-level BPE vocabulary file (byte-level symbols, word-end suffix)."""

    def __init__(self, model: dict):
        vocab = model["model"]["vocab"]
        self.tokens = {i: t for t, i in vocab.items()} | {x["id"]: x["content"] for x in model["added_tokens"]}
        self.special = {x["content"]: x["id"] for x in model["added_tokens"]}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.pieces = regex.compile(model["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.inner = np.array([vocab[c] for c in byte_symbols()])
        self.last = np.array([vocab[c + WORD_END] for c in byte_symbols()])
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges])
        self.right = np.array([vocab[b] for _, b in merges])
        self.merged = np.array([vocab[a + b] for a, b in merges])
        self.span = max(self.tokens) + 1
        keys = self.left * self.span + self.right
        self.rank_of_key = np.argsort(keys, kind="stable")
        self.keys = keys[self.rank_of_key]
        self.own = {token: np.int32(i).tobytes() for token, i in self.special.items()}
        self.forget()

    def forget(self) -> None:
        """Drop the remembered words; special tokens stay."""
        self.known, self.known_bytes = dict(self.own), 0

    def split(self, text: str) -> list[str]:
        """The pieces that are encoded one by one; special tokens come out whole."""
        if self.at_special and "<|" in text:
            parts = self.at_special.split(text)
        else:
            parts = [text]
        out: list[str] = []
        for part in parts:
            if part in self.special:
                out.append(part)
            elif part:
                # Lower-casing is by single code points: a final capital sigma is no exception.
                out += self.pieces.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, -1 where the pair is never merged."""
        key = left * self.span + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.rank_of_key[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of tokens of each."""
        raw = [w.encode() for w in words]
        size = np.array([len(w) for w in raw], dtype=np.int64)
        ends = np.cumsum(size)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        ids = self.inner[data]
        ids[ends - 1] = self.last[data[ends - 1]]
        after = np.arange(1, len(ids) + 1)
        after[ends - 1] = -1
        before = np.arange(-1, len(ids) - 1)
        before[ends - size] = -1
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            """Enter the pairs that begin at these places."""
            rank = self._ranks(ids[at], ids[after[at]])
            at, rank = at[rank >= 0], rank[rank >= 0]
            order = np.argsort(rank, kind="stable")
            at, rank = at[order], rank[order]
            starts = np.flatnonzero(np.diff(rank, prepend=-1))
            for r, own in zip(rank[starts].tolist(), np.split(at, starts[1:]), strict=False):
                if r not in places:
                    places[r] = []
                    heapq.heappush(active, r)
                places[r].append(own)

        index(np.flatnonzero(after >= 0))
        while active:
            r = heapq.heappop(active)
            at = np.unique(np.concatenate(places.pop(r)))
            at = at[(ids[at] == self.left[r]) & (after[at] >= 0)]
            at = at[ids[after[at]] == self.right[r]]
            if self.left[r] == self.right[r] and len(at) > 1:
                # In a run such as "aaa" the pairs overlap: take every other one from the left.
                fresh = np.ones(len(at), dtype=bool)
                fresh[1:] = after[at[:-1]] != at[1:]
                i = np.arange(len(at))
                at = at[(i - np.maximum.accumulate(np.where(fresh, i, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], ids[gone] = self.merged[r], -1
            after[at] = beyond = after[gone]
            before[beyond[beyond >= 0]] = at[beyond >= 0]
            left = before[at]
            index(np.concatenate([left[left >= 0], at[beyond >= 0]]))
        kept = ids >= 0
        return ids[kept], np.add.reduceat(kept, ends - size).astype(np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of tokens of each."""
        ids, count = [np.zeros(0, np.int32)], np.zeros(len(texts), np.int64)
        short: list[str] = []
        for i, text in enumerate(texts):
            if len(text) <= SLICE_BYTES:
                short.append(text)
                continue
            if short:
                own, count[i - len(short):i] = self._encode(short)
                ids.append(own)
                short = []
            for part in parts(text):
                own, n = self._encode([part])
                ids.append(own)
                count[i] += n[0]
        if short:
            own, count[len(texts) - len(short):] = self._encode(short)
            ids.append(own)
        return np.concatenate(ids), count

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        numbers: dict[str, int] = {}
        per_text, per_piece = [], []
        for text in texts:
            pieces = self.split(text)
            per_text.append(len(pieces))
            per_piece.append(np.fromiter((numbers.setdefault(p, len(numbers)) for p in pieces), np.int32, len(pieces)))
        if not numbers:
            return np.zeros(0, np.int32), np.zeros(len(texts), np.int64)
        if self.known_bytes > REMEMBERED_BYTES:
            self.forget()
        new = [p for p in numbers if p not in self.known]
        if new:
            ids, count = self.encode_words(new)
            data, ends = ids.astype(np.int32).tobytes(), (4 * np.cumsum(count)).tolist()
            self.known.update((p, data[a:b]) for p, a, b in zip(new, [0, *ends], ends, strict=False))
            self.known_bytes += len(data) + sum(map(len, new)) + ENTRY_BYTES * len(new)
        tokens = [self.known[p] for p in numbers]
        ids, count = np.frombuffer(b"".join(tokens), np.int32), np.array([len(t) // 4 for t in tokens])
        start = np.cumsum(count) - count
        piece = np.concatenate(per_piece)
        n = count[piece]
        end = np.cumsum(n)
        out = ids[np.repeat(start[piece] - (end - n), n) + np.arange(end[-1])]
        bounds = np.concatenate([[0], end])[np.concatenate([[0], np.cumsum(per_text)])]
        return out, np.diff(bounds)


def vocabulary(path: str | None = None) -> dict:
    """The vocabulary file; by default the word-level one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return json.load(f)


def joined_tokens(lists: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The text of each list of ids: its vocabulary entries joined by a space."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(lists.flatten())), " ")


def entries(encoder: PairIndexEncoder) -> pa.Array:
    """The vocabulary by id; null where an id is free."""
    return pa.array([encoder.tokens.get(i) for i in range(encoder.span)], pa.string())


def encode(df: DataFrame, model: dict, text: str = "text", out: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Add the array of token ids of ``text`` and, if ``decoded`` names a column, the text they decode to.

    Columns that already have these names are replaced. The encoder (a few
    MB, whatever the corpus) is broadcast. Decoding in the same pass needs no
    second Python worker beside each task.
    """
    shared = df.sparkSession.sparkContext.broadcast(PairIndexEncoder(model))
    df = df.drop(out, *([decoded] if decoded else []))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value
        tokens = entries(encoder) if decoded else None
        for whole in batches:
            for batch in slices(whole, text):
                ids, n = encoder.encode([t or "" for t in batch.column(text).to_pylist()])
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pa.array(ids))
                added = {out: lists} | ({decoded: joined_tokens(lists, tokens)} if decoded else {})
                yield pa.RecordBatch.from_arrays([*batch.columns, *added.values()], names=[*batch.schema.names, *added])

    schema = StructType([*df.schema.fields]).add(out, ArrayType(IntegerType()))
    return df.mapInArrow(run, schema.add(decoded, StringType()) if decoded else schema)


def decode(df: DataFrame, model: dict, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the text of the token ids: their vocabulary entries joined by a space; null ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(entries(PairIndexEncoder(model)).to_pylist())
    df = df.drop(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = pa.array(shared.value, pa.string())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, joined_tokens(batch.column(ids), tokens)], names=[*batch.schema.names, out])

    return df.mapInArrow(run, StructType([*df.schema.fields]).add(out, StringType()))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document: number of tokens and digests of ids and decoded text."""
    df = encode(read(spark, tables_dir, "documents", "doc_id", "text"), vocabulary(), decoded="decoded")
    return df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
