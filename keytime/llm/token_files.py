"""Token ids in files of independently compressed frames.

A file holds the ids of a range of documents, in ascending order of doc_id:
one zstandard frame for each document, a skippable frame with the doc_ids, and
a seek table at the end, with the sizes and a checksum of every frame. This is
the seekable format of zstandard: any of its tools can unpack a whole file,
while a reader here unpacks only the documents it wants. Ids are unsigned
32-bit numbers, least significant byte first.

Every task writes its own file under a new name, and the table of files names
those that were finished. What a lost task leaves behind is never read.

Null and empty texts have no ids but the one that ends a document. Null doc_ids
come first. Rows with one doc_id are documents of their own. A very long text
is encoded in parts. Of other columns nothing is kept, and an empty table has
no files.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keytime.llm.tables import parts, read, slices, written
from keytime.llm.words import WordMemory, one_thread, words
from keytime.session import work_dir

END_ID = 1
NO_ID = -(2**63)  # stands for a null doc_id

# Numbers of the seekable format, each an unsigned 32-bit number but the flags.
SKIPPABLE_IDS = 0x184D2A50
SKIPPABLE_SEEK_TABLE = 0x184D2A5E
SEEK_TABLE_END = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")

FILES = "shard int, path string, n_documents long, n_tokens long, first_id long, last_id long"


class FrameWriter:
    """Writes frames to an open file, then their doc_ids and the seek table."""

    def __init__(self, file):
        self.file, self.compressor = file, zstandard.ZstdCompressor(level=3, write_checksum=False)
        self.ids, self.table, self.n_tokens = array("q"), array("I"), 0

    def add(self, doc_id: int, ids: bytes) -> None:
        frame = self.compressor.compress(ids)
        self.file.write(frame)
        self.ids.append(doc_id)
        self.table.extend((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.n_tokens += len(ids) // 4

    def _skippable(self, number: int, content: bytes) -> int:
        return self.file.write(struct.pack("<II", number, len(content)) + content)

    def close(self) -> None:
        self.table.extend((self._skippable(SKIPPABLE_IDS, self.ids.tobytes()), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        self._skippable(SKIPPABLE_SEEK_TABLE, self.table.tobytes() + FOOTER.pack(len(self.table) // 3, HAS_CHECKSUMS, SEEK_TABLE_END))


class FrameReader:
    """Reads single documents of a file by its seek table."""

    def __init__(self, file):
        self.file, self.decompressor = file, zstandard.ZstdDecompressor()
        size = file.size()
        frames, flags, end = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if end != SEEK_TABLE_END or flags != HAS_CHECKSUMS:
            raise ValueError("no seek table with checksums at the end of the file")
        table = np.frombuffer(file.read_at(12 * frames, size - FOOTER.size - 12 * frames), "<u4").reshape(-1, 3).astype(np.int64)
        self.starts = np.cumsum(table[:, 0]) - table[:, 0]
        self.sizes, self.n_tokens, self.checksums = table[:, 0], table[:-1, 1] // 4, table[:, 2]
        self.ids = np.frombuffer(file.read_at(int(self.sizes[-1]) - 8, int(self.starts[-1]) + 8), "<i8")

    def document(self, place: int) -> bytes:
        """The ids of the document at this place in the file; a damaged frame is an error."""
        data = self.decompressor.decompress(self.file.read_at(int(self.sizes[place]), int(self.starts[place])))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checksums[place]:
            raise ValueError(f"the frame of document {self.ids[place]} is damaged")
        return data


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct word once."""

    def __init__(self, model: str):
        one_thread()
        self.tokenizer = Tokenizer.from_str(model)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known = WordMemory(self._learn)

    def _learn(self, new: list[str]) -> Iterator[tuple[str, bytes, int]]:
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False), strict=True):
            ids = array("I", found.ids).tobytes()
            yield word, ids, len(ids) + len(word) + 200

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as 32-bit numbers."""
        if len(texts) == 1 and len(own := parts(texts[0])) > 1:
            return [b"".join(ids for part in own for ids in self.encode([part]))]
        own = [words(t) for t in texts]
        self.known.meet(own)
        return [b"".join(map(self.known.__getitem__, ws)) for ws in own]


@lru_cache(maxsize=1)
def word_encoder(model: str) -> WordEncoder:
    """One encoder for all tasks of a worker, with the words it remembers."""
    return WordEncoder(model)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode the texts of ``docs`` (doc_id, text) into files in ``folder``; return the table of files.

    ``tokenizer`` is the path of a file of the tokenizers library, ``folder``
    one that all executors share.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = struct.pack("<I", end_id)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, sink = word_encoder(shared.value), None, None
        context = TaskContext.get()
        system, root = FileSystem.from_uri(folder)
        path = f"{root}/tokens-{context.partitionId():06d}-{context.taskAttemptId()}.zst"
        for whole in batches:
            for batch in slices(whole):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts), strict=True):
                    if writer is None:
                        system.create_dir(root, recursive=True)
                        sink = system.open_output_stream(path, compression=None)
                        writer = FrameWriter(sink)
                    writer.add(NO_ID if doc_id is None else doc_id, ids + end)
        if writer is not None:
            writer.close()
            sink.close()
            row = (context.partitionId(), path, len(writer.ids), writer.n_tokens, writer.ids[0], writer.ids[-1])
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], schema=FILE_SCHEMA)

    # Equal ids are told apart by their texts, so that many null ids fill more than one file.
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    return written(ordered.mapInArrow(run, FILES), "token-files")


FILE_SCHEMA = pa.schema([("shard", pa.int32()), ("path", pa.string()), ("n_documents", pa.int64()), ("n_tokens", pa.int64()),
                         ("first_id", pa.int64()), ("last_id", pa.int64())])


def read_token_files(files: DataFrame, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the files: doc_id, ``start`` (ids of all documents before it), and ``ids`` as bytes.

    With ``doc_ids`` only these documents are unpacked, from the files whose
    range holds them. Every task reads whole files, one document at a time.
    """
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    if wanted is not None:
        placed = placed.where(F.exists(F.lit(wanted.tolist()), lambda x: x.between(F.col("first_id"), F.col("last_id"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, _ = FileSystem.from_uri(folder)
        for batch in batches:
            for path, first in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist(), strict=True):
                with system.open_input_file(path) as file:
                    reader = FrameReader(file)
                    starts = first + np.cumsum(reader.n_tokens) - reader.n_tokens
                    places = np.arange(len(reader.ids)) if wanted is None else np.flatnonzero(np.isin(reader.ids, wanted))
                    # As many documents at a time as stay within a few MB.
                    for group in np.split(places, np.flatnonzero(np.diff(np.cumsum(reader.n_tokens[places]) // 1_000_000)) + 1):
                        own = reader.ids[group]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(own, mask=own == NO_ID), pa.array(starts[group]), pa.array([reader.document(i) for i in group], pa.binary())],
                            names=["doc_id", "start", "ids"])

    n = max(1, files.count())
    return placed.select("shard", "path", "before").repartitionByRange(n, "shard").mapInArrow(run, "doc_id long, start long, ids binary")


def token_file_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ids of all documents to files, read them back, and return place, length and checksum of each document."""
    folder = f"{work_dir(spark, 'token-files')}/files"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read(spark, tables_dir, "documents", "doc_id", "text"), tokenizer, folder)
    return read_token_files(files, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
