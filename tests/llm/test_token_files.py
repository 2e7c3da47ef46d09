"""Token files against the tokenizers library, and as files of the seekable format."""

import os
import random
import zlib

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from keytime.llm import token_files
from keytime.llm.words import words
from keytime.session import work_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = ["", None, " ", "  two  spaces ", "a \n b", "x\n \ny", "<|endoftext|> x<|startoftext|>y", "ΣΑΣ Σ", "a\x1c b\x85 c　 d", " ́x", "it 's 'S", "z" * 3000]


def expected(rows):
    """(doc_id, start, n_tokens, crc32) by encoding whole texts, in order of doc_id."""
    t = Tokenizer.from_file(TOKENIZER)
    out, start = [], 0
    for doc_id, text in sorted(rows):
        ids = np.array([*t.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_equals_library(spark, corpus, sf001, documents_of):
    rng = random.Random(2)
    made = ["".join(rng.choice("abe 's!9\n\t") for _ in range(rng.randrange(60))) for _ in range(200)]
    rows = list(enumerate([t for _, t in documents_of(sf001)] + ODD + made))
    rng.shuffle(rows)
    got = token_files.token_file_documents(spark, corpus(documents=rows)).collect()
    assert sorted(tuple(r) for r in got) == expected(rows)


def test_words_join_to_the_text():
    for text in ["", "a b", " a  b ", "a\n b \n c", "\x1c x", "a\n b c"]:
        assert " ".join(words(text)) == text


def written_files(spark, rows):
    folder = f"{work_dir(spark, 'test-token-files')}/files"
    docs = spark.createDataFrame(rows, "doc_id long, text string, extra string")
    return token_files.write_token_files(docs, TOKENIZER, folder), folder


def test_single_documents_and_other_tools(spark):
    files, folder = written_files(spark, [(i, f"number {i} of many", "x") for i in range(50)])
    whole = {r.doc_id: bytes(r.ids) for r in token_files.read_token_files(files, folder).collect()}
    some = token_files.read_token_files(files, folder, [3, 49, 99]).collect()
    assert {r.doc_id: bytes(r.ids) for r in some} == {i: whole[i] for i in (3, 49)}
    plain = b""
    for row in files.orderBy("shard").collect():
        with open(row.path, "rb") as file:
            plain += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert plain == b"".join(whole[i] for i in sorted(whole))


def test_null_and_repeated_ids_and_empty_table(spark):
    files, folder = written_files(spark, [(None, "a b", None), (4, "c", None), (None, None, None), (4, "c", None)])
    got = token_files.read_token_files(files, folder).collect()
    assert sorted((r.doc_id or 0, len(r.ids) // 4) for r in got) == [(0, 1), (0, 3), (4, 2), (4, 2)]
    assert token_files.read_token_files(*written_files(spark, [])).count() == 0


def test_damage_is_found(spark, tmp_path):
    files, folder = written_files(spark, [(1, "some words here", None)])
    data = bytearray(open(files.first().path, "rb").read())
    with open(tmp_path / "x.zst", "wb") as file:
        # The last byte of the checksum of the only document.
        data[-(9 + 12 + 1)] ^= 1
        file.write(data)
    from pyarrow.fs import LocalFileSystem

    with LocalFileSystem().open_input_file(str(tmp_path / "x.zst")) as file, pytest.raises(ValueError, match="damaged"):
        token_files.FrameReader(file).document(0)


