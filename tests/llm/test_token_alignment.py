"""Token alignment against whole texts, encoded by the libraries and linked one pair at a time."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from keytime.llm import token_alignment
from keytime.llm.bpe import byte_symbols
from keytime.llm.tables import written

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = ["", None, " ", "   ", "two  spaces", " a   b ", "a \n b\n\n  c", "x\n \ny", "<|endoftext|> x", "<s></s><unk>", "▁ mark", "東京都 🙂🙂", "a\x1c b\x85 c　 d",
       "tab\tand\x00zero", "it's 'S", "é é", "q" * 3000, "end "]


def plain(texts):
    a = Tokenizer.from_file(FILES[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte = {c: i for i, c in enumerate(byte_symbols())}

    def spans(tokens):
        end, out = 0, []
        for i, raw in tokens:
            out.append((end, end + len(raw), i))
            end += len(raw)
        return out

    docs = []
    for text in texts:
        raw = f" {text or ''}".encode()
        one = [(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text or ''}", add_special_tokens=False).ids]
        two = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        if not text or any(b"".join(r for _, r in side) != raw for side in (one, two)):
            docs.append(None)
            continue
        one, two = spans(one), spans(two)
        cuts = sorted({e for _, e, _ in one} & {e for _, e, _ in two})
        groups, low = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for s, e, i in side if low <= s and e <= cut) for side in (one, two)))
            low = cut
        first, links = 0, []
        for s, e, i in one:
            while two[first][1] <= s:
                first += 1
            links += [(i, j) for t, f, j in two[first:first + e - s + 1] if t < e and f > s]
        docs.append((len(one), len(two), ";".join(groups), len(groups), links))
    counts = Counter(pair for d in docs if d for pair in set(d[4]))
    most = {}
    for (i, _), n in counts.items():
        most[i] = max(most.get(i, 0), n)
    return [
        (d[0], d[1], d[3], len(d[4]), sum(counts[p] == most[p[0]] for p in d[4]), sum(counts[p] for p in d[4]), hashlib.sha256(d[2].encode()).hexdigest())
        if d else (0, 0, 0, 0, 0, 0, "")
        for d in docs
    ]


def made(n):
    rng = random.Random(4)
    return ["".join(rng.choice("aabehnrstT 'é!9\n ") for _ in range(rng.randrange(60))) for _ in range(n)]


def test_equals_plain_computation(spark, corpus, sf001, documents_of):
    texts = [t[:3000] for _, t in documents_of(sf001) if t] + ODD + made(200) + ["the cat", "the cat"]
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.document_alignments(spark, corpus(documents=list(enumerate(texts)))).collect()}
    assert [got[i] for i in range(len(texts))] == plain(texts)


def test_joined_pairs_give_the_same_sums(spark):
    """Whether pairs are sent to the tasks or joined makes no difference."""
    texts = made(60) + ["the cat sat"] * 30
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, extra string, n_best int")
    stored = written(token_alignment.aligned(docs, *FILES), "test-alignments")
    sums = [{r.doc_id: (r.n_best, r.count_sum, r.extra) for r in token_alignment.with_link_counts(stored, n).collect()} for n in (10**6, 20, 0)]
    assert sums[0] == sums[1] == sums[2] == {i: (*row[4:6], "x") for i, row in enumerate(plain(texts))}


def test_empty_table(spark, corpus):
    assert token_alignment.document_alignments(spark, corpus()).count() == 0


def test_no_piece_reaches_over_a_later_space():
    """What makes it right to align word by word."""
    model = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    assert not [p for p in pieces if "▁" in p.lstrip("▁")]
