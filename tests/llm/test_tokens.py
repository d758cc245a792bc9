"""Token files and packing: exact round trips against the tokenizer run on whole texts."""

import random
import tracemalloc
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from fieldobs.llm import packing, tokenfiles
from fieldobs.llm.tokenizing import Encoder, encoder, tokenizer_path

#: Texts made up for the test: odd white space, marks, control strings, no spaces, other scripts.
TEXTS = ["", None, " ", "a  b", "a   b", "a \n b", "a\n  \n\tb  ", "it's we'll  'S", "wo.\nNe xt.\nMe",
         "a.. b!? c", "\x1c a\x1c b", "É é", "<|endoftext|> a", "b <|endoftext|> a<|startoftext|>b", "ΑΣ ΑΣ. b", "a　 b",
         "a" * 3000 + " b", "word " * 9000, "x.\n\ny", "it 's 'save it'save", "12 3.4,5",
         "a\x01 b \x01 c.\x01! \x01\x01 d"]


def whole_ids(name, text, end, plain_control=False):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = plain_control
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [end], dtype="<u4")


@pytest.mark.parametrize("plain_control", [False, True])
@pytest.mark.parametrize("name, spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_pieces_give_the_ids_of_whole_texts(name, spaced, plain_control):
    got = encoder(tokenizer_path(name), spaced, plain_control).encode([t or "" for t in TEXTS])
    assert got == [whole_ids(name, t, 0, plain_control)[:-1].tobytes() for t in TEXTS]


class Counting:
    """A tokenizer that counts the texts it is given."""

    def __init__(self, tokenizer):
        self.tokenizer, self.texts = tokenizer, 0

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.tokenizer.encode_batch_fast(texts, **options)


@pytest.mark.parametrize("name, spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_new_words_are_encoded_together(name, spaced):
    found = Encoder(tokenizer_path(name), spaced)
    found._tokenizer = Counting(found._tokenizer)
    text = " ".join(f"word{i}" for i in range(5000))
    assert found.encode([text]) == [whole_ids(name, text, 0)[:-1].tobytes()]
    assert found._tokenizer.texts < 100


@pytest.mark.parametrize("name, spaced", [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)])
def test_long_pieces_are_not_remembered(name, spaced):
    found = Encoder(tokenizer_path(name), spaced)
    found.encode(["a b"])
    tracemalloc.start()
    found.encode([" ".join(f"{i}-" * 30 for i in range(1000, 3000))])
    found.encode(["a b"])
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 100_000


@pytest.mark.parametrize("top", [1, 2, 9, 300, 70_000, 2**60])
def test_packed_ids_read_back(top):
    rng = random.Random(top)
    for n in (0, 1, 59, 127, 128, 129, 1000):
        ids = np.array([rng.randrange(top) if rng.random() < 0.9 else 0 for _ in range(n)], dtype=np.uint64)
        words, blocks = tokenfiles.pack(ids)
        assert tokenfiles.unpack(words, blocks, n).tolist() == ids.tolist()


def documents(spark, texts, kind="doc_id long, text string, n_tokens string"):
    return spark.createDataFrame([(i * 7 % 101, t, "clash") for i, t in enumerate(texts)], kind)


def test_token_files_hold_every_document_in_order(spark, scratch):
    docs = documents(spark, TEXTS).repartition(3)
    tokenfiles.write_token_files(docs, tokenizer_path("byte_bpe_50k.json"), f"{scratch}/tokens")
    start, want = 0, []
    for doc_id, text in sorted((i * 7 % 101, t) for i, t in enumerate(TEXTS)):
        ids = whole_ids("byte_bpe_50k.json", text, 0)
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = tokenfiles.read_token_files(spark, f"{scratch}/tokens").collect()
    assert sorted(map(tuple, got)) == want


def test_packing_places_every_piece_once(spark):
    docs = documents(spark, TEXTS + ["some words"] * 50)
    rows = packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=64).collect()
    ids = [(i * 7 % 101, whole_ids("word_bpe_49k.json", t, 1))
           for i, t in enumerate(TEXTS + ["some words"] * 50)]
    want = [(d, k // 64, k, len(x[k:k + 64]), zlib.crc32(x[k:k + 64].tobytes()))
            for d, x in ids for k in range(0, len(x), 64)]
    assert sorted(tuple(r)[:5] for r in rows) == sorted(want)
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert len(by_sequence) <= sum(len(x) for _, x in ids) / 64 * 1.05 + 1


def test_two_pieces_replace_the_smallest():
    # Filling greedily gives 60 + 35 and wastes 5; 60 + 25 + 15 is full.
    fillings = packing.plan_fillings({60: 1, 35: 1, 25: 1, 15: 1}, 100)
    assert (1, [60, 25, 15]) in fillings


def test_plan_uses_each_piece_once():
    rng = random.Random(5)
    counts = {rng.randrange(1, 513): rng.randrange(1, 40) for _ in range(300)}
    used = {}
    for times, filling in packing.plan_fillings(counts, 512):
        assert sum(filling) <= 512
        for size in filling:
            used[size] = used.get(size, 0) + times
    assert used == counts


def test_no_documents_give_no_rows(spark, scratch):
    none = documents(spark, [])
    assert packing.pack_documents(none, tokenizer_path("word_bpe_49k.json")).count() == 0
    tokenfiles.write_token_files(none, tokenizer_path("byte_bpe_50k.json"), f"{scratch}/none")
    assert tokenfiles.read_token_files(spark, f"{scratch}/none").count() == 0
