"""Tokens, packing and token stores against the tokenizer libraries and exact round trips."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from volsmith.llm import bpe, packing, tables, tokens, wavelet
from volsmith.session import work_dir

#: Made-up texts with odd white space, signs, scripts and a special token's name.
ODD = ["", " ", "a", "  two  spaces ", "it's 'll 've' don't''s", "x\n\n y\t z \r\n", "中文 テスト　ñandú", "<|endoftext|> as text", "a" * 3000, "\x1c \x85\xa0!"]
SCHEMA = "doc_id long, text string, ids string, length int"


@pytest.fixture(scope="module")
def vocabulary():
    return tokens.read_vocabulary(None, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    from tokenizers import Tokenizer

    found = Tokenizer.from_str(vocabulary)
    found.encode_special_tokens = True
    return lambda text: found.encode(text, add_special_tokens=False).ids


def odd_documents(spark):
    """Nulls, repeated rows and ids, and columns whose names the operators also use."""
    rows = [(i * 3 % 11, t, "x", 1) for i, t in enumerate(ODD)] + [(5, None, "x", 1), (5, "same", None, 1), (5, "same", None, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def noise(count: int) -> list[str]:
    pick = random.Random(4)
    return ["".join(pick.choice("aabest'' \n\t.!12ñ中\xa0rvlm") for _ in range(pick.randrange(50))) for _ in range(count)]


@pytest.mark.parametrize("sizes", [(16_000_000, 50_000, 1 << 18), (500, 7, 5)])
def test_encoded_words_give_the_library_ids(vocabulary, library, monkeypatch, sizes):
    for name, size in zip(("GROUP", "CALL", "JOINED"), sizes, strict=True):
        monkeypatch.setattr(tokens, name, size)
    texts = [*ODD, *noise(2000)]
    pick = random.Random(7)
    texts += ["".join(pick.choice(["a", "Bé", "ß", ".", "\n", ",", " ", " the", "ª", "ɐ", "'s", "7", "#", "²", "!\n", ")"]) for _ in range(30)) for _ in range(2000)]
    encode = tokens.WordEncoder(vocabulary)
    assert [np.frombuffer(x, "<u4").tolist() for x in encode(texts)] == [library(t) for t in texts]


def test_byte_pairs_match_the_library_and_decode():
    import tiktoken

    raw = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    coder = bpe.PairMerger(ranks, remembered=50)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    for text, ids in zip([*ODD, *noise(3000), every], coder.encode([*ODD, *noise(3000), every]), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()
        assert coder.offsets(ids)[-1] == len(text.encode())


def test_byte_pair_documents_round_trip(spark):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    docs = odd_documents(spark)
    got = bpe.decode_documents(bpe.encode_documents(docs, ranks), ranks).collect()
    assert sorted((r["doc_id"], bytes(r["decoded"]).decode()) for r in got) == sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    assert bpe.encode_documents(docs.limit(0), ranks).count() == 0


def test_plan_uses_every_piece_once_and_wastes_little():
    counts = np.bincount(np.random.default_rng(1).gamma(2, 200, 20000).astype(int) % 2048 + 1, minlength=2049)
    used, sequences = np.zeros_like(counts), 0
    for lengths, times in packing.plan(counts):
        assert sum(lengths) <= 2048 and times > 0
        np.add.at(used, list(lengths), times)
        sequences += times
    assert (used == counts).all()
    assert sequences <= -(-int(counts @ np.arange(2049)) // 2048) + 1


def test_packed_documents_fill_sequences_without_gaps(spark, vocabulary, library):
    docs = odd_documents(spark)
    rows = packing.pack_documents(docs, vocabulary, capacity=64).collect()
    places: dict[int, list[tuple[int, int]]] = {}
    for r in rows:
        assert r["length"] * 4 == len(r["ids"]) and (r["length"] == 64 or r["piece"] == 0)
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for held in places.values():
        held.sort()
        assert [o for o, _ in held] == np.cumsum([0, *(n for _, n in held)])[:-1].tolist() and sum(held[-1]) <= 64
    assert sum(r["length"] for r in rows) == sum(len(library(r["text"] or "")) + 1 for r in docs.collect())
    assert packing.pack_documents(docs.limit(0), vocabulary).count() == 0
    with pytest.raises(ValueError, match="capacity"):
        packing.pack(spark.createDataFrame([(1, 9)], "doc_id long, length long"), ["doc_id"], capacity=8)


def test_one_common_length_is_spread_over_hash_parts(spark):
    pieces = tables.stored(spark.range(5000).select(F.col("id").alias("doc_id"), F.lit(700).cast("long").alias("length")), "test-pieces")
    packed = packing.pack(pieces, ["doc_id"])
    assert packed.select("sequence_id").distinct().count() == 2500
    assert "_part" in packed._jdf.queryExecution().executedPlan().toString()


def test_wavelet_matrix_answers_as_an_array():
    values = np.random.default_rng(2).integers(0, 300, 3001).astype(np.uint32)
    matrix = wavelet.WaveletMatrix.build(values)
    assert (matrix.values() == values).all()
    assert [matrix.access(i) for i in range(0, 3001, 97)] == values[::97].tolist()
    for value in (0, 7, 299, 511, 5000):
        assert matrix.rank(value, 2000) == (values[:2000] == value).sum()
        assert (matrix.find(value) == np.flatnonzero(values == value)).all()


def test_store_gives_documents_back_in_order(spark, vocabulary, library):
    docs = odd_documents(spark)
    path = work_dir(spark, "test-store")
    wavelet.write_tokens(docs, vocabulary, path)
    want = [(r["doc_id"], library(r["text"] or "") + [0]) for r in sorted(docs.collect(), key=lambda r: (r["doc_id"], r["text"] or ""))]
    got = wavelet.read_documents(spark, path).orderBy("start").collect()
    assert [(r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in got] == want
    token = want[3][1][0]
    found = {(r["doc_id"], r["position"]) for r in wavelet.find_token(spark, path, token).collect()}
    assert found == {(d, i) for d, ids in want for i, t in enumerate(ids) if t == token}


def test_empty_store(spark, vocabulary):
    path = work_dir(spark, "test-store")
    wavelet.write_tokens(odd_documents(spark).limit(0), vocabulary, path)
    assert wavelet.read_documents(spark, path).count() == 0
