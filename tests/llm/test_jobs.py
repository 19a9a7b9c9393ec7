"""Corpus jobs over a small folder of tables against digests made by the libraries and brute force."""

from __future__ import annotations

import base64
import os
import random
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest

from tests.llm.test_search import brute_force
from volsmith.llm import queries, tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def digest(ids) -> int:
    return crc32(np.array(ids, "<u4").tobytes())


def words(count: int, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(["Straße", "tide", "it's", "12", "año", "🙂", "wide,", "low", "harbour"]) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: none, empty, equal, nearly equal and very long ones."""
    base = words(200, 1)
    listed = [None, "", "one two", base, base, base + " end", words(30_000, 2), " \n ", *[words(40, seed) for seed in range(3, 30)]]
    return {7 * i + 3: t for i, t in enumerate(listed)}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, ids string").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.fixture(scope="module")
def token_ids(texts) -> dict[int, list[int]]:
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokens.read_vocabulary(None, queries.VOCABULARY))
    return {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in texts.items()}


def test_packed_documents(spark, folder, token_ids):
    rows = queries.packed_documents(spark, folder).orderBy("doc_id", "piece").collect()
    reached, places = dict.fromkeys(token_ids, 0), {}
    for r in rows:
        ids = token_ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == reached[r["doc_id"]] and len(ids) == r["length"] and r["ids_crc32"] == digest(ids)
        reached[r["doc_id"]] += r["length"]
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert reached == {i: len(ids) for i, ids in token_ids.items()}
    for held in places.values():
        held.sort()
        ends = np.cumsum([length for _, length in held])
        assert [offset for offset, _ in held] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(places) <= -(-sum(reached.values()) // 2048) + 1


def test_token_store(spark, folder, token_ids):
    want, start = [], 0
    for i, ids in sorted(token_ids.items()):
        want.append((i, start, len(ids), digest(ids)))
        start += len(ids)
    got = queries.token_store(spark, folder).select("doc_id", "start", "n_tokens", "ids_crc32")
    assert sorted(map(tuple, got.collect())) == want


def test_document_byte_pairs(spark, folder, texts):
    import tiktoken

    with open(os.path.join(os.environ["TOKENIZER_DIR"], queries.RANKS), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f.read().splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r["doc_id"]: (r["n_tokens"], r["ids_sha256"], r["decoded_sha256"]) for r in queries.document_byte_pairs(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode_ordinary(text or "")
        assert got[i] == (len(ids), sha256(np.array(ids, "<u4").tobytes()).hexdigest(), sha256((text or "").encode()).hexdigest())


def test_document_fingerprints(spark, folder, texts):
    got = {r["doc_id"]: r for r in queries.document_fingerprints(spark, folder).collect()}
    order = sorted(texts, reverse=True)
    for i, following in zip(order, order[1:] + order[:1], strict=True):
        text, other = texts[i] or "", texts[following] or ""
        half = len(text) // 2
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == sha256((text[: len(text) - half] + other[:half]).encode()).hexdigest()
        assert 0 <= got[i]["near_edited"] <= 1 and 0 <= got[i]["near_next"] <= 1
    same = [i for i in texts if texts[i] == texts[24]]
    assert len(same) == 2 and len({got[i]["fingerprint"] for i in same}) == 1 and got[31]["near_next"] == 1
    assert got[38]["near_next"] > 0.8 > 0.2 > got[45]["near_next"]


def test_near_duplicates(spark, folder, texts):
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in queries.near_duplicates(spark, folder).collect()}
    assert got == {i: (group, group == i) for i, group in brute_force(texts, 4).items()}
