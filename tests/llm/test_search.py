"""Nearest vectors and near duplicates against brute force, and the corpus pipeline."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from volsmith.llm import duplicates, nearest


def test_nearest_vectors_match_brute_force(spark):
    pick = np.random.default_rng(5)
    table = pick.integers(-40, 40, (700, 6))
    table[100:400] = table[100]  # one vector repeated often: many ties
    vectors = spark.createDataFrame([(i, row.tolist(), 0) for i, row in enumerate(table)] + [(None, [1], 0), (900, None, 0)], "vec_id long, vector array<long>, rank int")
    got = nearest.top_k(vectors, F.col("vec_id") % 50 == 0, 7).orderBy("query_id", "rank").collect()
    want = []
    for query in range(0, 700, 50):
        best = sorted((-int(table[query] @ table[i]), i) for i in range(700) if i != query)[:7]
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert [tuple(r) for r in got] == want
    assert nearest.top_k(vectors.limit(0), F.lit(True)).count() == 0
    few = nearest.top_k(vectors.where("vec_id < 3"), F.col("vec_id") == 0, 7).collect()
    assert sorted(r["vec_id"] for r in few) == [1, 2]


@pytest.mark.parametrize("factor", [1, 1 << 20])
def test_groups_of_candidates_lose_no_vector(monkeypatch, factor):
    """Clustered vectors, so that groups are passed over; the larger ones need whole-number products."""
    monkeypatch.setattr(nearest, "GROUP", 64)
    pick = np.random.default_rng(8)
    vectors = (pick.integers(-50, 50, (12, 8))[pick.integers(0, 12, 3000)] + pick.integers(-2, 3, (3000, 8))) * factor + pick.integers(0, 3, (3000, 8))
    vec_ids, own = pick.permutation(3000), np.arange(0, 3000, 40)
    pivots = nearest.spread_pivots(vectors.astype(float), 12)
    at, rows, scores = nearest.best_of_block(vectors[own], own, vectors, vec_ids, pivots, 9)
    for query, row in enumerate(own):
        best = sorted((-int(vectors[row] @ vectors[i]), int(vec_ids[i])) for i in range(3000) if i != row)[:9]
        assert sorted(zip((-scores[at == query]).tolist(), vec_ids[rows[at == query]].tolist(), strict=True)) == best


def test_odd_vectors_take_no_part(spark):
    rows = [(1, [0.5, -0.01]), (2, [float("nan"), 1.0]), (3, [float("-inf")]), (4, None), (5, [None, 1.0])]
    got = spark.createDataFrame(rows, "vec_id int, embedding array<float>").select("vec_id", nearest.scaled("embedding", 64).alias("v")).collect()
    assert {r["vec_id"]: r["v"] for r in got} == {1: [32, -1], 2: None, 3: None, 4: None, 5: None}


def brute_force(texts: dict[int, str | None], words: int) -> dict[int, int]:
    sets, group = {}, {i: i for i in texts}
    for i, text in texts.items():
        held = (text or "").encode().lower().split()
        sets[i] = {tuple(held[j : j + words]) for j in range(max(1, len(held) - words + 1))} if held else set()
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if group[a] < group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return group


@pytest.mark.parametrize("tile", [8, 256])
def test_near_duplicates_match_brute_force(spark, monkeypatch, tile):
    """A chain of edits links texts whose ends are unlike, and a large group spans many tiles."""
    monkeypatch.setattr(duplicates, "TILE", tile)
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [pick.choice(words) for _ in range(120)]
    texts: dict[int, str | None] = {1: None, 2: "", 3: "One two", 4: "one  TWO\n", 5: "one two three", 900: " ".join(base)}
    for i in range(10, 130):
        copy = list(base)
        for _ in range(pick.randrange(9)):
            copy[pick.randrange(len(copy))] = pick.choice(words)
        texts[i] = " ".join(copy)
    for i in range(200, 260):
        texts[i] = " ".join(pick.choice(words) for _ in range(30))
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, component_id int")
    got = duplicates.group_near_duplicates(docs, words=4).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_force(texts, 4)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_no_documents_have_no_duplicates(spark):
    assert duplicates.group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = duplicates.components(links.union(links)).collect()
    assert {r["id"]: r["component"] for r in got} == {i: 1 for i in range(1, 61)}


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    """Made-up documents: an insult, some noise, and three near copies among clean ones."""
    pick = random.Random(8)
    clean = [" ".join(pick.choice(["sea", "tide", "boat", "sail", "wind", "rope", "mast", "oar", "net", "pier"]) for _ in range(80)) for _ in range(30)]
    texts = [*clean, clean[0] + " end", clean[0], "what an idiot, you moron", None, *(f"{w}### {w}$$$ o%%% {w}&&& " * 9 for w in clean[1].split()[:8])]
    spark.createDataFrame([(i, t, "en", "s", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {*range(30), 33}


def test_only_near_copies_are_dropped_where_ids_repeat_or_are_missing(spark):
    """Made-up texts: different ones under the same id, and some without an id."""
    a, b, c, d = (" ".join(f"{name}{n}" for n in range(60)) for name in "abcd")
    rows = [(1, a), (1, b), (1, b), (2, a + " end"), (2, c), (None, d), (None, c + " end"), (None, "more words"), (3, None), (4, "")]
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, source string")
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    want = [(1, a), (1, b), (2, c), (None, d), (None, "more words"), (3, None), (4, "")]
    assert got.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in got.collect()} == set(want) and got.count() == len(want)
