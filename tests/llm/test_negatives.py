"""Hard negatives against brute force over small tables with ties, copies and nulls."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from volsmith.llm import negatives, queries

SCHEMA = "vec_id long, vector array<long>, label int, anchor string, rank int"


def brute_force(rows: list[tuple], anchors: set[int], positives: int = 5, most: int = 10) -> list[tuple]:
    found = []
    for at, (anchor_id, anchor, label) in enumerate(rows):
        if anchor_id not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor, v)), i, other) for n, (i, v, other) in enumerate(rows) if n != at)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:positives]:
            fit = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive][:most]
            found += [(anchor_id, positive_id, n + 1, i, -positive, -s) for n, (s, i, _) in enumerate(fit)]
    return sorted(found)


@pytest.mark.parametrize("factor", [1, 1 << 24])
def test_negatives_match_brute_force(spark, monkeypatch, factor):
    """Several blocks; a third of the rows are alike; large values need whole-number products."""
    monkeypatch.setattr(negatives, "VALUES", 12 * 90)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    monkeypatch.setattr(negatives, "FIRST", 2)
    pick = np.random.default_rng(3)
    table = (pick.integers(-9, 10, (6, 12))[pick.integers(0, 6, 600)] + pick.integers(-4, 5, (600, 12))) * factor
    table[100:300] = table[100]
    rows = [(i, v.tolist(), int(pick.integers(0, 4))) for i, v in enumerate(table)]
    rows += [rows[40], rows[40]]  # the same anchor three times
    odd = [(None, [1] * 12, 1, "", 0), (700, None, 1, "", 0), (720, [1] * 12, None, "", 0)]
    vectors = spark.createDataFrame([(*row, "x", 1) for row in rows] + odd, SCHEMA)
    got = negatives.mine(vectors, F.col("vec_id") % 20 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, set(range(0, 800, 20)))


def test_few_rows(spark):
    vectors = spark.createDataFrame([(0, [2, 2], 1, "", 0), (1, [2, 1], 1, "", 0), (2, [1, 1], 2, "", 0), (3, [4], 3, "", 0)], SCHEMA)
    assert negatives.mine(vectors.limit(0), F.lit(True)).count() == 0
    assert negatives.mine(vectors.where("label = 1"), F.lit(True)).count() == 0
    got = negatives.mine(vectors, F.col("vec_id") == 0).collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 2, 6, 4)]  # 8 of row 3 is above the window


def test_embeddings_job(spark, tmp_path):
    """The labels of every seventh vector are shifted before mining, and odd vectors take no part."""
    pick = np.random.default_rng(6)
    table = pick.normal(0, 1, (4, 16))[pick.integers(0, 4, 400)] + pick.normal(0, 0.6, (400, 16)) + 0.5
    rows = [(i, v.astype(np.float32).tolist(), int(pick.integers(0, 10))) for i, v in enumerate(table)]
    odd = [(700, None, 1), (800, [float("nan")] * 16, 1), (900, [None] * 16, 1), (1000, rows[0][1], None)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = [(i, [int(np.floor(256 * x)) for x in v], (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows]
    assert sorted(map(tuple, queries.hard_negatives(spark, str(tmp_path)).collect())) == brute_force(whole, {0, 100, 200, 300})
