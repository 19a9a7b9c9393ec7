"""Exact neighbours by cells against all pairs, on made-up vectors in tight groups."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from volsmith.operators.cells import find_cells, searched_cells
from volsmith.operators.neighbours import exact_knn, kmeans_clusters

SCHEMA = "time_id long, vec array<double>, goal array<double>, side int"


def made(spark, n: int, gaps: int = 0):
    """Vectors around 20 centres, some of them with a missing value, and all of the last ones equal."""
    pick = np.random.default_rng(8)
    x = pick.normal(0, 10, (20, 6))[pick.integers(0, 20, n)] + pick.normal(0, 0.3, (n, 6))
    x[-30:] = x[-1]
    goal = np.roll(x, 1, axis=0)
    for some in (x, goal):
        some[pick.integers(0, n, gaps), pick.integers(0, 6, gaps)] = np.nan
    lists = [[[None if np.isnan(v) else float(v) for v in r] for r in some] for some in (x, goal)]
    return x, goal, spark.createDataFrame([(i * 3, a, b, i % 2) for i, (a, b) in enumerate(zip(*lists, strict=True))], SCHEMA).repartition(6)


@pytest.mark.parametrize("to, group, gaps", [(None, None, 0), ("goal", None, 0), (None, "side", 0), ("goal", "side", 25)])
def test_neighbours_match_all_pairs(spark, to, group, gaps):
    x, goal, df = made(spark, 1500, gaps)
    got = exact_knn(df, 9, group=group, tile=100, to=to).orderBy("time_id", "rank").toPandas()
    assert len(got) == 9 * len(x)
    found = got["nbr_time_id"].to_numpy().reshape(-1, 9) // 3
    dist = got["dist"].to_numpy().reshape(-1, 9)
    ids = np.arange(len(x))
    for i in ids:
        d = np.sqrt(np.nansum((x[i] - (goal if to else x)) ** 2, axis=1))
        allowed = ids[ids % 2 == i % 2] if group else ids
        order = allowed[np.lexsort((allowed, d[allowed], allowed != i))][:9]
        assert found[i].tolist() == order.tolist(), i
        assert dist[i] == pytest.approx(d[order], abs=1e-12)


def test_far_cells_are_skipped(spark):
    _, _, df = made(spark, 4000)
    v = df.select(F.lit(0).alias("grp"), "time_id", "vec", F.col("vec").alias("to"))
    cells, _ = find_cells(v, 4000, 200)
    count = int((cells.size[0] > 0).sum())
    first = searched_cells(v.drop("to"), cells, 9, again=False).count()
    more = searched_cells(v.drop("to").withColumn("limit", F.lit(2.0)), cells, 9, again=True).count()
    assert count > 50 and first + more < 4000 * count / 4


def test_clustering_plans_leave_out_the_centres(spark):
    """The driver keeps the plan text of every clustering round, which must not grow with the vectors."""
    vectors = spark.range(60).selectExpr("id AS time_id", "transform(sequence(0, 99), i -> CAST(hash(id, i) % 1000 AS double) / 7) AS vec")
    clusters = kmeans_clusters(vectors, k=12)
    assert len(clusters._jdf.queryExecution().toString()) < 20_000
    assert {r["cluster"] for r in clusters.collect()} == set(range(12))
