"""Laws and brute-force checks of the jobs whose result is not one fixed table."""

from __future__ import annotations

import math
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from volsmith.operators import neighbours as nb
from volsmith.operators import prices as pr
from volsmith.plans import coverage_queries, neighbour_queries, prepare_queries, tick_queries
from volsmith.sources.tables import read_book, read_labels, read_trade


@pytest.fixture(scope="module")
def vectors(spark, root01):
    v = pr.panel_vectors(pr.scaled_panel(read_book(spark, root01))).toPandas()
    return {int(r.time_id): np.array([np.nan if x is None else x for x in r.avg_vec], dtype=float) for r in v.itertuples()}, v


def _brute(vecs, k):
    ids = sorted(vecs)
    out = {}
    for a in ids:
        d = [(b != a, float(np.sqrt(np.nansum((vecs[a] - vecs[b]) ** 2))), b) for b in ids]
        out[a] = sorted(d)[:k]
    return out


def test_exact_knn_matches_brute_force(spark, root01, vectors):
    vecs, _ = vectors
    got = neighbour_queries.bucket_knn_exact(spark, root01).toPandas()
    k = min(100, len(vecs))
    want = _brute(vecs, k)
    assert len(got) == len(vecs) * k
    for a, rows in got.groupby("time_id"):
        rows = rows.sort_values("rank")
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows["nbr_time_id"].iloc[0] == a and rows["dist"].iloc[0] == 0.0
        assert rows["nbr_time_id"].tolist() == [b for _, _, b in want[a]]
        assert np.allclose(rows["dist"].to_numpy(), [d for _, d, _ in want[a]], rtol=1e-12, atol=0)


def test_exact_knn_is_symmetric_and_tiling_independent(spark, vectors):
    _, v = vectors
    df = spark.createDataFrame(v[["time_id", "avg_vec"]])
    one = nb.exact_knn(df, 10, vec="avg_vec").toPandas()
    many = nb.exact_knn(df, 10, vec="avg_vec", tile=7).toPandas()
    key = ["time_id", "rank"]
    a, b = one.sort_values(key).reset_index(drop=True), many.sort_values(key).reset_index(drop=True)
    assert a.equals(b)
    full = nb.exact_knn(df, len(v), vec="avg_vec").toPandas()
    d = {(r.time_id, r.nbr_time_id): r.dist for r in full.itertuples()}
    assert all(d[(x, y)] == d[(y, x)] for (x, y) in d)


def test_clusters_are_a_kmeans_fixed_point(spark, root01, vectors):
    vecs, _ = vectors
    labels = neighbour_queries.bucket_clusters(spark, root01).toPandas()
    lab = dict(zip(labels.time_id, labels.cluster))
    assert set(lab) == set(vecs)
    used = sorted(set(lab.values()))
    assert used == list(range(len(used))) and len(used) <= 12
    means = {c: np.mean([np.nan_to_num(vecs[t]) for t in lab if lab[t] == c], axis=0) for c in used}
    for t, c in lab.items():
        x = np.nan_to_num(vecs[t])
        own = np.linalg.norm(x - means[c])
        assert all(own <= np.linalg.norm(x - means[o]) + 1e-9 for o in used)


def test_clustered_neighbours_laws(spark, root01):
    e = neighbour_queries.bucket_knn_clustered(spark, root01).toPandas()
    cl = dict(neighbour_queries.bucket_clusters(spark, root01).toPandas()[["time_id", "cluster"]].itertuples(index=False))
    sizes = {c: sum(1 for v in cl.values() if v == c) for c in set(cl.values())}
    for a, rows in e.groupby("time_id"):
        rows = rows.sort_values("rank")
        assert rows["nbr_time_id"].iloc[0] == a and rows["dist"].iloc[0] == 0.0
        assert all(cl[b] == cl[a] for b in rows["nbr_time_id"])
        assert rows["dist"].is_monotonic_increasing
        m = min(130, sizes[cl[a]])
        assert len(rows) == m - min(30, m - min(100, m))


def test_approx_knn_recall(spark, root01, vectors):
    vecs, _ = vectors
    k = min(100, len(vecs))
    want = _brute(vecs, k)
    got = neighbour_queries.bucket_knn_approx(spark, root01).toPandas()
    recalls = []
    for a, rows in got.groupby("time_id"):
        assert rows.sort_values("rank")["nbr_time_id"].iloc[0] == a
        assert len(rows) >= 0.9 * k
        kth = want[a][-1][1]
        exact = {b for _, _, b in want[a]}
        hits = sum(1 for b, d in zip(rows["nbr_time_id"], rows["dist"]) if b in exact or d <= kth)
        recalls.append(hits / len(rows))
    assert np.mean(recalls) >= 0.9


def test_path_order_is_optimal(spark, root01):
    nh = neighbour_queries.neighbourhood(spark, root01)
    path = nh.path().toPandas()
    vec = {int(r.time_id): (np.array(r.start_vec, dtype=float), np.array(r.end_vec, dtype=float)) for r in nh.vectors.toPandas().itertuples()}
    edges = nh.edges.where(F.col("rank") <= 6).toPandas()
    for a, rows in path.groupby("time_id"):
        order = rows.sort_values("pos")["nbr_time_id"].tolist()
        ranked = edges[edges.time_id == a].sort_values("rank")["nbr_time_id"].tolist()

        def cost(seq):
            return sum(float(np.sqrt(np.nansum((vec[v][0] - vec[u][1]) ** 2))) for u, v in zip(seq, seq[1:]))

        best = min(cost(list(p)) for p in permutations(ranked))
        assert cost(order) == pytest.approx(best, rel=1e-9, abs=1e-12)
        assert cost(order) <= cost(ranked) + 1e-12


def test_row_and_group_folds(spark, root01):
    labels = read_labels(spark, root01)
    n = labels.count()
    rf = prepare_queries.row_folds(spark, root01).toPandas()
    counts = rf["fold"].value_counts()
    assert set(counts.index) <= set(range(5)) and len(rf) == n
    assert all(abs(c - n / 5) <= 3 * math.sqrt(n) for c in counts)
    gf = prepare_queries.group_folds(spark, root01).toPandas()
    assert len(gf) == n
    per_bucket = gf.groupby("time_id")["fold"].nunique()
    assert (per_bucket == 1).all()
    sizes = gf.drop_duplicates("time_id")["fold"].value_counts()
    assert sizes.max() - sizes.min() <= 1


def test_quantile_normal_accuracy(spark, root01):
    from statistics import NormalDist

    out = prepare_queries.quantile_normal_transform(spark, root01).toPandas()
    tr, te = prepare_queries._split_rows(spark, root01)
    base = tr.unionByName(te).toPandas()
    merged = base.merge(out, on=["stock_id", "time_id", "split"], suffixes=("", "_z"))
    nd = NormalDist()
    for c in ("rv1", "trade_rv"):
        train_vals = np.sort(base.loc[base.split == "train", c].dropna().to_numpy())
        knots = np.quantile(train_vals, np.linspace(0, 1, 2000))
        probs = np.linspace(0, 1, 2000)
        for x, z in zip(merged[c], merged[f"{c}_z"]):
            if x is None or (isinstance(x, float) and math.isnan(x)):
                assert z is None or math.isnan(z)
                continue
            fwd = np.interp(x, knots, probs)
            bwd = 1 - np.interp(-x, -knots[::-1], 1 - probs[::-1])
            f = min(max(0.5 * (fwd + bwd), 1e-7), 1 - 1e-7)
            assert abs(nd.cdf(z) - f) <= 1e-3


def test_mean_impute_and_minmax_laws(spark, root01):
    mi = prepare_queries.mean_impute(spark, root01).toPandas()
    tr, _ = prepare_queries._split_rows(spark, root01)
    before = tr.toPandas()
    for c in ("rv1", "trade_rv"):
        assert mi.loc[mi.split == "train", c].mean() == pytest.approx(before[c].mean(), rel=1e-9)
        assert mi[c].notna().all()
    mm = prepare_queries.minmax_scale(spark, root01).toPandas()
    for c in ("rv1", "trade_rv"):
        t = mm.loc[mm.split == "train", c].dropna()
        assert t.min() == pytest.approx(-1.0) and t.max() == pytest.approx(1.0)


def test_approximate_sketches(spark, root01):
    q = tick_queries.approx_trade_price_quartiles(spark, root01).toPandas()
    t = read_trade(spark, root01).dropDuplicates(["stock_id", "time_id", "seconds_in_bucket"]).toPandas()
    groups = {k: np.sort(g["price"].to_numpy()) for k, g in t.groupby(["stock_id", "time_id"])}
    for r in q.itertuples():
        p = groups[(r.stock_id, r.time_id)]
        n = len(p)
        tol = math.ceil(0.01 * n)
        for val, frac in ((r.q25, 0.25), (r.q75, 0.75)):
            ranks = np.nonzero(p == val)[0]
            assert len(ranks) and min(abs(ranks - frac * (n - 1))) <= tol + 1e-9
    d = tick_queries.approx_wap_distinct(spark, root01).toPandas()
    exact = tick_queries.wap_distinct_counts(spark, root01).toPandas()
    m = d.merge(exact, on=["stock_id", "time_id"])
    for a, e in zip(m["approx_count_unique"], m["wap1_count_unique"]):
        assert (a == e) if e < 20 else abs(a - e) <= 0.05 * e


def test_ingest_partitions_distinct_rows(spark, root01):
    clean = coverage_queries.book_ingest(spark, root01)
    distinct = read_book(spark, root01, "train").unionByName(read_book(spark, root01, "test")).distinct()
    quarantined = distinct.count() - clean.count()
    assert quarantined >= 0
    assert clean.distinct().count() == clean.count()
    assert clean.subtract(distinct).count() == 0


def test_label_ingest(spark, root01):
    t = prepare_queries.label_ingest(spark, root01).toPandas()
    assert not t.duplicated(["stock_id", "time_id"]).any()
    assert (t["row_id"] == t["stock_id"].astype(str) + "-" + t["time_id"].astype(str)).all()
    assert (t.loc[t.split == "train", "target"] > 0).all()
    assert t.loc[t.split == "test", "target"].isna().all()
