"""Known answers and laws of the operators on small hand-built tables.

Rows here are made up for the tests: each bucket's prices are chosen so that the
weighted price equals a listed value (bid = ask = value, sizes 1).
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from volsmith.functions.aggregates import line_fit
from volsmith.operators import align, paths, prices, volatility
from volsmith.operators.prepare import rmspe
from volsmith.plans.neighbour_queries import neighbourhood_plan
from volsmith.sources.tables import BOOK_SCHEMA, TRADE_SCHEMA

X = [1.0, 2.0, 4.0, 3.0, 10.0]


def book_rows(values, stock=1, time=7, seconds=None, level2=True):
    seconds = seconds or list(range(len(values)))
    rows = []
    for s, v in zip(seconds, values):
        p2 = v if level2 else None
        rows.append((stock, time, s, v, v, p2, p2, 1, 1, 1 if level2 else None, 1 if level2 else None))
    return rows


def trade_rows(prices_, sizes, stock=1, time=7, seconds=None):
    seconds = seconds or list(range(len(prices_)))
    return [(stock, time, s, p, z, 1) for s, p, z in zip(seconds, prices_, sizes)]


@pytest.fixture
def book_x(spark):
    # Shuffled row order and one exact repeat: neither may change any result.
    rows = book_rows(X)
    rows = [rows[3], rows[0], rows[4], rows[1], rows[2], rows[2]]
    return spark.createDataFrame(rows, BOOK_SCHEMA)


def test_wap_of_level(spark):
    df = spark.createDataFrame([(1, 7, 0, 99.0, 101.0, None, None, 30, 10, None, None)], BOOK_SCHEMA)
    from volsmith.functions.columns import wap

    assert df.select(wap(1)).first()[0] == pytest.approx(100.5)
    assert df.select(wap(2)).first()[0] is None


def test_realized_volatility(spark, book_x):
    r = volatility.realized_volatility(book_x).first()
    assert r["rv"] == pytest.approx(1.578993, abs=1e-6)
    assert r["ticks"] == 5


def test_single_tick_has_zero_volatility(spark):
    df = spark.createDataFrame(book_rows([1.3]), BOOK_SCHEMA)
    assert volatility.realized_volatility(df).first()["rv"] == 0.0


def test_rv_ignores_price_scale(spark, book_x):
    scaled = book_x.select(*[(F.col(c) * 3.7).alias(c) if "price" in c else F.col(c) for c in book_x.columns])
    a = volatility.realized_volatility(book_x).first()["rv"]
    b = volatility.realized_volatility(scaled).first()["rv"]
    assert a == pytest.approx(b, rel=1e-12)


def test_quarticity(spark, book_x):
    r = volatility.quarticity(book_x).first()
    assert r["rqq"] == pytest.approx(3256.969452, abs=1e-5)
    short = spark.createDataFrame(book_rows([1.0, 2.0, 3.0]), BOOK_SCHEMA)
    assert volatility.quarticity(short).first()["rqq"] is None


def test_direction_counts(spark, book_x):
    r = volatility.direction_counts(book_x).first()
    assert (r["up_ticks"], r["down_ticks"]) == (3, 1)


def test_price_distribution_and_tendency(spark):
    df = spark.createDataFrame(trade_rows(X, [5, 10, 10, 30, 10]), TRADE_SCHEMA)
    r = volatility.price_distribution(df).first()
    assert r["price_iqr"] == pytest.approx(2.0)
    assert r["price_abs_diff"] == pytest.approx(2.0)
    assert r["price_energy"] == pytest.approx(26.0)
    assert (r["above_mean"], r["below_mean"]) == (1, 3)
    assert volatility.price_tendency(df).first()["tendency"] == pytest.approx(700.0)


def test_line_fit(spark):
    ys = [1.0, 3.0, 0.0, 4.0, 0.0, 7.0]
    df = spark.createDataFrame([tuple(ys)], [f"y{i}" for i in range(6)])
    cols = [F.col(f"y{i}") for i in range(6)]
    r3 = df.select(*[v.alias(k) for k, v in line_fit(cols, 3.0).items()]).first()
    r6 = df.select(line_fit(cols, 6.0)["intercept"]).first()[0]
    assert r3["slope"] == pytest.approx(0.714286, abs=1e-6)
    assert r3["error"] == pytest.approx(28.571429, abs=1e-6)
    assert r3["intercept"] == pytest.approx(2.857143, abs=1e-6)
    assert r6 == pytest.approx(5.0, abs=1e-9)


def test_trades_rebased_by_book_offset(spark):
    book = spark.createDataFrame(book_rows([1.0, 1.0], seconds=[5, 9]), BOOK_SCHEMA)
    trade = spark.createDataFrame(trade_rows([1.0, 1.0], [1, 1], seconds=[3, 9]), TRADE_SCHEMA)
    out = {(r["kind"], r["seconds_in_bucket"]): r["rebased_second"] for r in align.rebase_offsets(book, trade).collect()}
    assert out == {("book", 5): 0, ("book", 9): 4, ("trade", 3): -2, ("trade", 9): 4}


def test_second_grid_fill(spark):
    book = spark.createDataFrame(book_rows([1.0, 2.0], seconds=[0, 590]), BOOK_SCHEMA)
    g = align.fill_second_grid(book)
    assert g.count() == 600
    last = g.where(F.col("second") >= 540).agg(F.avg("bid_price1")).first()[0]
    assert last == pytest.approx(1.166667, abs=1e-6)


def test_tick_found_through_seams(spark):
    row = [(1, 7, 0, 0.999, 1.001, 0.998, 1.002, 1, 1, 1, 1)]
    df = spark.createDataFrame(row, BOOK_SCHEMA)
    assert prices.tick_size(df).first()["tick"] == pytest.approx(0.001, rel=1e-9)
    e = prices.price_edges(df).first()
    assert e["start_price"] == pytest.approx(10.0, rel=1e-9)
    assert e["end_price"] == pytest.approx(10.0, rel=1e-9)


@pytest.mark.parametrize(
    "n,sizes",
    [(1, [20, 50, 100]), (6, []), (25, [12, 25]), (50, [12, 25, 50]), (7, [7]), (150, [20, 50, 100])],
)
def test_neighbourhood_sizes(n, sizes):
    assert neighbourhood_plan(n)[1] == sizes


def test_path_order_recovers_chronology(spark):
    import pandas as pd

    # Buckets A, B, C with (start, end) = (2, 3), (0, 1), (1, 2); ranks 1, 2, 3.
    pts = {1: (2.0, 3.0), 2: (0.0, 1.0), 3: (1.0, 2.0)}
    costs = [abs(pts[v][0] - pts[u][1]) for u in (1, 2, 3) for v in (1, 2, 3)]
    order = paths.best_orders(pd.Series([costs]), pd.Series([3]))[0]
    assert [o + 1 for o in order] == [2, 3, 1]
    vec = spark.createDataFrame(
        [(t, [s], [e]) for t, (s, e) in {10: (2.0, 3.0), 11: (0.0, 1.0), 12: (1.0, 2.0)}.items()],
        "time_id long, start_vec array<double>, end_vec array<double>",
    )
    edges = spark.createDataFrame([(10, 1, 10, 0.0), (10, 2, 11, 1.0), (10, 3, 12, 1.0)], "time_id long, rank int, nbr_time_id long, dist double")
    p = paths.order_paths(edges, vec, 3).orderBy("pos").collect()
    assert [r["nbr_time_id"] for r in p] == [11, 12, 10]
    dists = []
    for r in p:
        dists.append(r["within_dist"])
        if r["gap_dist"] is not None:
            dists.append(r["gap_dist"])
    assert dists == pytest.approx([1.0, 0.0, 1.0, 0.0, 1.0])
    g = paths.gap_stats(spark.createDataFrame(p)).first()
    assert g["dist_mean"] == pytest.approx(0.6)
    assert g["dist_amin"] == 0.0
    assert g["ind"] == 2 and g["dist_to_next"] == -1.0


def test_rmspe(spark):
    df = spark.createDataFrame([(1.0, 1.1), (2.0, 1.8)], "y double, p double")
    assert df.select(rmspe(F.col("y"), F.col("p"))).first()[0] == pytest.approx(0.1)


def test_results_ignore_partitioning(spark, root01):
    from volsmith.sources.tables import read_book

    book = read_book(spark, root01)
    a = volatility.realized_volatility(book.repartition(3)).agg(F.sum("rv")).first()[0]
    b = volatility.realized_volatility(book.repartition(17, "seconds_in_bucket")).agg(F.sum("rv")).first()[0]
    assert math.isclose(a, b, rel_tol=1e-12)


@pytest.mark.parametrize("n", [1, 2, 5, 6, 1001, 4000])
def test_grouped_median_is_exact(spark, n):
    import random

    from volsmith.operators.volatility import grouped_median

    random.seed(n)
    # Made-up values with repeats, two groups of different sizes.
    vals = [(g, float(random.randint(0, 50))) for g in (0, 1) for _ in range(n + g)]
    df = spark.createDataFrame(vals, "k int, v double")
    got = {r["k"]: r["v_median"] for r in grouped_median(df, "k", "v", accuracy=100).collect()}
    for g in (0, 1):
        xs = sorted(v for k, v in vals if k == g)
        m = len(xs)
        want = (xs[(m - 1) // 2] + xs[m // 2]) / 2
        assert got[g] == pytest.approx(want)
