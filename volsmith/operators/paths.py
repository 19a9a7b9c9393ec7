"""Local re-ordering of each bucket's nearest buckets, and features along the path.

Bucket labels are shuffled in time. For each anchor, its ``p`` nearest buckets are put
in the order whose end-to-start price jumps are smallest, which recovers a local
chronology. ``p`` is at most 6, so each anchor's cost matrix has at most 36 entries
and the search over its 720 orders runs vectorised in one Pandas UDF per batch.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from volsmith.operators.neighbours import euclid

MAX_PATH = 8


@lru_cache(maxsize=None)
def _orders(p: int) -> np.ndarray:
    """All orders of ``p`` items, lexicographic."""
    return np.array(list(permutations(range(p))), dtype=np.int64)


def best_orders(costs: pd.Series, sizes: pd.Series) -> pd.Series:
    """For each row, the order of ``size`` buckets with the smallest sum of gaps.

    ``costs`` holds the row-major ``size × size`` matrix of ``‖start(v) − end(u)‖``.
    Ties go to the lexicographically first order, since orders are enumerated in
    lexicographic order and ``argmin`` returns the first minimum.
    """
    out = [None] * len(costs)
    sizes_arr = sizes.to_numpy()
    for p in np.unique(sizes_arr):
        idx = np.nonzero(sizes_arr == p)[0]
        p = int(p)
        if p == 1:
            for i in idx:
                out[i] = [0]
            continue
        orders = _orders(p)
        mat = np.stack([np.asarray(costs.iloc[i], dtype=float) for i in idx]).reshape(len(idx), p, p)
        u, v = orders[:, :-1], orders[:, 1:]
        total = mat[:, u, v].sum(axis=2)
        best = orders[np.argmin(total, axis=1)]
        for j, i in enumerate(idx):
            out[i] = best[j].tolist()
    return pd.Series(out)


def order_paths(edges: DataFrame, vectors: DataFrame, p: int) -> DataFrame:
    """``(time_id, pos, nbr_time_id, within_dist, gap_dist)`` for ranks 1..p of each anchor.

    ``vectors`` holds ``start_vec`` and ``end_vec`` per bucket.
    """
    if p > MAX_PATH:
        raise ValueError(f"path length {p} above {MAX_PATH}: the order search grows as p!")
    e = edges.where(F.col("rank") <= p).select("time_id", "rank", "nbr_time_id")
    ends = vectors.select(F.col("time_id").alias("u_id"), F.col("end_vec").alias("u_end"))
    starts = vectors.select(F.col("time_id").alias("v_id"), F.col("start_vec").alias("v_start"))
    u = e.select("time_id", F.col("rank").alias("ru"), F.col("nbr_time_id").alias("u_id"))
    v = e.select("time_id", F.col("rank").alias("rv"), F.col("nbr_time_id").alias("v_id"))
    pairs = u.join(v, "time_id").join(ends, "u_id").join(starts, "v_id")
    pairs = pairs.select("time_id", "ru", "rv", euclid(F.col("v_start"), F.col("u_end")).alias("c"))
    mats = pairs.groupBy("time_id").agg(
        F.array_sort(F.collect_list(F.struct("ru", "rv", "c"))).alias("cells"), F.max("ru").alias("size")
    ).select("time_id", "size", F.transform("cells", lambda x: x["c"]).alias("costs"))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def _best(costs: pd.Series, sizes: pd.Series) -> pd.Series:
        return best_orders(costs, sizes)

    solved = mats.select("time_id", "size", "costs", _best("costs", "size").alias("order"))
    rows = solved.select("time_id", "size", "costs", F.posexplode("order").alias("pos", "idx"))
    nxt = F.lead("idx").over(Window.partitionBy("time_id").orderBy("pos"))
    rows = rows.select(
        "time_id",
        "pos",
        (F.col("idx") + 1).alias("rank"),
        F.element_at("costs", F.col("idx") * F.col("size") + F.col("idx") + 1).alias("within_dist"),
        F.when(nxt.isNotNull(), F.element_at("costs", F.col("idx") * F.col("size") + nxt + 1)).alias("gap_dist"),
    )
    return rows.join(e, ["time_id", "rank"]).select(
        "time_id", F.col("pos").cast("int").alias("pos"), "nbr_time_id", "within_dist", "gap_dist"
    )


def gap_stats(path: DataFrame, missing: float = -1.0) -> DataFrame:
    """Anchor position, gap after the anchor and statistics of the 2p−1 path distances."""
    d = path.select(
        "time_id", "pos", "nbr_time_id", F.explode(F.array("within_dist", "gap_dist")).alias("d")
    ).where(F.col("d").isNotNull())
    stats = d.groupBy("time_id").agg(
        F.avg("d").alias("dist_mean"), F.stddev_pop("d").alias("dist_std"), F.min("d").alias("dist_amin"), F.max("d").alias("dist_amax")
    )
    own = path.where(F.col("nbr_time_id") == F.col("time_id")).select(
        "time_id", F.col("pos").alias("ind"), F.coalesce("gap_dist", F.lit(missing)).alias("dist_to_next")
    )
    return own.join(stats, "time_id").select("time_id", "ind", "dist_to_next", "dist_mean", "dist_std", "dist_amin", "dist_amax")


def successors(path: DataFrame) -> DataFrame:
    """``(time_id, next_time_id)``: the bucket after each anchor in its own path, or null."""
    w = Window.partitionBy("time_id").orderBy("pos")
    p = path.select("time_id", "pos", "nbr_time_id", F.lead("nbr_time_id").over(w).alias("next_time_id"))
    return p.where(F.col("nbr_time_id") == F.col("time_id")).select("time_id", "next_time_id")


def path_price_returns(keys: DataFrame, path: DataFrame, edges_prices: DataFrame, missing: float = -1.0) -> DataFrame:
    """Per keyed (stock, anchor): returns between interleaved start/end prices on the path.

    A key whose bucket has no path keeps its row, as one whose prices are all missing.
    """
    kp = keys.select("stock_id", "time_id").join(path.select("time_id", "pos", "nbr_time_id"), "time_id", "left")
    prices = edges_prices.select("stock_id", F.col("time_id").alias("nbr_time_id"), "start_price", "end_price")
    kp = kp.join(prices, ["stock_id", "nbr_time_id"], "left")
    g = kp.groupBy("stock_id", "time_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "start_price", "end_price"))).alias("cells")
    )
    x = F.flatten(F.transform("cells", lambda c: F.array(c["start_price"], c["end_price"])))
    g = g.select("stock_id", "time_id", x.alias("x"))
    n = F.size("x")
    r = F.zip_with(F.slice("x", 2, n), F.slice("x", 1, n - 1), lambda a, b: F.log(a / b))
    g = g.select("stock_id", "time_id", r.alias("r"), F.exists("x", lambda v: v.isNull()).alias("has_null"))
    m = F.size("r")
    total = F.aggregate("r", F.lit(0.0), lambda acc, v: acc + F.coalesce(v * v, F.lit(0.0)))
    mean = F.aggregate("r", F.lit(0.0), lambda acc, v: acc + v) / m
    g = g.select("*", mean.alias("mean"))
    ss = F.aggregate("r", F.lit(0.0), lambda acc, v: acc + (v - F.col("mean")) * (v - F.col("mean")))
    sample_std = F.when(m > 1, F.sqrt(ss / (m - 1)))
    return g.select(
        "stock_id",
        "time_id",
        F.sqrt(total).alias("dist_window_rv"),
        F.when(F.col("has_null"), F.lit(missing)).otherwise(sample_std).alias("dist_wlr_std"),
        F.when(~F.col("has_null"), F.col("mean")).alias("dist_wlr_mean"),
        F.when(~F.col("has_null"), F.array_min("r")).alias("dist_wlr_amin"),
        F.when(~F.col("has_null"), F.array_max("r")).alias("dist_wlr_amax"),
    )
