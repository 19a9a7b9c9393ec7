"""Nearest time buckets by the distance between their scaled price vectors.

Exact search compares bounded tiles of anchors and candidates with NumPy, keeps only the
best ``k`` candidates per anchor, and merges them by a final ranking; cells of near vectors
that cannot hold a neighbour are skipped (``operators.cells``). Approximate search probes only
the coarse clusters nearest to each anchor.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volsmith.functions.columns import double_array
from volsmith.operators.cells import EDGE_SCHEMA, euclid, nearest_by_cells, tile_topk


def _rank(edges: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("time_id").orderBy(
        (F.col("nbr_time_id") != F.col("time_id")).asc(), F.col("dist").asc(), F.col("nbr_time_id").asc()
    )
    r = edges.select("*", F.row_number().over(order).alias("rank"))
    return r.where(F.col("rank") <= k).select("time_id", "rank", "nbr_time_id", "dist")


def exact_knn(vectors: DataFrame, k: int, vec: str = "vec", group: str | None = None, tile: int = 2048, to: str | None = None) -> DataFrame:
    """``k`` nearest buckets of every bucket, itself first: ``(time_id, rank, nbr_time_id, dist)``.

    With ``group``, candidates are limited to buckets sharing the anchor's group value. With
    ``to``, distances lead to that vector of the candidates instead of ``vec``. More than ``tile``
    buckets are searched cell by cell, see ``operators.cells``.
    """
    v = vectors.select("time_id", (F.col(group) if group else F.lit(0)).alias("grp"), F.col(vec).alias("vec"), F.col(to or vec).alias("to"))
    n = v.count()
    if n > tile:
        return _rank(nearest_by_cells(v, n, k, tile), k)
    anchors = v.select("grp", "time_id", "vec")
    cands = v.select(F.col("grp").alias("c_grp"), F.col("time_id").alias("c_time_id"), F.col("to").alias("c_vec"))
    return _rank(anchors.groupBy("grp").cogroup(cands.groupBy("c_grp")).applyInPandas(tile_topk(k), EDGE_SCHEMA), k)


def kmeans_clusters(vectors: DataFrame, k: int = 12, seed: int = 0, vec: str = "vec", max_rounds: int = 1000) -> DataFrame:
    """k-means labels per bucket, refined to a fixed point and numbered densely.

    MLlib's ``KMeans`` gives the initial centres; Lloyd rounds then repeat until no bucket
    changes cluster, so every vector is nearest to the mean of its own cluster. A cluster that
    loses all its vectors starts again from the vector farthest from its centre.
    """
    v = vectors.select("time_id", F.transform(F.col(vec), lambda x: F.coalesce(x, F.lit(0.0))).alias("vec")).persist()
    distinct = v.select("vec").distinct().count()
    kk = max(1, min(k, distinct))
    model = KMeans(k=kk, seed=seed, maxIter=100, tol=0.0, featuresCol="features").fit(
        v.select(array_to_vector("vec").alias("features"))
    )
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    labelled = _assign(v, centres).persist()
    dim = len(centres[0])
    for _ in range(max_rounds):
        means = (
            labelled.select("cluster", F.posexplode("vec").alias("i", "x"))
            .groupBy("cluster", "i")
            .agg(F.avg("x").alias("m"))
            .collect()
        )
        by_cluster: dict[int, list[float]] = {}
        for r in means:
            by_cluster.setdefault(r["cluster"], [0.0] * dim)[r["i"]] = float(r["m"])
        new_centres = [by_cluster[c] for c in sorted(by_cluster)]
        if len(new_centres) < kk:
            nearest = F.least(*[euclid(F.col("vec"), double_array(c)) for c in new_centres], F.lit(float("inf")))
            far = v.select("vec", nearest.alias("d")).groupBy("vec", "d").agg(F.min("time_id").alias("t"))
            new_centres += [r["vec"] for r in far.orderBy(F.desc("d"), "t").limit(kk - len(new_centres)).collect()]
        relabelled = _assign(v, new_centres).persist()
        changed = relabelled.join(labelled.withColumnRenamed("cluster", "old"), "time_id").where(
            F.col("cluster") != F.col("old")
        ).count()
        labelled.unpersist()
        labelled = relabelled
        if changed == 0:
            break
    else:
        raise RuntimeError(f"the clusters still change after {max_rounds} rounds")
    dense = labelled.select("cluster").distinct().select(
        "cluster", (F.dense_rank().over(Window.orderBy("cluster")) - 1).alias("label")
    )
    return labelled.join(F.broadcast(dense), "cluster").select("time_id", F.col("label").cast("int").alias("cluster"))


def _assign(v: DataFrame, centres: list[list[float]]) -> DataFrame:
    """The vectors with the number of their nearest centre, the first of equally near ones.

    The centres travel with the function. As literals they would fill the plan of every round,
    and the driver keeps the plans of past queries.
    """
    places = np.asarray(centres, dtype=float)

    @F.pandas_udf("int")
    def nearest(vectors: pd.Series) -> pd.Series:
        squares = np.zeros((len(vectors), len(places)))
        if len(vectors):
            for column, place in zip(np.stack(vectors.to_numpy()).astype(float).T, places.T, strict=True):
                squares += (column[:, None] - place) ** 2
        return pd.Series(np.sqrt(squares).argmin(axis=1))

    return v.select("time_id", "vec", nearest("vec").alias("cluster"))


def thin_neighbours(edges: DataFrame, k: int, drop: int, seed: int = 0) -> DataFrame:
    """Remove ``drop`` seeded-random neighbours other than rank 1, then re-rank.

    ``edges`` holds up to ``k + drop`` ranked candidates per anchor; an anchor with
    ``m`` candidates loses ``min(drop, m − min(k, m))`` of them.
    """
    m = F.count(F.lit(1)).over(Window.partitionBy("time_id"))
    e = edges.select("*", m.alias("m"))
    removable = F.least(F.lit(drop), F.col("m") - F.least(F.lit(k), F.col("m")))
    score = F.xxhash64("time_id", "nbr_time_id", F.lit(seed))
    order = Window.partitionBy("time_id").orderBy(F.when(F.col("rank") == 1, 1).otherwise(0).desc(), score, "nbr_time_id")
    e = e.select("*", F.row_number().over(order).alias("draw"), removable.alias("removable"))
    # draw 1 is rank 1; the next `removable` draws are removed.
    kept = e.where((F.col("rank") == 1) | (F.col("draw") > F.col("removable") + 1))
    rerank = Window.partitionBy("time_id").orderBy("rank")
    return kept.select("time_id", F.row_number().over(rerank).alias("rank"), "nbr_time_id", "dist")


def approx_knn(vectors: DataFrame, k: int, vec: str = "vec", seed: int = 0, probe_factor: int = 4) -> DataFrame:
    """Approximate ``k`` nearest buckets by probing nearby coarse clusters.

    Buckets are grouped into about ``sqrt(n)`` k-means cells; each anchor scans the cells
    whose centres are nearest to it until it has seen ``probe_factor · k`` candidates,
    and ranks those by exact distance. Work per anchor is bounded by the probed cells
    instead of by the number of buckets.
    """
    v = vectors.select("time_id", F.transform(F.col(vec), lambda x: F.coalesce(x, F.lit(0.0))).alias("vec")).persist()
    n = v.count()
    cells = max(1, int(round(math.sqrt(n))))
    model = KMeans(k=cells, seed=seed, maxIter=20, featuresCol="features").fit(
        v.select(array_to_vector("vec").alias("features"))
    )
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    if len(centres) * len(centres[0]) > 5_000_000:
        raise ValueError("too many coarse cells to ship to every task")
    centre_arr = np.asarray(centres, dtype=float)
    centre_sq = (centre_arr**2).sum(axis=1)

    def centre_order(x: np.ndarray) -> np.ndarray:
        # Ranking only, so the expanded form of the squared distance is enough.
        d = (x**2).sum(axis=1)[:, None] + centre_sq[None, :] - 2.0 * x @ centre_arr.T
        return np.argsort(d, axis=1, kind="stable")

    def assign(it):
        for pdf in it:
            if pdf.empty:
                continue
            x = np.stack([np.asarray(v, dtype=float) for v in pdf["vec"]])
            out = pdf[["time_id", "vec"]].copy()
            out["cell"] = centre_order(x)[:, 0].astype(np.int32)
            yield out

    member = v.mapInPandas(assign, "time_id long, vec array<double>, cell int").persist()
    sizes = member.groupBy("cell").agg(F.count(F.lit(1)).alias("size"))
    size_of = {int(r["cell"]): int(r["size"]) for r in sizes.collect()}
    cell_sizes = np.array([size_of.get(i, 0) for i in range(len(centres))], dtype=np.int64)
    budget = probe_factor * k

    def probe(it):
        for pdf in it:
            if pdf.empty:
                continue
            x = np.stack([np.asarray(v, dtype=float) for v in pdf["vec"]])
            order = centre_order(x)
            seen = np.cumsum(cell_sizes[order], axis=1) - cell_sizes[order]
            ids, cells = [], []
            for i, t in enumerate(pdf["time_id"].to_numpy()):
                chosen = order[i][seen[i] < budget]
                ids.extend([t] * len(chosen))
                cells.extend(chosen.tolist())
            yield pd.DataFrame({"time_id": np.asarray(ids, dtype=np.int64), "cell": np.asarray(cells, dtype=np.int32)})

    a = member.select("time_id", "vec")
    probes = a.mapInPandas(probe, "time_id long, cell int")
    anchors = probes.join(a, "time_id")
    cands = member.select(F.col("time_id").alias("c_time_id"), F.col("vec").alias("c_vec"), F.col("cell").alias("c_cell"))
    cand = anchors.groupBy("cell").cogroup(cands.groupBy("c_cell")).applyInPandas(tile_topk(k), EDGE_SCHEMA)
    return _rank(cand, k)
