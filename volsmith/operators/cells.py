"""Exact nearest vectors by cells: most far cells are never compared.

Every candidate belongs to the cell of its nearest pivot, a vector of the table. An anchor first
searches the cells nearest to it until they have held enough candidates. The distance of the worst
neighbour found is then a limit: a further cell can only matter if the triangle inequality lets one
of its vectors come that near. Anchors are sent to those cells alone.

Distances leave out positions that are null in either vector, for which the inequality does not
hold. So candidates with such gaps share one cell that every anchor searches, and anchors with gaps
search all cells.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EDGE_SCHEMA = "time_id long, nbr_time_id long, dist double"
#: Most pivots. Larger cells are cut into parts, so tiles stay bounded.
MAX_PIVOTS = 1024
#: Distances from the pivots are rounded; a cell is skipped only if it is farther by this share.
ROUNDING = 1e-9


def euclid(a: Column, b: Column) -> Column:
    """Euclidean distance of two arrays, leaving out positions null in either."""
    sq = F.zip_with(a, b, lambda x, y: F.when(x.isNotNull() & y.isNotNull(), (x - y) * (x - y)))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + F.coalesce(v, F.lit(0.0))))


def tile_topk(k: int):
    """The ``k`` nearest candidates of each anchor of a tile, itself first if it is among them."""

    def run(anchors: pd.DataFrame, cands: pd.DataFrame) -> pd.DataFrame:
        if anchors.empty or cands.empty:
            return pd.DataFrame({"time_id": [], "nbr_time_id": [], "dist": []})
        a_ids = anchors["time_id"].to_numpy(dtype=np.int64)
        c_ids = cands["c_time_id"].to_numpy(dtype=np.int64)
        av = np.array([np.asarray(v, dtype=float) for v in anchors["vec"]], dtype=float)
        cv = np.array([np.asarray(v, dtype=float) for v in cands["c_vec"]], dtype=float)
        out_a, out_c, out_d = [], [], []
        chunk = max(1, 4_000_000 // max(1, cv.size))
        kk = min(k, len(c_ids))
        for s in range(0, len(a_ids), chunk):
            diff = av[s : s + chunk, None, :] - cv[None, :, :]
            d = np.sqrt(np.nansum(diff * diff, axis=2))
            for i in range(d.shape[0]):
                row = d[i]
                not_self = c_ids != a_ids[s + i]
                order = np.lexsort((c_ids, row, not_self))[:kk]
                out_a.append(np.full(kk, a_ids[s + i], dtype=np.int64))
                out_c.append(c_ids[order])
                out_d.append(row[order])
        return pd.DataFrame(
            {"time_id": np.concatenate(out_a), "nbr_time_id": np.concatenate(out_c), "dist": np.concatenate(out_d)}
        )

    return run


def _rows(column: pd.Series, width: int) -> np.ndarray:
    return np.array([np.asarray(v, dtype=float) for v in column], dtype=float).reshape(len(column), width)


def _to_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of rows to all pivots, NaN for rows with gaps."""
    return np.stack([np.sqrt(((x - p) ** 2).sum(axis=1)) for p in pivots], axis=1) if len(pivots) else np.zeros((len(x), 0))


class Cells:
    """What is known of all cells: pivots, and each group's sizes and radii. The last cell holds vectors with gaps."""

    def __init__(self, pivots: np.ndarray, found: pd.DataFrame):
        self.pivots = pivots
        self.size, self.radius = {}, {}
        for group, cells in found.groupby("grp"):
            self.size[group], self.radius[group] = np.zeros(len(pivots) + 1, dtype=np.int64), np.zeros(len(pivots) + 1)
            self.size[group][cells["cell"]], self.radius[group][cells["cell"]] = cells["n"], cells["radius"]

    def first(self, group: object, away: np.ndarray, k: int) -> np.ndarray:
        """Cells that each anchor searches first: those of the nearest pivots, until ``k`` other vectors are sure."""
        size = self.size[group]
        order = np.argsort(away, axis=1, kind="stable")
        before = np.cumsum(size[order], axis=1) - size[order]
        chosen = np.zeros((len(away), len(size)), dtype=bool)
        np.put_along_axis(chosen, order, before <= k, axis=1)
        chosen[:, -1] = True
        return chosen & (size > 0)

    def within(self, group: object, away: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Cells that may hold a vector no farther than ``limit`` from each anchor."""
        least = away - self.radius[group][:-1]
        # A cell's vectors are nearer to its own pivot than to the anchor's nearest one.
        least = np.maximum(least, (away - away.min(axis=1, keepdims=True, initial=np.inf)) / 2)
        near = ~(least > limit[:, None] + ROUNDING * (1 + away))  # also true for anchors with gaps
        return np.column_stack([near, np.ones(len(away), dtype=bool)]) & (self.size[group] > 0)


def searched_cells(anchors: DataFrame, cells: Cells, k: int, again: bool) -> DataFrame:
    """One row for each cell that an anchor searches, the first time or ``again`` with its ``limit``."""
    width = cells.pivots.shape[1]

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for group, some in frame.groupby("grp"):
                away = _to_pivots(_rows(some["vec"], width), cells.pivots)
                chosen = cells.first(group, away, k)
                if again:
                    chosen = cells.within(group, away, some["limit"].to_numpy(dtype=float)) & ~chosen
                row, cell = np.nonzero(chosen)
                yield some[["grp", "time_id", "vec"]].iloc[row].assign(cell=cell)

    return anchors.mapInPandas(send, f"grp {anchors.schema['grp'].dataType.simpleString()}, time_id long, vec array<double>, cell int")


def _search(sent: DataFrame, members: DataFrame, k: int, tile: int) -> DataFrame:
    """The ``k`` best candidates of each anchor in each part of the cells it was sent to."""
    # Anchors of a cell are spread as well: as many parts as keep them near the tile size.
    crowd = sent.groupBy("grp", "cell").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("crowds"))
    parts = members.select("grp", "cell", "parts").distinct().join(crowd, ["grp", "cell"])
    tiles = ["grp", "cell", "crowd", "part"]
    left = sent.join(parts, ["grp", "cell"]).withColumn("crowd", F.expr("pmod(xxhash64(time_id), crowds)"))
    left = left.select("grp", "cell", "crowd", F.explode(F.expr("sequence(0L, parts - 1L)")).alias("part"), "time_id", "vec")
    right = members.join(parts.drop("parts"), ["grp", "cell"]).select("grp", "cell", F.explode(F.expr("sequence(0L, crowds - 1L)")).alias("crowd"), "part", F.col("time_id").alias("c_time_id"), F.col("to").alias("c_vec"))
    return left.groupBy(*tiles).cogroup(right.groupBy(*tiles)).applyInPandas(tile_topk(k), EDGE_SCHEMA)


def find_cells(vectors: DataFrame, n: int, tile: int) -> tuple[Cells, DataFrame]:
    """The cells of ``n`` vectors ``to``, and the vectors with ``cell``, ``parts`` of it and own ``part``."""
    whole = vectors.where(F.forall("to", lambda x: x.isNotNull()))
    picked = whole.orderBy(F.xxhash64("time_id"), "time_id").limit(min(MAX_PIVOTS, math.ceil(4 * n / tile)))
    pivots = np.array([r["to"] for r in picked.select("to").collect()], dtype=float)
    if not len(pivots):
        pivots = np.zeros((0, vectors.agg(F.max(F.size("to"))).first()[0]))

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            away = _to_pivots(_rows(frame["to"], pivots.shape[1]), pivots)
            gaps = np.isnan(away).any(axis=1) | (away.shape[1] == 0)
            cell = np.where(gaps, len(pivots), away.argmin(axis=1) if len(pivots) else 0)
            yield frame.assign(cell=cell, away=np.where(gaps, 0.0, away.min(axis=1, initial=np.inf)))

    group = vectors.schema["grp"].dataType.simpleString()
    placed = vectors.select("grp", "time_id", "to").mapInPandas(assign, f"grp {group}, time_id long, to array<double>, cell int, away double").persist()
    sizes = placed.groupBy("grp", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).persist()
    members = placed.join(sizes.select("grp", "cell", F.ceil(F.col("n") / tile).alias("parts")), ["grp", "cell"])
    return Cells(pivots, sizes.toPandas()), members.withColumn("part", F.expr("pmod(xxhash64(time_id), parts)"))


def nearest_by_cells(vectors: DataFrame, n: int, k: int, tile: int) -> DataFrame:
    """Edges that hold the ``k`` nearest ``to`` of every ``vec`` in its group, and its own."""
    cells, members = find_cells(vectors, n, tile)
    anchors = vectors.select("grp", "time_id", "vec")
    first = _search(searched_cells(anchors, cells, k, again=False), members, k, tile).persist()
    # Its own vector always counts as a neighbour, so k - 1 others set the limit.
    order = Window.partitionBy("time_id").orderBy("dist")
    limit = first.where("time_id <> nbr_time_id").withColumn("place", F.row_number().over(order)).where(F.col("place") == max(1, k - 1))
    limited = anchors.join(limit.select("time_id", F.col("dist").alias("limit")), "time_id", "left").select("grp", "time_id", "vec", F.coalesce("limit", F.lit(float("inf"))).alias("limit"))
    others = first.unionByName(_search(searched_cells(limited, cells, k, again=True), members, k, tile)).where("time_id <> nbr_time_id")
    return others.unionByName(vectors.select("time_id", F.col("time_id").alias("nbr_time_id"), euclid(F.col("vec"), F.col("to")).alias("dist")))
