"""Exact top-k by inner product, with bounds from a table of distances to pivots.

A vector's distances to a few pivots bound its distance to any query from below (triangle
inequality), and so its score from above. Candidates near the same pivot form groups that
share one bound. Groups are scored in the order of their bounds, for all queries that they
can still serve at once, until no bound reaches a query's k-th best score. Vectors travel in
blocks, and each task compares one block of queries with one block of candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volsmith.llm.tables import stored

#: Vectors in a block of candidates, in a group of them and in a block of queries; pivots.
CANDIDATES, GROUP, QUERIES, PIVOTS = 8192, 512, 512, 16
_BLOCK = "block long, size int, vec_ids binary, asked binary, vectors binary"


def _pivot_table(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of vectors (rows) to pivots (columns)."""
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(axis=1)) for p in pivots], axis=1)


def spread_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """Vectors far from each other: each next one is farthest from those picked before."""
    picked = [vectors[0]]
    near = ((vectors - picked[0]) ** 2).sum(axis=1)
    while len(picked) < min(count, len(vectors)):
        picked.append(vectors[near.argmax()])
        near = np.minimum(near, ((vectors - picked[-1]) ** 2).sum(axis=1))
    return np.array(picked)


def group_bounds(queries: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Groups of candidate rows, and for each query (row) and group the highest score possible."""
    table, asked = _pivot_table(vectors, pivots), _pivot_table(queries, pivots)
    order = np.lexsort((table.min(axis=1), table.argmin(axis=1)))
    groups = [order[at : at + GROUP] for at in range(0, len(order), GROUP)]
    squares, asked_squares = (vectors**2).sum(axis=1), (queries**2).sum(axis=1)
    bounds = np.empty((len(queries), len(groups)))
    for at, rows in enumerate(groups):
        low, high = table[rows].min(axis=0), table[rows].max(axis=0)
        apart = np.maximum(np.maximum(low - asked, asked - high), 0).max(axis=1)
        total = squares[rows].max() + asked_squares
        bounds[:, at] = (total - apart**2) / 2 + 1e-9 * total + 1e-6
    return groups, bounds


def best_of_block(
    queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, pivots: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query: query rows, candidate rows and scores.

    ``own`` holds each query's own row among the candidates, or -1.
    """
    real, real_queries = vectors.astype(float), queries.astype(float)
    groups, bounds = group_bounds(real_queries, real, pivots)
    if np.sqrt((real**2).sum(axis=1).max() * (real_queries**2).sum(axis=1).max()) < 2**52:
        vectors, queries = real, real_queries  # whole numbers of this size stay exact, and floats multiply faster
    asked, rows, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, vectors.dtype)
    least = np.full(len(queries), np.iinfo(np.int64).min, vectors.dtype)
    for at in np.argsort(-bounds.max(axis=0), kind="stable"):
        group, open_queries = groups[at], np.flatnonzero(bounds[:, at] >= least)
        found = queries[open_queries] @ vectors[group].T
        floor = least[open_queries]
        if len(group) > k:  # one row may be the query's own
            floor = np.maximum(floor, np.partition(found, -k - 1, axis=1)[:, -k - 1])
        one, other = np.nonzero((found >= floor[:, None]) & (group != own[open_queries, None]))
        asked, rows = np.append(asked, open_queries[one]), np.append(rows, group[other])
        scores = np.append(scores, found[one, other])
        order = np.lexsort((vec_ids[rows], -scores, asked))
        asked, rows, scores = asked[order], rows[order], scores[order]
        rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
        full = rank == k - 1
        least[asked[full]] = scores[full]
        asked, rows, scores = asked[rank < k], rows[rank < k], scores[rank < k]
    return asked, rows, scores.astype(np.int64)


def _blocks(vectors: DataFrame, is_query: Column, width: int) -> DataFrame:
    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 24
        for frame in frames:
            for start in range(0, len(frame), CANDIDATES):
                part = frame.iloc[start : start + CANDIDATES]
                table = np.zeros((len(part), width), dtype=np.int64)
                for row, vector in zip(table, part["vector"], strict=True):
                    row[: len(vector)] = vector
                packed = [part["vec_id"].to_numpy(np.int64).tobytes(), part["asked"].to_numpy(bool).tobytes(), table.tobytes()]
                yield pd.DataFrame([[number, len(part), *packed]], columns=["block", "size", "vec_ids", "asked", "vectors"])
                number += 1

    return vectors.select("vec_id", F.coalesce(is_query, F.lit(False)).alias("asked"), "vector").mapInPandas(gather, _BLOCK)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k best other rows for every query row: query_id, rank, vec_id, score.

    ``vectors`` has ``vec_id`` and ``vector``, an array of longs; rows with a null in either
    take no part. Scores are inner products, and ties go to the smaller ``vec_id``. Shorter
    vectors count as padded with zeros. A repeated row is a candidate like any other, and a
    repeated query row gets its own list. Scores must fit in 63 bits.
    """
    usable = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL")
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = stored(_blocks(usable, is_query, width), "vector-blocks")
    sample = blocks.limit(1).collect()
    first = np.frombuffer(sample[0]["vectors"], np.int64).reshape(-1, width).astype(float) if sample else np.zeros((1, width))
    pivots = spread_pivots(first, PIVOTS)

    def queries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                asked = np.flatnonzero(np.frombuffer(row.asked, bool))
                table = np.frombuffer(row.vectors, np.int64).reshape(-1, width)
                ids = np.frombuffer(row.vec_ids, np.int64)
                for start in range(0, len(asked), QUERIES):
                    rows = asked[start : start + QUERIES]
                    yield pd.DataFrame([[row.block, rows.tobytes(), ids[rows].tobytes(), table[rows].tobytes()]], columns=["from_block", "rows", "query_ids", "queries"])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tile in frame.itertuples():
                vectors, asked = (np.frombuffer(x, np.int64).reshape(-1, width) for x in (tile.vectors, tile.queries))
                vec_ids, query_ids, places = (np.frombuffer(x, np.int64) for x in (tile.vec_ids, tile.query_ids, tile.rows))
                own = places if tile.from_block == tile.block else np.full(len(places), -1)
                at, rows, scores = best_of_block(asked, own, vectors, vec_ids, pivots, k)
                yield pd.DataFrame({"query": (tile.from_block << 13) + places[at], "query_id": query_ids[at], "vec_id": vec_ids[rows], "score": scores})

    asked = blocks.mapInPandas(queries, "from_block long, rows binary, query_ids binary, queries binary")
    # Every block of the stated queries meets every block of candidates; rows are never paired.
    tiles = asked.crossJoin(blocks.drop("asked", "size"))
    found = tiles.mapInPandas(compare, "query long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(embedding: str, factor: float) -> Column:
    """floor(factor * x) of each component; null where a vector is null or a component is not finite."""
    x = F.col(embedding)
    odd = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~odd, F.transform(x, lambda v: F.floor(v.cast("double") * factor).cast("long")))
