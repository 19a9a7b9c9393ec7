"""Hard negatives by a vertical scan: dimensions are read one after another, not vectors.

Vectors lie in blocks of columns, one for each dimension, with its least and greatest value.
For an anchor, the dimensions are read in the order of its descending magnitudes. After each
few of them, what the others can still add at least and at most bounds every candidate's score,
and candidates that can no longer matter leave the set. Most of them go after a few dimensions.
Positives are found first; their scores then set the windows that negatives must fall into.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volsmith.llm.tables import stored

#: Values and vectors in a block of candidates at most, anchors in a block of them, and dimensions of the first step.
VALUES, ROWS, ANCHORS, FIRST = 1 << 20, 1 << 13, 256, 8
_BLOCK = "block long, size int, vec_ids binary, labels binary, chosen binary, width int, kind string, columns binary"


def vertical_scan(
    anchor: np.ndarray, columns: np.ndarray, span: np.ndarray, rows: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The candidate rows that ``keep`` leaves, with their exact inner products.

    ``columns`` holds a row for each dimension, and ``span`` its least and greatest value.
    ``keep`` gets the lowest and highest score possible for each row that is left, and says
    which rows stay. It sees exact scores at the end.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = (span * anchor)[:, order]
    least, most = (np.append(np.cumsum(side[::-1])[::-1], 0) for side in (ends.min(axis=0), ends.max(axis=0)))
    scores, at = np.zeros(len(rows), columns.dtype), 0
    while at < len(order) and len(rows):
        stop = min(len(order), max(2 * at, FIRST))
        dims = order[at:stop]
        part = columns[dims] if len(rows) == columns.shape[1] else columns[np.ix_(dims, rows)]
        scores, at = scores + anchor[dims] @ part, stop
        left = keep(scores + least[at], scores + most[at])
        rows, scores = rows[left], scores[left]
    return rows, scores


def among_best(k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps rows that can still be among the k highest scores, ties included."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return high >= (np.partition(low, -k)[-k] if len(low) > k else low.min())

    return keep


def within(windows: list[tuple[int, int]], k: int) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Keeps rows that can still be among the k highest scores inside one of the windows."""

    def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        left = np.zeros(len(low), bool)
        for least, most in windows:
            possible = (high >= least) & (low <= most)
            certain = low[(low >= least) & (high <= most)]
            if len(certain) > k:
                possible &= high >= np.partition(certain, -k)[-k]
            left |= possible
        return left

    return keep


def _best(rows: np.ndarray, scores: np.ndarray, vec_ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((vec_ids[rows], -scores))[:k]


def _blocks(vectors: DataFrame, is_anchor: Column, width: int) -> DataFrame:
    """Vectors in blocks, a column for each dimension, as integers of the smallest fitting size."""
    most = max(1, min(ROWS, VALUES // width))

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 24
        for frame in frames:
            for start in range(0, len(frame), most):
                part = frame.iloc[start : start + most]
                table = np.zeros((len(part), width), np.int64)
                for row, vector in zip(table, part["vector"], strict=True):
                    row[: len(vector)] = vector
                kind = next(k for k in ("i2", "i4", "i8") if k == "i8" or np.abs(table).max(initial=0) < 1 << (8 * int(k[1]) - 1))
                ids, labels, chosen = (part[c].to_numpy(t).tobytes() for c, t in (("vec_id", np.int64), ("label", np.int64), ("chosen", bool)))
                yield pd.DataFrame([[number, len(part), ids, labels, chosen, width, kind, table.T.astype(kind).tobytes()]], columns=[c.split()[0] for c in _BLOCK.split(", ")])
                number += 1

    rows = vectors.select("vec_id", "label", F.coalesce(is_anchor, F.lit(False)).alias("chosen"), "vector")
    return rows.mapInPandas(gather, _BLOCK)


def _columns(row: tuple) -> np.ndarray:
    """The dimensions (rows) of a block's vectors (columns)."""
    return np.frombuffer(row.columns, row.kind).reshape(row.width, row.size)


def _anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The chosen vectors of each block, a row for each."""
    for frame in frames:
        for row in frame.itertuples():
            at = np.flatnonzero(np.frombuffer(row.chosen, bool))
            picked = np.ascontiguousarray(_columns(row)[:, at].T.astype(np.int64))
            ids, labels = (np.frombuffer(x, np.int64)[at] for x in (row.vec_ids, row.labels))
            yield pd.DataFrame({"anchor": (row.block << 13) + at, "anchor_id": ids, "anchor_label": labels, "anchor_vector": [v.tobytes() for v in picked]})


def _against_all(asked: DataFrame, blocks: DataFrame, search: Callable[..., list[tuple]], schema: str) -> DataFrame:
    """Run ``search`` for every anchor row in ``asked`` against every block of candidates.

    Anchors travel in blocks, too: a block of the stated anchors meets each block of
    candidates, and no rows are paired.
    """
    names = asked.columns

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), ANCHORS):
                part = frame.iloc[start : start + ANCHORS]
                yield pd.DataFrame([[part[c].tolist() for c in names]], columns=names)

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for tile in frame.itertuples():
                columns, anchors = _columns(tile), np.array([np.frombuffer(v, np.int64) for v in tile.anchor_vector])
                vec_ids, labels = (np.frombuffer(x, np.int64) for x in (tile.vec_ids, tile.labels))
                span = np.stack([columns.min(axis=1), columns.max(axis=1)]).astype(np.int64)
                # Whole numbers of this size stay exact as floats, which multiply faster.
                real = float(np.abs(anchors.astype(float)).max()) * float(np.abs(span.astype(float)).max()) * tile.width < 2**52
                columns, anchors, span = (x.astype(float if real else np.int64) for x in (columns, anchors, span))
                found: list[tuple] = []
                for at, values in enumerate(zip(*(getattr(tile, c) for c in names), strict=True)):
                    row = dict(zip(names, values, strict=True))
                    own = row["anchor"] - (tile.block << 13)
                    others = np.ones(tile.size, bool)
                    if 0 <= own < tile.size:
                        others[own] = False
                    found += search(row, others, labels, vec_ids, lambda rows, keep: vertical_scan(anchors[at], columns, span, rows, keep))
                yield pd.DataFrame(found, columns=[c.split()[0] for c in schema.split(", ")])

    kinds = ", ".join(f"{name} array<{kind}>" for name, kind in asked.dtypes)
    return asked.mapInPandas(pack, kinds).crossJoin(blocks.drop("chosen")).mapInPandas(compare, schema)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as its positives do.

    ``vectors`` has ``vec_id``, ``vector`` (an array of longs) and ``label`` (a whole number);
    rows with a null in any of them take no part, and other columns are ignored. Scores are
    inner products with the anchor, and ties go to the smaller ``vec_id``. An anchor's
    positives are its first other rows with the same label. For each of them, the negatives
    are the first rows of other labels with ``low`` to ``high`` percent of its score.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score. Anchors
    without positives or negatives have no row. Shorter vectors count as padded with zeros. A
    repeated row is a candidate of its own, also for its copy, and a repeated anchor gets its
    own rows. Scores must fit in 63 bits.
    """
    usable = vectors.where("vec_id IS NOT NULL AND vector IS NOT NULL AND label IS NOT NULL")
    width = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    blocks = stored(_blocks(usable, is_anchor, width), "vector-columns")
    anchors = blocks.select("block", "size", "vec_ids", "labels", "chosen", "width", "kind", "columns").mapInPandas(
        _anchors, "anchor long, anchor_id long, anchor_label long, anchor_vector binary"
    )

    def same(row: dict, others: np.ndarray, labels: np.ndarray, vec_ids: np.ndarray, scan: Callable) -> list[tuple]:
        rows, scores = scan(np.flatnonzero(others & (labels == row["anchor_label"])), among_best(positives))
        return [(row["anchor"], int(vec_ids[rows[i]]), int(scores[i])) for i in _best(rows, scores, vec_ids, positives)]

    def other(row: dict, others: np.ndarray, labels: np.ndarray, vec_ids: np.ndarray, scan: Callable) -> list[tuple]:
        windows = [(-(-low * int(score) // 100), high * int(score) // 100) for score in row["scores"]]
        rows, scores = scan(np.flatnonzero(labels != row["anchor_label"]), within(windows, negatives))
        found = []
        for place, (least, most) in enumerate(windows):
            inside = np.flatnonzero((scores >= least) & (scores <= most))
            for i in inside[_best(rows[inside], scores[inside], vec_ids, negatives)]:
                found.append((row["anchor"], place, int(vec_ids[rows[i]]), int(scores[i])))
        return found

    nearest = _against_all(anchors, blocks, same, "anchor long, positive_id long, positive_score long")
    order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id")
    ranked = nearest.withColumn("place", F.row_number().over(order) - 1).where(F.col("place") < positives)
    held = ranked.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct("place", "positive_id", "positive_score"))).alias("positives"))
    windows = stored(anchors.join(held, "anchor"), "anchor-windows")
    asked = windows.select("anchor", "anchor_label", "anchor_vector", F.col("positives.positive_score").alias("scores"))
    found = _against_all(asked, blocks, other, "anchor long, place int, negative_id long, negative_score long")
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    pairs = windows.select("anchor", "anchor_id", F.inline("positives"))
    return pairs.join(best, ["anchor", "place"]).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
