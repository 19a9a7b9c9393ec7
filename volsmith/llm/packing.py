"""Packs token pieces into sequences of fixed capacity by patterns of lengths.

Pieces of the same length are interchangeable, so the packing is planned on the histogram
of lengths, which has at most ``capacity`` entries whatever the corpus holds. Patterns of
two or three lengths that fill a sequence exactly are enumerated, repeat counts are fitted
to the histogram by non-negative least squares and rounded, and what is left is packed by
best fit. Each piece then looks up its place by its length and its rank in that length.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volsmith.llm.tables import stored, whole_text
from volsmith.llm.tokens import WordEncoder

#: Middle lengths of three-piece patterns are multiples of this many tokens.
STRIDE = 16


def patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns that fill a sequence and whose lengths all occur; unused slots hold 0."""
    capacity = len(counts) - 1
    a = np.arange(1, capacity // 2 + 1)
    pairs = np.stack([a, capacity - a, np.zeros_like(a)], axis=1)
    middle = np.arange(STRIDE, capacity, STRIDE)
    first, middle = (x.ravel() for x in np.meshgrid(np.arange(1, capacity), middle))
    last = capacity - first - middle
    triples = np.stack([first, middle, last], axis=1)[last >= first]
    found = np.concatenate([pairs, triples])
    there = (counts > 0) | (np.arange(capacity + 1) == 0)
    return found[there[found].all(axis=1)]


def fit_repeats(shapes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Non-negative repeats x that minimise |A x - counts|, by multiplicative updates."""
    size = len(counts)
    used = (shapes > 0).astype(float)
    target = np.where(np.arange(size) > 0, counts, 0).astype(float)
    pull = (target[shapes] * used).sum(axis=1)
    x = np.full(len(shapes), target.sum() / max(1, used.sum()))
    for _ in range(steps):
        made = np.bincount(shapes.ravel(), (x[:, None] * used).ravel(), minlength=size)
        x *= pull / np.maximum((made[shapes] * used).sum(axis=1), 1e-12)
    return x


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths, repeats) that use every piece of the histogram exactly once.

    ``counts[n]`` is the number of pieces of ``n`` tokens; its last index is the capacity.
    """
    capacity, left = len(counts) - 1, counts.astype(np.int64).copy()
    made: list[tuple[tuple[int, ...], int]] = []
    shapes = patterns(left)
    repeats = np.rint(fit_repeats(shapes, left)).astype(np.int64)
    for at in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths, need = np.unique(shapes[at][shapes[at] > 0], return_counts=True)
        times = int(min(repeats[at], (left[lengths] // need).min()))
        if times:
            left[lengths] -= need * times
            made.append((tuple(int(n) for n in shapes[at] if n), times))
    return made + best_fit(left, capacity)


def best_fit(left: np.ndarray, capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best fit over the histogram, longest pieces first; alike sequences are handled at once."""
    room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    free = np.zeros(capacity + 1, dtype=bool)
    for length in range(capacity, 0, -1):
        todo = int(left[length])
        while todo:
            fits = np.flatnonzero(free[length:])
            if len(fits):
                space, fill = int(fits[0]) + length, 1
                held, times = room[space].pop()
                took = min(times, todo)
                if times > took:
                    room[space].append((held, times - took))
                free[space] = bool(room[space])
            else:
                space, held, fill = capacity, (), min(capacity // length, todo)
                took = todo // fill
            todo -= took * fill
            rest = space - fill * length
            room[rest].append(((*held, *(length,) * fill), took))
            free[rest] = rest > 0
    return [sequence for group in room.values() for sequence in group]


def _places(sequences: list[tuple[tuple[int, ...], int]], capacity: int) -> tuple[np.ndarray, ...]:
    """For runs of ranks of a length: (length, first rank) as one key, first sequence, offset."""
    rank, rows, sequence = np.zeros(capacity + 1, dtype=np.int64), [], 0
    for lengths, times in sequences:
        offset = 0
        for length in lengths:
            rows.append((length, rank[length], sequence, offset))
            rank[length] += times
            offset += length
        sequence += times
    table = np.array(rows, dtype=np.int64).reshape(-1, 4)
    table = table[np.lexsort((table[:, 1], table[:, 0]))]
    return (table[:, 0] << 48) + table[:, 1], table[:, 1], table[:, 2], table[:, 3]


def pack(pieces: DataFrame, key: list[str], capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` has a column ``length`` from 1 to ``capacity`` and is read twice, so pass a
    stored table. ``key`` columns order pieces of one length; rows that agree in all of
    them may swap places. An empty table gives an empty result. Ranks are counted within
    hash parts of a length, so a length that most pieces share is spread over all tasks.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():
        if not 1 <= length <= capacity:
            raise ValueError(f"a piece has {length} tokens; the capacity is {capacity}")
        counts[length] = n
    keys, ranks, sequences, offsets = _places(plan(counts), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        rank = rank.to_numpy()
        at = np.searchsorted(keys, (length.to_numpy().astype(np.int64) << 48) + rank, "right") - 1
        return pd.DataFrame({"sequence_id": sequences[at] + rank - ranks[at], "offset": offsets[at]})

    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    split = pieces.select(*columns, F.pmod(F.xxhash64(*key), F.lit(parts)).alias("_part"))
    before = (
        split.groupBy("length", "_part").count()
        .withColumn("_before", F.sum("count").over(Window.partitionBy("length").orderBy("_part")) - F.col("count"))
        .drop("count")
    )
    ranked = split.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("length", "_part").orderBy(*key)) - 1
    )
    return (
        ranked.join(before, ["length", "_part"])
        .withColumn("_place", place("length", F.col("_rank") + F.col("_before")))
        .select(*columns, "_place.sequence_id", "_place.offset")
    )


def cut_documents(
    docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Token pieces of every document: doc_id, piece, start, length, ids.

    A document is the ids of its whole text (null: empty) and then ``end_id``. Longer ones
    than ``capacity`` are cut into full pieces, with the shorter piece first. ``ids`` holds
    little-endian unsigned 32-bit integers. Repeated rows each give their own pieces; other
    columns are ignored.
    """
    kind = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(vocabulary)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, ids in zip(batch[0].to_pylist(), encode(batch[1].to_pylist()), strict=True):
                ids += end
                start, stop = 0, (len(ids) // 4 - 1) % capacity + 1
                piece = 0
                while start * 4 < len(ids):
                    rows.append((doc_id, piece, start, stop - start, ids[start * 4 : stop * 4]))
                    start, stop, piece = stop, stop + capacity, piece + 1
                held += len(ids)
                if held > 16_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kind.types)], schema=kind)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kind.types)], schema=kind)

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Pack all documents: their pieces with ids, ``sequence_id`` and ``offset``."""
    pieces = stored(cut_documents(docs, vocabulary, capacity), "token-pieces")
    return pack(pieces, ["doc_id", "piece", "start", "length"], capacity)
