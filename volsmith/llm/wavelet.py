"""Token ids in wavelet matrices: one compressed shard answers access, count and lookup.

A store is a folder of Parquet files. Each row is a shard: the documents it holds, in
ascending ``doc_id``, the number of ids before them in their part of the store, and the
wavelet matrix of their joined ids. Plane ``k`` keeps bit
``k`` (from the highest) of every id, after ids with a 0 in the planes above were moved
before those with a 1. Ones are counted per block, so a rank reads one block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volsmith.llm.tables import whole_text
from volsmith.llm.tokens import WordEncoder

#: Ids in a rank block (a multiple of 8), and about as many ids in a shard.
BLOCK, SHARD = 512, 1 << 18
_ONES = np.array([bin(x).count("1") for x in range(256)], dtype=np.uint8)

SHARD_SCHEMA = (
    "part int, first long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "zeros array<long>, planes array<binary>, ones array<binary>"
)


class WaveletMatrix:
    """Bit-planes of a sequence of unsigned integers with rank and select support."""

    def __init__(self, size: int, zeros: list[int], planes: list[bytes], ones: list[bytes]) -> None:
        self.size, self.zeros = size, [int(z) for z in zeros]
        self.planes = [np.frombuffer(p, dtype=np.uint8) for p in planes]
        self.ones = [np.frombuffer(o, dtype="<u4") for o in ones]

    @classmethod
    def build(cls, values: np.ndarray) -> WaveletMatrix:
        """The matrix of the values; its height is the bit length of the largest."""
        height = max(1, int(values.max(initial=0)).bit_length())
        zeros, planes, ones = [], [], []
        for bit in range(height - 1, -1, -1):
            high = (values >> bit & 1).astype(bool)
            packed = np.packbits(high)
            blocks = np.add.reduceat(_ONES[packed], np.arange(0, len(packed), BLOCK // 8), dtype=np.uint32) if len(packed) else np.zeros(0, np.uint32)
            # Taking by position is faster than by a mask of mixed bits.
            low = values.take(np.flatnonzero(~high))
            values = np.concatenate([low, values.take(np.flatnonzero(high))])
            zeros.append(len(low))
            planes.append(packed.tobytes())
            ones.append(np.concatenate([[0], np.cumsum(blocks)]).astype("<u4").tobytes())
        return cls(len(values), zeros, planes, ones)

    def _ones_before(self, plane: int, at: int) -> int:
        block = at // BLOCK
        part = self.planes[plane][block * BLOCK // 8 : at // 8 + 1]
        inside = at - block * BLOCK
        return int(self.ones[plane][block]) + int(np.unpackbits(part)[:inside].sum())

    def _step(self, plane: int, at: int, bit: int) -> int:
        ones = self._ones_before(plane, at)
        return self.zeros[plane] + ones if bit else at - ones

    def access(self, at: int) -> int:
        """The value at a position."""
        if not 0 <= at < self.size:
            raise IndexError(at)
        value = 0
        for plane in range(len(self.planes)):
            bit = int(self.planes[plane][at // 8] >> (7 - at % 8) & 1)
            value = value << 1 | bit
            at = self._step(plane, at, bit)
        return value

    def _span(self, value: int, stop: int) -> tuple[int, int]:
        start = 0
        if value < 0 or value >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            bit = value >> (len(self.planes) - 1 - plane) & 1
            start, stop = self._step(plane, start, bit), self._step(plane, stop, bit)
        return start, stop

    def rank(self, value: int, stop: int) -> int:
        """How often the value occurs before a position."""
        start, end = self._span(value, stop)
        return end - start

    def find(self, value: int) -> np.ndarray:
        """Ascending positions of all occurrences (select for every rank)."""
        start, stop = self._span(value, self.size)
        at = np.arange(start, stop)
        for plane in range(len(self.planes) - 1, -1, -1):
            high = np.unpackbits(self.planes[plane], count=self.size).astype(bool)
            if value >> (len(self.planes) - 1 - plane) & 1:
                at = np.flatnonzero(high)[at - self.zeros[plane]]
            else:
                at = np.flatnonzero(~high)[at]
        return at

    def values(self) -> np.ndarray:
        """The whole sequence, from the lowest plane up."""
        values = np.zeros(self.size, dtype=np.uint32)
        for depth, (zeros, plane) in enumerate(zip(self.zeros[::-1], self.planes[::-1], strict=True)):
            high = np.unpackbits(plane, count=self.size).astype(bool)
            above = np.empty_like(values)
            above[~high] = values[:zeros]
            above[high] = values[zeros:] | np.uint32(1 << depth)
            values = above
        return values


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0) -> None:
    """Encode every document, add ``end_id``, and write shards in ascending ``doc_id``.

    A null text counts as empty. Rows that share a ``doc_id`` are ordered by their text. An
    empty table makes an empty store. Other columns are ignored.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, first = WordEncoder(vocabulary), TaskContext.get().partitionId(), 0
        doc_ids: list[int] = []
        held: list[bytes] = []
        size = 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), dtype="<u4")
            made = WaveletMatrix.build(ids.astype(np.uint16) if ids.max() < 1 << 16 else ids)
            row = {
                "part": part, "first": first, "n_tokens": len(ids), "doc_ids": doc_ids, "lengths": [len(x) // 4 for x in held],
                "zeros": made.zeros, "planes": [p.tobytes() for p in made.planes], "ones": [o.tobytes() for o in made.ones],
            }
            return pa.RecordBatch.from_pylist([row], schema=kind)

        for batch in batches:
            for doc_id, ids in zip(batch[0].to_pylist(), encode(batch[1].to_pylist()), strict=True):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= SHARD:
                    yield shard()
                    doc_ids, held, size, first = [], [], 0, first + size
        if held:
            yield shard()

    kind = pa.schema(
        [("part", pa.int32()), ("first", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
         ("zeros", pa.list_(pa.int64())), ("planes", pa.list_(pa.binary())), ("ones", pa.list_(pa.binary()))]
    )
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(shards, SHARD_SCHEMA).write.parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """All documents of a store: doc_id, start (ids of all documents before it), ids.

    Only the size of each part, one number for each task that wrote, comes to the driver.
    """
    store = spark.read.schema(SHARD_SCHEMA).parquet(path)
    sizes = sorted(store.groupBy("part").agg(F.sum("n_tokens")).collect())
    before = dict(zip([part for part, _ in sizes], np.cumsum([0, *(n for _, n in sizes)]).tolist()))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids = WaveletMatrix(row["n_tokens"], row["zeros"], row["planes"], row["ones"]).values().astype("<u4").tobytes()
                stops = np.cumsum(row["lengths"])
                starts = stops - row["lengths"]
                parts = [ids[a * 4 : b * 4] for a, b in zip(starts.tolist(), stops.tolist(), strict=True)]
                starts += before[row["part"]] + row["first"]
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(parts, pa.binary())], names=["doc_id", "start", "ids"])

    return store.mapInArrow(unpack, "doc_id long, start long, ids binary")


def find_token(spark: SparkSession, path: str, token_id: int) -> DataFrame:
    """Every occurrence of an id in a store: doc_id and its position in the document."""
    store = spark.read.schema(SHARD_SCHEMA).parquet(path)

    @F.pandas_udf("array<struct<doc_id:long,position:long>>")
    def places(size: pd.Series, doc_ids: pd.Series, lengths: pd.Series, zeros: pd.Series, planes: pd.Series, ones: pd.Series) -> pd.Series:
        found = []
        for row in zip(size, doc_ids, lengths, zeros, planes, ones, strict=True):
            at = WaveletMatrix(row[0], *row[3:]).find(token_id)
            stops = np.cumsum(row[2])
            doc = np.searchsorted(stops, at, "right")
            inside = at - (stops - row[2])[doc]
            found.append([{"doc_id": int(row[1][d]), "position": int(p)} for d, p in zip(doc, inside, strict=True)])
        return pd.Series(found)

    return store.select(
        F.explode(places("n_tokens", "doc_ids", "lengths", "zeros", "planes", "ones")).alias("at")
    ).select("at.doc_id", "at.position")
