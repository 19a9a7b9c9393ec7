"""Order MinHash fingerprints: alike when texts share passages in the same order.

Every run of ``RUN`` code points is a k-mer, numbered by its occurrence in the text. For
each of ``SKETCHES`` hash functions the two k-mers of lowest hash are taken, put back in
text order, and hashed as a pair. Two fingerprints agree in a share of places that falls
with the edit distance of their texts, and not only with the words they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volsmith.llm.tables import whole_text

SKETCHES, RUN = 64, 8
_random = np.random.default_rng(20)
_FLIP = _random.integers(0, 1 << 32, (SKETCHES, 1), dtype=np.uint32)
_SPREAD = _random.integers(0, 1 << 32, (SKETCHES, 1), dtype=np.uint32) | np.uint32(1)
_ODD = [np.uint64(int(x) | 1) for x in _random.integers(1 << 62, 1 << 63, 8)]
_LAST = np.uint32(0xFFFFFFFF)


def numbered_kmers(text: str) -> np.ndarray:
    """Hashes of the text's k-mers with their occurrence numbers, in text order.

    A text of fewer than ``RUN`` code points is one k-mer; an empty text has none.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64) + np.uint64(1)
    if 0 < len(codes) < RUN:
        codes = np.pad(codes, (0, RUN - len(codes)))
    step, hashes = 1, codes
    while step < RUN and len(hashes):
        hashes = hashes[:-step] * _ODD[step.bit_length()] + hashes[step:]
        hashes ^= hashes >> np.uint64(31)
        step *= 2
    hashes = (hashes * _ODD[0]) >> np.uint64(32)
    order = np.sort(hashes << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64))
    kmer, at = order >> np.uint64(32), (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
    index = np.arange(len(order))
    new = np.append(True, kmer[1:] != kmer[:-1])[: len(order)]
    number = index - np.maximum.accumulate(np.where(new, index, 0))
    numbered = np.empty(len(order), dtype=np.uint32)
    numbered[at] = ((kmer + number.astype(np.uint64) * _ODD[6]) * _ODD[7] >> np.uint64(32)).astype(np.uint32)
    return numbered


def fingerprint(text: str) -> np.ndarray:
    """``SKETCHES`` 32-bit signatures; all 0 for an empty text."""
    kmers = numbered_kmers(text)
    if not len(kmers):
        return np.zeros(SKETCHES, dtype=np.uint32)
    lane = np.arange(SKETCHES)
    values, places = [], []
    for start in range(0, len(kmers), 4096):
        hashed = (kmers[start : start + 4096] ^ _FLIP) * _SPREAD
        for _ in range(2):
            at = hashed.argmin(axis=1)
            values.append(hashed[lane, at])
            places.append(at + start)
            hashed[lane, at] = _LAST
    lowest = np.argsort(np.array(values), axis=0, kind="stable")[:2]
    both = np.sort(np.take_along_axis(np.array(places), lowest, axis=0), axis=0)
    first, second = kmers[both[0]].astype(np.uint64), kmers[both[1]].astype(np.uint64)
    return ((first * _ODD[2] + second) * _ODD[3] >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The share of equal signatures, from 0 to 1."""
    return float((a == b).mean())


def spliced(text: str, following: str) -> str:
    """The text with its last half replaced by as many first characters of another text."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_following(docs: DataFrame, parts: int) -> DataFrame:
    """Documents in runs of descending ``doc_id``, each run closed by the next run's first row.

    Returns (run, ahead, doc_id, text), partitioned by run and sorted. Rows marked ``ahead``
    belong to the next run; the last run is followed by the first. Runs are cut at quantiles
    of ``doc_id``, and each task holds several.
    """
    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    runs = 8 * parts  # several to a task, so that chance evens out their sizes
    cuts = np.unique(texts.approxQuantile("doc_id", [i / runs for i in range(1, runs)], 0.1 / runs) or [])
    cuts = cuts[::-1]

    @F.pandas_udf("int")
    def run_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(len(cuts) - np.searchsorted(cuts[::-1], doc_id.to_numpy(), "left")).astype("int32")

    firsts = texts.groupBy(run_of("doc_id").alias("run")).agg(F.max("doc_id").alias("first")).orderBy("run").collect()
    before = {row["first"]: firsts[at - 1]["run"] for at, row in enumerate(firsts)}

    @F.pandas_udf("array<struct<run:int,ahead:boolean>>")
    def runs_of(doc_id: pd.Series) -> pd.Series:
        own = len(cuts) - np.searchsorted(cuts[::-1], doc_id.to_numpy(), "left")
        return pd.Series(
            [[{"run": int(r), "ahead": False}, *([{"run": before[d], "ahead": True}] if d in before else [])] for r, d in zip(own, doc_id, strict=True)]
        )

    return (
        texts.select(F.explode(runs_of("doc_id")).alias("at"), "doc_id", "text")
        .select("at.run", "at.ahead", "doc_id", "text")
        .repartition(parts, "run")
        .sortWithinPartitions("run", "ahead", F.desc("doc_id"), "text")
    )


def compare_with_following(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and the text spliced from it and the document after it.

    Documents follow each other by descending ``doc_id`` (rows that share one: by text), and
    the first follows the last. Returns doc_id, text, spliced, fingerprint,
    spliced_fingerprint (hexadecimal), near_spliced and near_next. A null text counts as
    empty, and two empty texts are alike. Other columns are ignored.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple | None = None
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for run, ahead, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if ahead and (held is None or held[0] != run):
                    continue  # a further row with the first row's doc_id
                marks = fingerprint(text)
                if held:
                    _, held_id, held_text, held_marks = held
                    edited = spliced(held_text, text)
                    edited_marks = fingerprint(edited)
                    rows.append((held_id, held_text, edited, held_marks.tobytes().hex(), edited_marks.tobytes().hex(), likeness(held_marks, edited_marks), likeness(held_marks, marks)))
                    size += len(held_text)
                held = None if ahead else (run, doc_id, text, marks)
                if size > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    names = ["doc_id", "text", "spliced", "fingerprint", "spliced_fingerprint", "near_spliced", "near_next"]
    return with_following(docs, parts).mapInArrow(
        compare, "doc_id long, text string, spliced string, fingerprint string, spliced_fingerprint string, near_spliced double, near_next double"
    )
