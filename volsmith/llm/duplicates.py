"""Near-duplicate documents by HyperMinHash registers, with links confirmed on full sets.

A document is the set of its word shingles. Each register keeps the lowest hash of the set
under its own hash function as a leading-zero count and a few mantissa bits. Bands of
registers put alike documents in common buckets. Documents with the same set are one node,
and nodes are linked in two steps, so that no bucket is expanded into all its pairs:

1. Every node of a bucket is compared with the bucket's first and last node.
2. In buckets whose nodes are still in several groups, nodes of different groups are
   compared in tiles of bounded size, until their groups are joined or no link is left.

A pair is compared on its registers first, with the estimate corrected for registers that
agree by chance, and then on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volsmith.llm.tables import stored, whole_text

#: Bands and registers in each: a pair of likeness 0.8 shares no bucket with chance 3e-6.
BANDS, ROWS = 32, 5
MANTISSA = 10
#: Registers agree by chance if their zeros (one third of the time) and mantissas do.
CHANCE = 2.0**-MANTISSA / 3
#: The estimate strays by less than this, five standard deviations, at a likeness of 0.8.
MARGIN = 0.16
#: Nodes on each side of a tile.
TILE = 256
_random = np.random.default_rng(10)
_FLIP = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32)
_SPREAD = _random.integers(0, 1 << 32, (BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
_PLACE = _random.integers(1 << 60, 1 << 63, 32, dtype=np.uint64) | np.uint64(1)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text.

    Words are parted by ASCII white space and A-Z are lower-cased. A text of fewer words is
    one shingle; a text without words has none.
    """
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in text.encode("utf-8", "surrogatepass").lower().split()], dtype=np.uint64)
    if not len(hashes):
        return hashes
    size = min(words, len(hashes))
    mixed = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        mixed = (mixed ^ mixed >> np.uint64(29)) * _PLACE[0] + hashes[at : len(hashes) - size + 1 + at] * _PLACE[1 + at % 30]
    return np.unique((mixed ^ mixed >> np.uint64(32)) * _PLACE[31])


def registers(found: np.ndarray) -> np.ndarray:
    """Leading zeros and the mantissa bits after them of the lowest hash, for each register."""
    low = (found >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(BANDS * ROWS, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(low), 4096):
        lowest = np.minimum(lowest, ((low[start : start + 4096] ^ _FLIP) * _SPREAD).min(axis=1))
    exponent = np.frexp(lowest.astype(float))[1]
    mantissa = (lowest.astype(np.uint64) << np.uint64(MANTISSA + 1) >> exponent.astype(np.uint64)) & np.uint64((1 << MANTISSA) - 1)
    return ((32 - exponent) << MANTISSA | mantissa.astype(np.int64)).astype(np.uint16)


def band_keys(marks: np.ndarray) -> np.ndarray:
    """A bucket key for each band."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _PLACE[0]
    for column in marks.reshape(BANDS, ROWS).T:
        keys = (keys ^ keys >> np.uint64(31)) * _PLACE[1] + column
    return (keys ^ keys >> np.uint64(32)).astype(np.int64)


def likeness(agree: np.ndarray | float) -> np.ndarray | float:
    """The estimated Jaccard likeness for a share of equal registers."""
    return (agree - CHANCE) / (1 - CHANCE)


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * |a & b| >= percent * |a | b|, for sorted distinct arrays."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches: id, component. ``links`` has a and b.

    Alternates large and small stars: neighbours hang on to the smallest id around them
    until every group is one star. Each round is written to the shared folder.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("least").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state


def _describe(docs: DataFrame, words: int) -> DataFrame:
    """Each document's set size, digest, registers and bucket keys."""
    kind = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("digest", pa.binary()), ("registers", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                found = shingles(text, words)
                marks = registers(found) if len(found) else np.zeros(0, np.uint16)
                rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), marks.tobytes(), band_keys(marks) if len(found) else []))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, kind.types)], schema=kind)

    texts = docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))
    return texts.mapInArrow(describe, "doc_id long, n_shingles long, digest binary, registers binary, keys array<long>")


def _sets(docs: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """Full sets of the wanted nodes: id, shingles (sorted 64-bit hashes)."""
    sets = F.pandas_udf(lambda text: text.map(lambda t: shingles(t, words).tobytes()), "binary")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), whole_text().alias("text"))
    return texts.join(wanted, "id", "left_semi").select("id", sets("text").alias("shingles"))


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Links between nodes of different groups that share a bucket: a, b.

    A bucket of n nodes is cut into n / TILE parts, and each pair of parts is one tile. A
    pair is compared in the first bucket it shares. Once a link joins two groups in a tile,
    their other pairs are skipped.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(["id", "part"])
        key, low = frame["key"].iloc[0], frame["part"] == frame["low"]
        left = frame[low]
        right = left if frame["low"].iloc[0] == frame["high"].iloc[0] else frame[~low]
        group = {g: g for g in frame["group"]}

        def root(g: int) -> int:
            while group[g] != g:
                group[g] = group[group[g]]
                g = group[g]
            return g

        if not len(left) or not len(right):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        marks, keys = (np.stack([np.frombuffer(x, t) if t is np.uint16 else np.asarray(x) for x in right[c]]) for c, t in (("registers", np.uint16), ("keys", np.int64)))
        sets = [np.frombuffer(x, np.uint64) for x in right["shingles"]]
        groups, ids = right["group"].to_numpy(), right["id"].to_numpy()
        least = percent / 100 - MARGIN
        links = []
        for row in left.itertuples():
            own_marks, own_keys, own = np.frombuffer(row.registers, np.uint16), np.asarray(row.keys), np.frombuffer(row.shingles, np.uint64)
            near = likeness((marks == own_marks).mean(axis=1)) >= least
            near &= (groups != row.group) & (own_keys[(keys == own_keys).argmax(axis=1)] == key)
            for at in np.flatnonzero(near):
                a, b = root(row.group), root(groups[at])
                if a != b and linked(own, sets[at], percent):
                    group[max(a, b)] = min(a, b)
                    links.append((row.id, ids[at]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    parts = F.ceil(F.col("size") / TILE).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    placed = members.withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).withColumn("other", other)
    placed = placed.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    return placed.groupBy("key", "low", "high").applyInPandas(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets are alike: doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets' intersection is at least ``percent`` hundredths of
    the union. ``component_id`` is the smallest ``doc_id`` that links reach, and only that
    document is kept. Null texts and texts without words are linked with nothing. Rows that
    share a ``doc_id`` count as one document in the links. Other columns are ignored.
    """
    nodes = stored(_describe(docs, words), "shingle-registers")
    full = nodes.where("n_shingles > 0")
    same = stored(full.groupBy("digest").agg(F.min("doc_id").alias("node")), "equal-sets")
    first = full.join(same.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"])
    first = first.select(F.col("doc_id").alias("id"), "registers", "keys")
    banded = first.select("id", F.explode("keys").alias("key"))
    buckets = banded.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"), F.count("*").alias("size")).where("first <> last")
    members = stored(banded.join(buckets, "key"), "bucket-members")

    stars = members.select(F.explode(F.array("first", "last")).alias("end"), "id").where("end <> id")
    stars = stars.select(F.least("end", "id").alias("a"), F.greatest("end", "id").alias("b")).distinct()
    marks = first.select("id", "registers")

    @F.pandas_udf("boolean")
    def near(a: pd.Series, b: pd.Series) -> pd.Series:
        agree = [(np.frombuffer(x, np.uint16) == np.frombuffer(y, np.uint16)).mean() for x, y in zip(a, b, strict=True)]
        return pd.Series(likeness(np.array(agree, dtype=float)) >= percent / 100 - MARGIN)

    @F.pandas_udf("boolean")
    def confirmed(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([linked(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), percent) for x, y in zip(a, b, strict=True)], dtype=bool)

    def both(pairs: DataFrame, of: DataFrame, column: str) -> DataFrame:
        pairs = pairs.join(of.select(F.col("id").alias("a"), F.col(column).alias("_a")), "a")
        return pairs.join(of.select(F.col("id").alias("b"), F.col(column).alias("_b")), "b")

    pairs = stored(both(stars, marks, "registers").where(near("_a", "_b")).select("a", "b"), "near-pairs")
    wide = members.where("size > 3").select("id")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).union(wide).distinct()
    sets = stored(_sets(docs, wanted, words), "shingle-sets")
    links = both(pairs, sets, "shingles").where(confirmed("_a", "_b")).select("a", "b")
    groups = components(links)

    grouped = members.where("size > 3").join(groups, "id", "left").select("key", "id", "size", F.coalesce("component", "id").alias("group"))
    open_buckets = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("key")
    still_open = grouped.join(open_buckets, "key").join(first, "id").join(sets, "id")
    joined = _tiles(still_open, percent)
    roots = groups.select("id", "component")
    joined = joined.join(roots.select(F.col("id").alias("a"), F.col("component").alias("_a")), "a", "left")
    joined = joined.join(roots.select(F.col("id").alias("b"), F.col("component").alias("_b")), "b", "left")
    joined = components(joined.select(F.coalesce("_a", "a").alias("a"), F.coalesce("_b", "b").alias("b")))

    found = same.join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    found = found.join(joined.select(F.col("id").alias("component"), F.col("component").alias("joined")), "component", "left")
    found = found.select("digest", F.coalesce("joined", "component").alias("component_id"))
    labelled = nodes.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("digest")).alias("digest")).join(found, "digest", "left")
    labelled = labelled.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return labelled.withColumn("kept", F.col("doc_id") == F.col("component_id"))
