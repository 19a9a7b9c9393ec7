"""Language identification with bit-sliced Bloom filters of letter n-grams.

All languages share one filter table. A slot is a bit mask with one bit per language, so the
masks at an n-gram's slots, combined by AND, name every language that has the n-gram. A
document counts them per language, takes off what false positives add, and picks the most.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volsmith.llm.tables import by_size

#: Slots of the filter table, and slots per n-gram.
SLOTS, HASHES = 1 << 21, 3
#: An n-gram belongs to a language if it makes up this share of the language's n-grams, and
#: at least this part of its share in the language where it is most common. The first
#: figure also bounds the n-grams of a language to its inverse.
LEAST_SHARE, LEAST_PART = 1e-5, 0.2
_MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)]


def letter_grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of 4 characters that hold a letter, and the text each is from.

    Letters are lower-cased and other characters count as spaces.
    """
    padded = [" " + t.lower() + "  " for t in texts]
    joined = "".join(padded)
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    letters = codes > 127
    letters |= (codes > 96) & (codes < 123)
    high = np.flatnonzero(codes > 127)
    if len(high):
        kinds, at = np.unique(codes[high], return_inverse=True)
        letters[high] = np.array([chr(int(c)).isalpha() for c in kinds])[at]
    codes = np.where(letters, codes, np.uint64(32))
    owner = np.repeat(np.arange(len(texts)), [len(p) for p in padded])
    grams = codes[:-3] << np.uint64(42) ^ codes[1:-2] << np.uint64(28) ^ codes[2:-1] << np.uint64(14) ^ codes[3:]
    keep = (letters[:-3] | letters[1:-2] | letters[2:-1] | letters[3:]) & (owner[:-3] == owner[3:])
    return grams[keep], owner[:-3][keep]


def slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    """The slots of n-grams, one array for each hash function."""
    for odd in _MIX[:HASHES]:
        hashed = (grams ^ grams >> np.uint64(29)) * odd
        yield (hashed >> np.uint64(64 - SLOTS.bit_length() + 1)).astype(np.int64)


@dataclass
class LanguageFilters:
    """Languages, most common first, with masks (words of 64 languages x slots)."""

    languages: list[str]
    masks: np.ndarray
    false_rates: np.ndarray

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """``lang_pred`` and ``score``; ``und`` and 0 where there is no letter or no language."""
        langs, scores = [], []
        for group in by_size([t or "" for t in texts]):
            grams, owner = letter_grams(group)
            total = np.bincount(owner, minlength=len(group))
            shares = np.zeros((len(group), max(1, len(self.languages))))
            for word, masks in enumerate(self.masks):
                found = np.bitwise_and.reduce([masks[s] for s in slots(grams)])
                for bit in range(min(64, len(self.languages) - 64 * word)):
                    hits = np.bincount(owner[(found >> np.uint64(bit) & np.uint64(1)).astype(bool)], minlength=len(group))
                    wrong = self.false_rates[64 * word + bit]
                    shares[:, 64 * word + bit] = np.clip((hits / np.maximum(total, 1) - wrong) / (1 - wrong), 0, 1)
            best = shares.argmax(axis=1)
            top = shares.max(axis=1)
            rest = np.sort(shares, axis=1)[:, -2] if shares.shape[1] > 1 else np.zeros(len(group))
            known = (total > 0) & bool(self.languages)
            langs += [self.languages[b] if k else "und" for b, k in zip(best, known, strict=True)]
            scores += np.where(known, top / np.maximum(top + rest, 1e-12), 0.0).tolist()
        return pd.DataFrame({"lang_pred": pd.Series(langs, dtype=object), "score": pd.Series(scores, dtype=float)})


def count_grams(labelled: DataFrame) -> DataFrame:
    """How often each n-gram occurs in each language: gram, lang, n. Null rows are left out."""
    kind = pa.schema([("gram", pa.int64()), ("lang", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            texts = pd.Series(batch[1].to_pylist(), dtype=object)
            for lang, own in texts.groupby(np.array(batch[0].to_pylist(), dtype=object)):
                for group in by_size(own):
                    grams, n = np.unique(letter_grams(group)[0], return_counts=True)
                    if lang in held:
                        grams, at = np.unique(np.concatenate([held[lang][0], grams]), return_inverse=True)
                        n = np.bincount(at, np.concatenate([held[lang][1], n])).astype(np.int64)
                    held[lang] = grams, n
        for lang, (grams, n) in held.items():
            yield pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array([lang] * len(n), pa.string()), pa.array(n)], schema=kind)

    rows = labelled.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    return rows.mapInArrow(count, "gram long, lang string, n long").groupBy("gram", "lang").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame) -> LanguageFilters:
    """Fill the filters from all rows with a text and a language.

    What comes to the driver is bounded: at most 1 / LEAST_SHARE n-grams of each language.
    """
    counts = count_grams(labelled).persist()
    totals = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = sorted(totals, key=lambda lang: (-totals[lang], lang))
    sums = F.create_map(*[F.lit(x) for lang in languages for x in (lang, float(totals[lang]))]) if languages else F.create_map()
    shares = counts.withColumn("share", F.col("n") / sums[F.col("lang")]).where(F.col("share") >= LEAST_SHARE) if languages else counts.withColumn("share", F.lit(0.0))
    common = shares.toPandas()
    counts.unpersist()
    common = common[common["share"] >= LEAST_PART * common.groupby("gram")["share"].transform("max")]
    masks = np.zeros((-(-len(languages) // 64), SLOTS), dtype=np.uint64)
    wrong = np.zeros(len(languages))
    for at, lang in enumerate(languages):
        grams = common.loc[common["lang"] == lang, "gram"].to_numpy(np.int64).astype(np.uint64)
        taken = np.zeros(SLOTS, dtype=bool)
        for slot in slots(grams):
            taken[slot] = True
        masks[at // 64][taken] |= np.uint64(1 << at % 64)
        wrong[at] = taken.mean() ** HASHES
    return LanguageFilters(languages, masks, wrong)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``language`` (lang_pred, score) to every row, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    @F.pandas_udf("lang_pred string, score double")
    def predict(text: pd.Series) -> pd.DataFrame:
        return shared.value.predict(text.tolist())

    return docs.withColumn("language", predict("text"))
