"""Text quality learned without labels: heuristics vote, EM weighs them, a linear scorer follows.

Each heuristic calls a text good, bad, or abstains. Expectation-maximisation over the counts
of vote patterns estimates how accurate each heuristic is and the chance that a text with
these votes is good. These chances train a logistic scorer on hashed features of the text.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volsmith.llm.tables import whole_text

#: Hashed features of the scorer.
FEATURES = 1 << 12
#: For each measure of a text: up to where it speaks for a good text, and from where for a
#: bad one. Between the two there is no vote. They overlap, so that noise of any kind is seen
#: by at least two of them; only then can their agreement tell how accurate each one is.
RULES = {
    "signs": (0.06, 0.12),
    "repeats": (0.05, 0.2),
    "columns": (0.01, 0.08),
    "digits": (0.08, 0.25),
    "same_lines": (0.2, 0.5),
    "capitals": (0.25, 0.5),
    "long_words": (0.05, 0.2),
    "odd_words": (0.1, 0.2),
    "same_words": (0.65, 0.8),
    "endings": (0.35, 0.6),
}
#: Words among which repeated ones are counted, and the fewest words for a rate of sentence ends.
NEAR, FEW = 1000, 8
_MARKS = ".,;:!?'\"-()"
_SHAPE = re.compile(r"[^\W\d_]+|\d+|\s+|[\W_]")


def measures(text: str) -> dict[str, float]:
    """Shares that tell running text from noise; all 0 for an empty text."""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    letters = sum(map(len, re.findall(r"[^\W\d_]+", text)))
    digits = sum(map(len, re.findall(r"\d+", text)))
    spaces = len(text) - sum(map(len, words))
    marks = sum(map(text.count, _MARKS))
    bars = text.count("|")
    lines = [line for line in text.split("\n") if line.strip()]
    return {
        "signs": max(0, len(text) - letters - digits - spaces - marks - bars) / chars,
        "repeats": sum(a == b for a, b in zip(words, words[1:])) / n,
        "columns": bars / n,
        "digits": digits / chars,
        "same_lines": 1 - len(set(lines)) / len(lines) if lines else 0.0,
        "capitals": sum(w.isupper() and len(w) > 1 for w in words) / n,
        "long_words": sum(len(w) > 40 for w in words) / n,
        "odd_words": sum(not w.isalpha() and not w.strip(_MARKS).isalpha() for w in words) / n,
        "same_words": 1 - sum(len(set(words[at : at + NEAR])) for at in range(0, n, NEAR)) / n if words else 0.0,
        "endings": sum(w[-1] in ".!?" for w in words) / n if n >= FEW else 0.0,
    }


def votes(found: dict[str, float]) -> int:
    """The votes as digits of a number to base 3: 0 abstains, 1 says good, 2 says bad."""
    pattern = 0
    for name, (good, bad) in RULES.items():
        pattern = pattern * 3 + (1 if found[name] <= good else 2 if found[name] >= bad else 0)
    return pattern


def _digits(pattern: int, labellers: int) -> list[int]:
    return [pattern // 3**at % 3 for at in range(labellers - 1, -1, -1)]


def vote_rates(counts: dict[int, int], good: dict[int, float], labellers: int = len(RULES)) -> np.ndarray:
    """How often each labeller votes each way on good (0) and on bad (1) texts, as [labeller, class, vote]."""
    seen = np.array([_digits(p, labellers) for p in counts]).reshape(-1, labellers)
    n, chance = (np.array([x[p] for p in counts], dtype=float) for x in (counts, good))
    found = np.stack([[np.bincount(column, n * c, minlength=3) for c in (chance, 1 - chance)] for column in seen.T]) + 0.5
    return found / found.sum(axis=2, keepdims=True)


def weigh_votes(counts: dict[int, int], labellers: int = len(RULES), steps: int = 200) -> dict[int, float]:
    """The chance that a text is good for each vote pattern, by expectation-maximisation.

    The model has a share of good texts and, for each labeller, how often it votes each way on
    good and on bad texts. Both are estimated from the chances, and the chances from them, in
    turn. The start takes texts without a bad vote for good and those with several for bad, as
    most texts are good; from there on, the estimated rates alone decide, for every pattern.
    """
    patterns = list(counts)
    seen = np.array([_digits(p, labellers) for p in patterns])
    n = np.array([counts[p] for p in patterns], dtype=float)
    good = np.choose(np.minimum((seen == 2).sum(axis=1), 2), [0.95, 0.5, 0.05])
    for _ in range(steps):
        rates = np.log(vote_rates(counts, dict(zip(patterns, good, strict=True)), labellers))
        share = (n @ good + 1) / (n.sum() + 2)
        chance = np.log(share / (1 - share)) + sum((r[0] - r[1])[column] for r, column in zip(rates, seen.T, strict=True))
        good = 1 / (1 + np.exp(-np.clip(chance, -30, 30)))
    return dict(zip(patterns, good.tolist(), strict=True))


def features(text: str, found: dict[str, float]) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features with weights: shapes of four tokens in a row, and coarse measures."""
    shapes = ["a" if t[0].isalpha() else "0" if t[0].isdigit() else " " if t[0].isspace() else t[0] for t in _SHAPE.findall(text)]
    runs = Counter(zip(shapes, shapes[1:], shapes[2:], shapes[3:]))
    scale = 1 / max(1, len(shapes) - 3)
    hashed: dict[int, float] = {0: 1.0}
    for run, n in runs.items():
        at = 1 + zlib.crc32("".join(run).encode("utf-8", "replace")) % (FEATURES - 1)
        hashed[at] = hashed.get(at, 0.0) + n * scale
    for name, value in found.items():
        at = 1 + zlib.crc32(f"{name} {min(20, round(value * 40))}".encode()) % (FEATURES - 1)
        hashed[at] = hashed.get(at, 0.0) + 1.0
    return np.fromiter(hashed, np.int32, len(hashed)), np.fromiter(hashed.values(), np.float32, len(hashed))


def fit(rows: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a logistic scorer for soft labels, by scaled gradient steps."""
    weights, speed = np.zeros(FEATURES), np.full(FEATURES, 1e-8)
    if not rows:
        return weights
    at = np.concatenate([r[0] for r in rows])
    value = np.concatenate([r[1] for r in rows]).astype(float)
    row = np.repeat(np.arange(len(rows)), [len(r[0]) for r in rows])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.bincount(row, weights[at] * value, minlength=len(rows))))
        slope = np.bincount(at, (p - good)[row] * value, minlength=FEATURES) / len(rows) + 1e-5 * weights
        speed += slope**2
        weights -= 0.3 * slope / np.sqrt(speed)
    return weights


@dataclass
class QualityModel:
    """Weights of the hashed linear scorer."""

    weights: np.ndarray

    def score(self, text: str) -> float:
        """The chance, 0 to 1, that a text is good. An empty text is judged by the intercept."""
        at, value = features(text, measures(text))
        return float(1 / (1 + np.exp(-np.clip(self.weights[at] @ value, -30, 30))))


def learn(docs: DataFrame, most: int = 10_000) -> QualityModel:
    """Weigh the heuristics over all documents and train the scorer on at most ``most`` of them.

    The sample is picked by a hash of the text, so copies of a text do not crowd it. An
    empty table gives a scorer that returns 0.5 for every text.
    """
    texts = docs.select(whole_text().alias("text"))
    voted = F.pandas_udf(lambda text: text.map(lambda t: votes(measures(t))).astype("int32"), "int")
    counts = {r["votes"]: r["count"] for r in texts.groupBy(voted("text").alias("votes")).count().collect()}
    good = weigh_votes(counts) if counts else {}

    @F.pandas_udf("votes int, at array<int>, value array<float>")
    def describe(text: pd.Series) -> pd.DataFrame:
        found = [measures(t) for t in text]
        rows = [features(t, m) for t, m in zip(text, found, strict=True)]
        return pd.DataFrame({"votes": [votes(m) for m in found], "at": [r[0] for r in rows], "value": [r[1] for r in rows]})

    total = sum(counts.values())
    placed = texts.withColumn("place", F.xxhash64("text"))
    picked = placed.where(F.pmod("place", F.lit(1 << 40)) <= int((1 << 40) * min(1.0, most / max(1, total))))
    rows = picked.select("place", describe("text").alias("f")).dropDuplicates(["place"]).orderBy("place").limit(most).select("f.*").collect()
    pairs = [(np.array(r["at"]), np.array(r["value"])) for r in rows]
    return QualityModel(fit(pairs, np.array([good[r["votes"]] for r in rows])))


def score(text: str, model: QualityModel) -> Column:
    """A column with the quality, 0 to 1, of the whole text in a column; null counts as empty."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(model.score).astype(float)

    return scores(F.coalesce(F.col(text), F.lit("")))
