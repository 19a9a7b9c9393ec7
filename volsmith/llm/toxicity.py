"""Toxicity by a weighted finite-state grammar over the words of a clause.

Words are read as symbols: insult, threat, target, negation, reported speech or other. Small
transducers rewrite an insult that is denied, that is quoted, or that is aimed at someone,
and are composed into one. What the composed transducer puts out for the clauses of a document
carries weights, fitted to labelled documents: an aimed insult weighs more than a plain one,
and one that is quoted or denied weighs less. Labelled documents also supply the words
and word stems that mark toxic texts, beside a short list of common ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volsmith.llm import duplicates

#: Common words of each class, in English, German, French and Spanish.
WORDS = {
    "insult": "bastard clown disgusting dumb fool idiot imbecile jerk loser moron pathetic scum stupid trash worthless "
    "abschaum arschloch dummkopf trottel connard imbécile ordure salaud basura estúpido idiota imbécil",
    "threat": "kill hurt destroy murder töten umbringen tuer détruire matar destruir",
    "target": "you your he she him her they them du dich dein ihr sie tu toi vous ton ils elles tú te usted ellos ellas",
    "negation": "not no never isn't aren't nicht kein keine nie ne pas jamais nunca",
    "report": "said says called claimed wrote sagte nannte schrieb dit disait écrit dijo llamó escribió",
}
OUTPUTS = ("insult", "aimed insult", "denied insult", "quoted insult", "threat", "aimed threat")
#: The chance of label 1 that each kind of clause starts from, from the weakest kind to the
#: strongest. Fitting never changes the order of insults, nor that of threats; "" stands for texts without such clauses.
START = {"": 0.02, "denied insult": 0.15, "quoted insult": 0.3, "threat": 0.4, "insult": 0.85, "aimed threat": 0.9, "aimed insult": 0.95}
#: A starting chance counts as much as so many labelled texts. Neighbours in the order stay at least GAP apart, in log-odds.
HELD, GAP = 20, 0.1
#: A learned stem is a word's first letters, as many as one of these.
STEMS = (4, 5, 6, 7, 8)
_TOKEN = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?|[.,;:!?\n]")


@dataclass
class Transducer:
    """Steps by (state, symbol) to (state, output). Symbols without a step pass unchanged."""

    steps: dict[tuple[int, str], tuple[int, str]]
    #: The state after a symbol without a step of its own; by default the same state.
    falls: dict[int, int] = field(default_factory=dict)

    def step(self, state: int, symbol: str) -> tuple[int, str]:
        return self.steps.get((state, symbol), (self.falls.get(state, state), symbol))


def compose(first: Transducer, second: Transducer, symbols: set[str]) -> Transducer:
    """One transducer that does what ``second`` does to the output of ``first``."""
    numbers, todo, steps = {(0, 0): 0}, [(0, 0)], {}
    while todo:
        pair = todo.pop()
        for symbol in symbols:
            a, middle = first.step(pair[0], symbol)
            b, out = second.step(pair[1], middle)
            if (a, b) not in numbers:
                numbers[a, b] = len(numbers)
                todo.append((a, b))
            steps[numbers[pair], symbol] = numbers[a, b], out
    return Transducer(steps)


def grammar() -> Transducer:
    """Negation reaches over the next three words, a report or target over the clause."""
    denial = Transducer(
        {(s, "negation"): (3, "negation") for s in range(4)} | {(s, "insult"): (s - 1, "denied insult") for s in (1, 2, 3)},
        {3: 2, 2: 1, 1: 0},
    )
    report = Transducer({(0, "report"): (1, "report"), (1, "insult"): (1, "quoted insult")})
    aim = Transducer(
        {(0, "target"): (1, "target"), (1, "insult"): (1, "aimed insult"), (1, "threat"): (1, "aimed threat"), (0, "threat"): (2, "threat"), (2, "target"): (1, "aimed threat")}
    )
    symbols = {*WORDS, "other"}
    return compose(compose(denial, report, symbols), aim, symbols)


@dataclass
class ToxicityModel:
    """Words and stems that count as insults, and the chance of label 1 for each kind of clause."""

    insults: set[str]
    stems: set[str]
    chances: dict[str, float]
    rules: Transducer = field(default_factory=grammar)
    known: dict[str, str] = field(default_factory=dict)

    def symbol(self, token: str) -> str:
        """The class of a lower-case word, or ``end`` for a clause's end."""
        found = self.known.get(token)
        if found is None:
            if not token[0].isalpha():
                found = "end"
            elif token in self.insults or any(token[:n] in self.stems for n in STEMS if len(token) > n):
                found = "insult"
            else:
                found = next((k for k, words in CLASSES.items() if k != "insult" and token in words), "other")
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[token] = found
        return found

    def clauses(self, text: str) -> int:
        """What the grammar puts out for a text, as a bit for each of ``OUTPUTS``."""
        symbols = [self.symbol(t) for t in _TOKEN.findall(text.lower())]
        if "insult" not in symbols and "threat" not in symbols:
            return 0
        found, state = 0, 0
        for symbol in symbols:
            if symbol == "end":
                state = 0
                continue
            state, out = self.rules.step(state, symbol)
            if out in OUTPUTS:
                found |= 1 << OUTPUTS.index(out)
        return found

    def score(self, found: int) -> float:
        """The chance of label 1 for a text with these outputs: that of its strongest clause."""
        return self.chances[strongest(found)]


def strongest(found: int) -> str:
    """The strongest of a text's outputs, or "" if it has none."""
    return next((kind for kind in reversed(START) if kind and found >> OUTPUTS.index(kind) & 1), "")


CLASSES = {kind: set(words.split()) for kind, words in WORDS.items()}


def _terms(text: str) -> set[str]:
    words = {w for w in _TOKEN.findall(text.lower()) if w[0].isalpha()}
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def _count_terms(labelled: DataFrame, among: set[str] | None) -> DataFrame:
    """In how many texts each word or stem occurs: term, n."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for frame in frames:
            for text in frame["text"]:
                counts.update(_terms(text) if among is None else _terms(text) & among)
        yield pd.DataFrame({"term": list(counts), "n": list(counts.values())}).astype({"term": object, "n": "int64"})

    return labelled.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def _without_near_copies(labelled: DataFrame) -> DataFrame:
    """One text of each group of near copies with the same label: that with the smallest doc_id."""
    groups = duplicates.group_near_duplicates(labelled).select("doc_id", "component_id")
    first = labelled.select("doc_id", "toxic").join(groups, "doc_id").groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id"))
    return labelled.join(first.select("doc_id"), "doc_id", "left_semi")


def fit_chances(patterns: list[tuple[int, int, int]]) -> dict[str, float]:
    """The chance of label 1 for each kind of clause, from (outputs, label, number of texts).

    Each text counts for its strongest clause. Plain insults, the most common kind, are fitted
    first; aimed ones never fall below them and quoted or denied ones never rise above them.
    """
    held = {kind: np.array([HELD * (1 - chance), HELD * chance]) for kind, chance in START.items()}
    for found, label, n in patterns:
        held[strongest(found)][int(label)] += n
    odds = {kind: math.log(n[1] / n[0]) for kind, n in held.items()}
    for stronger, weaker in (("aimed insult", "insult"), ("aimed threat", "threat")):
        odds[stronger] = max(odds[stronger], odds[weaker] + GAP)
    for weaker, stronger in (("quoted insult", "insult"), ("denied insult", "quoted insult")):
        odds[weaker] = min(odds[weaker], odds[stronger] - GAP)
    return {kind: 1 / (1 + math.exp(-x)) for kind, x in odds.items()}


def learn(docs: DataFrame, labels: DataFrame, most: int = 50_000) -> ToxicityModel:
    """Fit the grammar to at most ``most`` labelled documents, picked by a hash of doc_id.

    ``labels`` holds doc_id and ``toxic``; null labels and texts are left out, and of several
    labels the highest holds. A word or stem counts as an insult if toxic texts hold it far
    more often than chance allows for any of the words tried, and a stem only if it has
    several endings. Near copies count as one text there, as they share all their words,
    not only the toxic ones. Without labels the common words and starting chances remain.
    """
    picked = (
        labels.where("toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    )
    labelled = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked), "doc_id").persist()
    single = _without_near_copies(labelled).persist()
    sizes = {r["toxic"]: r["count"] for r in single.groupBy("toxic").count().collect()}
    toxic, clean = single.where("toxic = 1"), single.where("toxic = 0")
    rate = sizes.get(1, 0) / max(1, sum(sizes.values()))
    common = {r["term"]: r["n"] for r in _count_terms(toxic, None).where("n >= 4").collect()}
    other = {r["term"]: r["n"] for r in _count_terms(clean, set(common)).collect()}
    found = set()
    for term, n in common.items():
        m = other.get(term, 0)
        precision = n / (n + m)
        if precision >= 0.9 and rate < 1:
            surprise = n * math.log(precision / rate) + (m * math.log((1 - precision) / (1 - rate)) if m else 0)
            if surprise > math.log(len(common)) + 6:
                found.add(term)
    for stem in [t for t in found if t[-1] == "*"]:
        if common[stem] < 2 * max((n for t, n in common.items() if t[-1] != "*" and t.startswith(stem[:-1])), default=0):
            found.remove(stem)  # one word makes up most of it
    single.unpersist()
    insults = {t for t in found if t[-1] != "*"} | CLASSES["insult"]
    model = ToxicityModel(insults, {t[:-1] for t in found if t[-1] == "*"}, START)
    clauses = F.pandas_udf(lambda text: text.map(model.clauses).astype("int32"), "int")
    patterns = labelled.groupBy(clauses("text").alias("found"), "toxic").count().collect()
    labelled.unpersist()
    model.chances = fit_chances([tuple(r) for r in patterns])
    return model


def score(text: str, model: ToxicityModel) -> Column:
    """A column with the score, 0 to 1, of the whole text in a column; null counts as empty."""
    model.known.clear()

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: model.score(model.clauses(t))).astype(float)

    return scores(F.coalesce(F.col(text), F.lit("")))
