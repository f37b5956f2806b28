"""Language of a text: first its family, then the language within the family.

Both steps are linear support vector machines between two classes each (one
versus one) on the frequencies of character trigrams.  Languages of one
family share most trigrams, so the machines that separate them are trained on
that family alone, where small differences count.

Families are learned too, from how alike the languages' trigrams are, so close
languages meet whatever languages a corpus has.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType

from reviewlens.llm.staging import staged

BUCKETS = 2048
UNDETERMINED = "und"
#: Letters are counted this many at a time, so long texts take no more memory.
LETTERS_AT_ONCE = 1 << 18


def language_families(profiles: dict[str, np.ndarray]) -> dict[str, str]:
    """The family of each language, named by its first member, from the mean trigram frequencies of all.

    The two families whose languages are most alike on average (cosine) are joined,
    until about as many are left as the root of the number of languages: then both
    steps have few classes to tell apart.
    """
    families = [[name] for name in sorted(profiles)]
    means = np.array([profiles[name] / np.linalg.norm(profiles[name]) for name, in families])
    while len(families) > np.ceil(np.sqrt(len(profiles))):
        alike = means @ means.T
        np.fill_diagonal(alike, -1)
        one, other = sorted(divmod(int(alike.argmax()), len(families)))
        means[one] = np.average(means[[one, other]], axis=0, weights=[len(families[one]), len(families[other])])
        means = np.delete(means, other, axis=0)
        families[one] += families.pop(other)
    return {name: min(family) for family in families for name in family}


def trigram_frequencies(text: str | None) -> np.ndarray | None:
    """Share of each trigram bucket in the text; None if it has no letter.

    Trigrams run over lower-case letters, with every run of other characters
    as one space.
    """
    text = text or ""
    counts = np.zeros(BUCKETS, np.int64)
    tail = np.array([32, 32], np.uint32)
    letters = False
    for start in range(0, len(text), LETTERS_AT_ONCE):
        part = text[start:start + LETTERS_AT_ONCE]
        codes = np.frombuffer(part.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        # ASCII is decided by value; only texts with other characters look further.
        plain = (codes >= 97) & (codes <= 122)
        other = np.unique(codes[codes > 127])
        if len(other):
            plain |= np.isin(codes, other[[chr(c).isalpha() for c in other]])
        letters = letters or bool(plain.any())
        codes = np.concatenate([tail, np.where(plain, codes, 32)])
        codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
        mixed = (codes[:-2] * 2654435761 + codes[1:-1] * 2246822519 + codes[2:] * 3266489917).astype(np.uint32)
        counts += np.bincount(mixed >> 21, minlength=BUCKETS)
        tail = codes[-2:]
    return counts / max(1, counts.sum()) if letters else None


@F.pandas_udf(ArrayType(DoubleType()))
def _frequencies(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([trigram_frequencies(t) for t in texts], dtype=object)


@F.pandas_udf(BooleanType())
def has_letter(texts: pd.Series) -> pd.Series:
    """Whether a text has a letter of any script; null has none."""
    return pd.Series([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)


@dataclass
class Duels:
    """One-versus-one machines between classes: positive margins favour the first."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray | None = None
    biases: np.ndarray | None = None

    def decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Winning class index and its confidence in (0, 1] for each row of features.

        The class with most wins is taken; equal wins go to the larger sum of
        margins.  Confidence is the logistic value of its closest duel.
        """
        if not self.pairs:
            return np.zeros(len(features), int), np.ones(len(features))
        margins = features @ self.weights.T + self.biases
        wins = np.zeros((len(features), len(self.classes)))
        closest = np.full(wins.shape, np.inf)
        for k, (first, second) in enumerate(self.pairs):
            for side, margin in ((first, margins[:, k]), (second, -margins[:, k])):
                wins[:, side] += (margin > 0) + 1e-3 * np.tanh(margin)
                closest[:, side] = np.minimum(closest[:, side], margin)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-np.clip(closest[np.arange(len(best)), best], -30, 30)))


def _train_duels(examples: DataFrame, column: str, classes: list[str]) -> Duels:
    duels = Duels(classes)
    weights, biases = [], []
    for first, second in combinations(range(len(classes)), 2):
        pair = examples.where(F.col(column).isin(classes[first], classes[second])).select(
            "features", (F.col(column) == classes[first]).cast("double").alias("label"))
        model = LinearSVC(regParam=1e-3, maxIter=15, standardization=False).fit(pair)
        duels.pairs.append((first, second))
        weights.append(model.coefficients.toArray())
        biases.append(model.intercept)
    if duels.pairs:
        duels.weights, duels.biases = np.array(weights), np.array(biases)
    return duels


@dataclass
class LanguageModel:
    families: Duels
    languages: dict[str, Duels]

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Language and confidence for each row of trigram frequencies."""
        features = features * SCALE
        family, score = self.families.decide(features)
        names = np.empty(len(features), dtype=object)
        for index, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == index)
            within, confidence = self.languages[name].decide(features[rows])
            names[rows] = np.array(self.languages[name].classes, dtype=object)[within]
            score[rows] *= confidence
        return names, score


#: Frequencies are small; scaled up, the machines' penalty suits them.
SCALE = 50.0


def train(examples: DataFrame, text: str = "text", language: str = "lang", per_language: int = 500) -> LanguageModel | None:
    """Fit on about ``per_language`` distinct texts of each language (all where fewer).

    Texts are chosen by a hash of their content, after one estimate of how many
    each language has; copies of a text count once.  Rows without language or
    letters teach nothing; None if none remain.
    """
    known = examples.select(F.col(text).alias("text"), F.col(language).alias("lang")).where(
        "lang is not null and text is not null")
    sizes = {row["lang"]: row["n"] for row in known.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    slots = 1 << 20
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(slots, slots * per_language // n + 1))])
    chosen = known.where(F.pmod(F.xxhash64("text", "lang"), F.lit(slots)) < share[F.col("lang")]).distinct()
    rows = staged(chosen.select("lang", _frequencies("text").alias("f")).where("f is not null"), "language_examples").coalesce(2)
    profiles = {row["lang"]: np.array(row["mean"]) for row in rows.groupBy("lang").agg(
        Summarizer.mean(array_to_vector("f")).alias("mean")).collect()}
    if not profiles:
        return None
    family_of = language_families(profiles)
    family = F.create_map(*[F.lit(x) for pair in family_of.items() for x in pair])
    ready = rows.select("lang", family[F.col("lang")].alias("family"),
                        array_to_vector(F.transform("f", lambda x: x * SCALE)).alias("features"))
    families = sorted(set(family_of.values()))
    return LanguageModel(_train_duels(ready, "family", families), {
        name: _train_duels(ready, "lang", sorted(x for x in family_of if family_of[x] == name)) for name in families})


def identify(text: Column, model: LanguageModel | None) -> Column:
    """A struct ``lang, score`` for a text column.

    Texts without a letter, null ones too, and all texts if there is no model
    are ``und`` with score 0.
    """

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            out = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
            for start in range(0, len(texts) if model else 0, 512):
                found = [trigram_frequencies(t) for t in texts.iloc[start:start + 512]]
                rows = [i for i, f in enumerate(found) if f is not None]
                if rows:
                    names, scores = model.predict(np.array([found[i] for i in rows]))
                    out.loc[[start + i for i in rows], "lang"] = names
                    out.loc[[start + i for i in rows], "score"] = scores
            yield out

    return predicted(text)
