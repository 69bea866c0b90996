"""Text quality learned from overlapping heuristics, without any label.

Simple labellers vote good, bad or nothing on a document. Expectation-maximisation
over how often each combination of votes occurs estimates how far each labeller
can be trusted, and with that how likely a document with given votes is good.
These posteriors train a linear scorer over hashed word shapes, which then judges
every document, also those on which the labellers are silent.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.llm.linear_model import fit_logistic, hashed_sample, sigmoid
from vidlens.llm.text_batches import with_text_columns
from vidlens.llm.word_codes import KEPT_WORDS, WordCodes
from vidlens.session import cut_lineage

FEATURE_BITS = 16
SAMPLE_DOCS = 10_000  # documents that the scorer learns from
GOOD, BAD, SILENT = "+", "-", "0"
# Shares of a text: (labeller, bad from, good up to).
LIMITS = {"symbols": (0.05, 0.01), "shouting": (0.3, 0.05), "separators": (0.1, 0.02), "capitals": (0.5, 0.1),
          "repeated pairs": (0.5, 0.3), "commonest word": (0.3, 0.2), "odd words": (0.3, 0.15)}
RUNS = [(re.compile(r"[^\W\d_]+"), lambda m: "a" if m[0].islower() else "A" if m[0].isupper() else "Aa"),
        (re.compile(r"\d+"), "0"), (re.compile(r"([^\w\s])\1+"), r"\1\1")]


def label_model(patterns: dict[str, int], rounds: int = 100) -> tuple[dict[str, float], np.ndarray]:
    """Probability of good for each combination of votes, and each labeller's share of good votes.

    Documents with two bad votes or more start as bad; each round re-estimates how
    often a labeller that votes calls good documents (first row) and bad ones (second
    row) good. Silence says nothing. A labeller that would call bad documents good more
    often than good ones is taken to guess, so no vote ever counts against its meaning.
    """
    names = list(patterns)
    if not names:
        return {}, np.zeros((2, 0))
    counts = np.array([patterns[n] for n in names], float)
    praised, blamed = (np.array([[v == vote for v in n] for n in names], float) for vote in (GOOD, BAD))
    good = sigmoid(4.0 - 3.0 * blamed.sum(1))
    for _ in range(rounds):
        weights = np.stack([good, 1 - good]) * counts
        yes, cast = weights @ praised + 1.0, weights @ (praised + blamed) + 2.0
        rates = yes / cast
        rates = np.where(rates[0] < rates[1], yes.sum(0) / cast.sum(0), rates)
        prior = weights.sum(1) + 1.0
        good = sigmoid(np.log(prior[0] / prior[1]) + praised @ np.log(rates[0] / rates[1])
                       + blamed @ np.log((1 - rates[0]) / (1 - rates[1])))
    return dict(zip(names, good.tolist())), rates


class Shapes(dict):
    """Hashed feature of each word's shape: letter case, digits and punctuation."""

    def __missing__(self, word: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        letters = word[:-1] if word[-1] in ".,;:?" else word
        if letters.isalpha():  # most words, without the slower patterns
            shape = ("a" if letters.islower() else "A" if letters.isupper() else "Aa") + word[len(letters):]
        else:
            shape = word
            for runs, to in RUNS:
                shape = runs.sub(to, shape)
        feature = self[word] = xxhash.xxh3_64_intdigest(shape.encode("utf-8", "surrogatepass")) >> (64 - FEATURE_BITS)
        return feature


class TextFeatures:
    """Votes and shares of hashed features of one text at a time."""

    def __init__(self):
        self.codes, self.shapes = WordCodes(), Shapes()
        self.plain = np.array([self.shapes[a + b] for a in ("a", "Aa", "A") for b in ("", ".", ",", ";", ":", "?")])

    def of(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The labellers' votes, and features with their shares of the text's words."""
        words = text.split()
        count, size = max(1, len(words)), max(1, len(text))
        codes = self.codes.of(words)
        pairs = codes[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[1:]
        repeated = 1 - len(np.unique(pairs)) / len(pairs) if len(pairs) else 0.0
        commonest = np.unique(codes, return_counts=True)[1].max(initial=0) / count
        used, uses = np.unique(np.fromiter(map(self.shapes.__getitem__, words), np.int64, len(words)), return_counts=True)
        odd = uses[~np.isin(used, self.plain)].sum() / count
        shares = (sum(map(text.count, "#*$%&|<>")) / size, (text.count("!") + text.count("?")) / count,
                  words.count("|") / count, sum(map(str.isupper, words)) / count, repeated, commonest, odd)
        votes = [BAD if x >= bad else GOOD if x <= good else SILENT for x, (bad, good) in zip(shares, LIMITS.values())]
        votes.append(BAD if len(words) < 5 else GOOD if len(words) >= 50 else SILENT)
        extra = [self.shapes[name] for name in ("repeated pairs", "commonest word", "few words")]
        return ("".join(votes), np.concatenate([used, extra]),
                np.concatenate([uses / count, [repeated, commonest, 1 / (1 + len(words))]]))


def score_quality(docs: DataFrame, text: str = "text", key: str = "doc_id", sample: int = SAMPLE_DOCS,
                  keep: list[str] | None = None) -> DataFrame:
    """Add ``votes``, ``score`` (0 to 1, higher is better) and ``kept`` (from 0.5 on).

    Votes are counted over all documents; the scorer learns from about ``sample``
    of them. Null, empty and blank texts are never kept and score 0. ``keep`` has to
    name the key, and may name other columns to carry along (all if None).
    """
    def describe():
        features = TextFeatures()
        return lambda texts: dict(zip(("votes", "features", "shares"), zip(*[features.of(t or "") for t in texts]))) | {
            "blank": [not t or t.isspace() for t in texts]}

    # The texts are read once; the rest works on this much smaller table.
    described = cut_lineage(with_text_columns(
        docs, text, describe, "votes string, features array<int>, shares array<float>, blank boolean", keep))
    good, _ = label_model({r[0]: r[1] for r in described.groupBy("votes").count().collect()})
    rows = (hashed_sample(described.where("not blank"), key, sample)
            .select("votes", "features", "shares").collect())
    none = [np.zeros(0)]
    weights, bias = fit_logistic(
        np.repeat(np.arange(len(rows)), [len(r.features) for r in rows]),
        np.concatenate([r.features for r in rows] or none).astype(np.int64),
        np.concatenate([r.shares for r in rows] or none), np.array([good[r.votes] for r in rows]), 1 << FEATURE_BITS, l2=1e-6)
    model = docs.sparkSession.sparkContext.broadcast((weights, bias))

    @F.pandas_udf("double")
    def linear(features: pd.Series, shares: pd.Series) -> pd.Series:
        weights, bias = model.value
        return pd.Series([float(sigmoid(weights[f] @ s + bias)) for f, s in zip(features, shares)])

    score = F.when(F.col("blank"), 0.0).otherwise(linear("features", "shares"))
    return (described.withColumn("score", score).withColumn("kept", F.col("score") >= 0.5)
            .drop("features", "shares", "blank"))
