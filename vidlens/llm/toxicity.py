"""Toxicity of documents after undoing disguises, as a noisy channel.

Writers disguise insults with look-alike digits and symbols, with characters
between the letters and with repeated letters. Every disguised word opens a
lattice of possible letters; the Viterbi path under a character model of the
corpus restores the word. A sparse linear model over restored words gives the
score. Its features are words and word beginnings, as insults are inflected.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlens.llm.linear_model import fit_logistic, hashed_sample, sigmoid
from vidlens.llm.text_batches import text_slices, with_text_columns
from vidlens.llm.word_codes import KEPT_WORDS

# Letters that a digit or symbol may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
LOOKALIKE_COST, GAP_COST, REPEAT_COST, OTHER_COST = 1.0, 1.5, 1.0, 15.0
GAPS = " .-_*'~/\\"
EDGES = ".,;:!?\"'()[]{}<>%#&*|-_/\\~^=+`´«»“”„…"
LEADING = "".join(set(EDGES) - set("!|+"))  # before a word, these three stand for its first letter
DRAWN_OUT = re.compile(r"([^\W\d_])\1\1")
SPACED = re.compile(r"(?<!\S)(?:[^\W_]|[@$!€£])(?: (?:[^\W_]|[@$!€£])){2,}(?!\S)")
# Digits without any letter are a number or a price, not a word.
NUMBER = re.compile(r"[$€£+(]?\d[\d.,:/()+-]*[$€£]?")
WORD = re.compile(r"[^\W\d_]+")
CLASSES = 64  # letters of the character model; class 0 is everything that is no letter
PLAIN, SHARED = 26, 33  # classes of a to z, and those that all other letters share
SAMPLE_DOCS = 6_000  # labelled documents that the scorer learns from
STEMS = (4, 5, 6, 7)  # letters of word beginnings that are features besides whole words
TOXIC_FROM = 0.7


@functools.cache
def letter_classes() -> np.ndarray:
    """Class of each code point: one for each of a to z; other letters share classes in turn.

    Neighbours in an alphabet differ in class, so words of any alphabet can be told from drawn-out ones.
    """
    letters = np.array([chr(i).isalpha() for i in range(0x110000)])
    table = np.where(letters, PLAIN + 1 + (np.arange(0x110000) - 0xDF) % SHARED, 0).astype(np.uint8)
    table[ord("A"):ord("Z") + 1] = 0
    table[ord("a"):ord("z") + 1] = np.arange(1, PLAIN + 1)
    return table


def letter_triples(docs: DataFrame, text: str) -> np.ndarray:
    """How often each three letter classes follow one another, over all documents.

    Every task sums up its own texts first; the table has at most 64 ** 3 rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes, found = letter_classes(), np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for part in text_slices(batch, text):
                whole = " ".join(["", *filter(None, part.column(text).to_pylist()), ""]).lower()
                c = classes[np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int32)
                found += np.bincount((c[:-2] * CLASSES + c[1:-1]) * CLASSES + c[2:], minlength=CLASSES**3)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], names=["triple", "uses"])

    counts = np.zeros(CLASSES**3)
    rows = docs.select(text).mapInArrow(count, "triple long, uses long").groupBy("triple").agg(F.sum("uses")).toPandas()
    counts[rows.iloc[:, 0].to_numpy(np.int64)] = rows.iloc[:, 1]
    return counts.reshape(CLASSES, CLASSES, CLASSES)


class Restorer:
    """Finds the likeliest letters behind a disguised word."""

    def __init__(self, triples: np.ndarray):
        single = triples.sum((0, 1)) + 1.0
        smooth = 5.0 * single / single.sum()
        self.cost = -np.log((triples + smooth) / (triples.sum(2, keepdims=True) + 5.0))
        self.classes = letter_classes()
        self.restore = functools.lru_cache(maxsize=100_000)(self.restore)

    def options(self, char: str, before: str, double: bool = False) -> list[tuple[str, float]]:
        """Letters that a character may stand for (none: it was put in), each with its cost.

        A look-alike that stands exactly twice is a double letter, not a drawn-out one.
        """
        if self.classes[ord(char)]:
            return [(char, 0.0)] + [("", REPEAT_COST)] * (char == before)
        found = [(x, LOOKALIKE_COST) for x in LOOKALIKES.get(char, "")]
        return found + [("", REPEAT_COST if char == before and not (found and double) else GAP_COST if char in GAPS else OTHER_COST)]

    def restore(self, word: str) -> str:
        """Viterbi path through the word's lattice; states are the last two letters."""
        paths = {(0, 0): (0.0, None)}
        before = ""
        for place, char in enumerate(word):
            double = word[place + 1:place + 2] != char and word[max(0, place - 2):place] != char * 2
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for letter, cost in self.options(char, before, double):
                for (a, b), (total, path) in paths.items():
                    if letter:
                        c = int(self.classes[ord(letter)])
                        state, made = (b, c), (total + cost + self.cost[a, b, c], (path, letter))
                    else:
                        state, made = (a, b), (total + cost, path)
                    if state not in after or made[0] < after[state][0]:
                        after[state] = made
            paths, before = after, char
        path = min((total + self.cost[a, b, 0], i, path) for i, ((a, b), (total, path)) in enumerate(paths.items()))[2]
        letters = []
        while path is not None:
            path, letter = path
            letters.append(letter)
        return "".join(reversed(letters))


def disguised(token: str) -> str:
    """The part of a lower-case token that may hide a word, or nothing."""
    core = token.lstrip(LEADING).rstrip(EDGES)
    if core.isalpha():
        return core if DRAWN_OUT.search(core) else ""
    if NUMBER.fullmatch(core):
        return ""
    return core if sum(c.isalpha() or c in LOOKALIKES for c in core) >= 2 else ""


def token_words(token: str, restorer: Restorer) -> list[str]:
    """The words in a lower-case token; a disguised one also as restored."""
    hidden = disguised(token)
    return WORD.findall(token) + [restorer.restore(hidden)] * bool(hidden)


def word_marks(word: str) -> list[str]:
    """Features of a word: itself, marked by a blank, and its beginnings."""
    return [word + " ", *(word[:n] for n in STEMS if n <= len(word))]


class TextMarks(dict):
    """Codes of the features of each token, cached; with weights, only of features that have one."""

    def __init__(self, restorer: Restorer, weights: dict[int, float] | None = None):
        self.restorer, self.weights = restorer, weights

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= KEPT_WORDS:
            self.clear()
        codes = {xxhash.xxh32_intdigest(m.encode("utf-8", "surrogatepass"))
                 for word in token_words(token, self.restorer) for m in word_marks(word)}
        found = self[token] = tuple(codes if self.weights is None else codes & self.weights.keys())
        return found

    def of(self, text: str) -> set[int]:
        """Codes of the features of a whole text."""
        lower = text.lower()
        tokens = set(lower.split())
        if sum(len(t) == 1 for t in tokens) >= 2:
            tokens.update(m.replace(" ", "-") for m in SPACED.findall(lower))
        return set(chain.from_iterable(map(self.__getitem__, tokens)))


def learn_marks(examples: list[tuple[int, bytes]], least_docs: int = 4, least_lift: float = 5.0) -> tuple[dict, float]:
    """Weights of the features that mark toxic documents, and the bias.

    ``examples`` holds labels and feature codes. Only features found in several
    toxic documents, and far more often than by chance, can carry weight.
    """
    labels = np.array([label for label, _ in examples], float)
    if not len(labels) or labels.min() == labels.max():
        return {}, 0.0 if not len(labels) else 10.0 * (2 * float(labels[0]) - 1)
    codes = [np.frombuffer(marks, np.uint32) for _, marks in examples]
    known, columns = np.unique(np.concatenate(codes), return_inverse=True)
    rows = np.repeat(np.arange(len(codes), dtype=np.int32), [len(c) for c in codes])
    docs = np.bincount(columns, minlength=len(known))
    toxic = np.bincount(columns, labels[rows], len(known))
    mean = labels.mean()
    lift = (toxic - docs * mean) / np.sqrt(docs * mean * (1 - mean))
    chosen = (toxic >= least_docs) & (lift >= least_lift)
    place = np.cumsum(chosen) - 1
    used = chosen[columns]
    weights, bias = fit_logistic(rows[used], place[columns[used]], np.ones(used.sum()), labels, int(chosen.sum()),
                                 l1=1e-5, steps=800, rate=1.0)
    return {int(c): float(w) for c, w in zip(known[chosen], weights) if w}, bias


def score_toxicity(docs: DataFrame, labels: DataFrame, trained_on: Column, label: str = "toxic", text: str = "text",
                   key: str = "doc_id", sample: int = SAMPLE_DOCS, keep: list[str] | None = None) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) to each document.

    The character model counts all documents. The scorer learns from about
    ``sample`` labelled documents where ``trained_on``, a condition on the key,
    holds. Null and empty texts get the score of a text without any telling word;
    labels without a document or a value are left out.
    """
    triples = letter_triples(docs, text)
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(triples)

    def mark_codes():
        marks = TextMarks(Restorer(sent.value))
        return lambda texts: {"marks": [np.fromiter(marks.of(t or ""), np.uint32).tobytes() for t in texts]}

    chosen = hashed_sample(labels.where(trained_on & F.col(label).isNotNull()).select(key, label), key, sample)
    labelled = docs.select(key, text).join(F.broadcast(chosen), key)
    weights, bias = learn_marks([(r[0], r[1]) for r in with_text_columns(
        labelled, text, mark_codes, "marks binary", [label]).collect()])
    model = spark.sparkContext.broadcast((weights, bias))

    def setup():
        weights, bias = model.value
        marks = TextMarks(Restorer(sent.value), weights)

        def compute(texts: list) -> dict:
            totals = [bias + sum(map(weights.__getitem__, marks.of(t or ""))) for t in texts]
            scores = sigmoid(np.array(totals)).tolist()
            return {"score": scores, "predicted": [int(s >= TOXIC_FROM) for s in scores]}

        return compute

    return with_text_columns(docs, text, setup, "score double, predicted int", keep)
