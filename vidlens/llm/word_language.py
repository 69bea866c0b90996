"""Languages of the words in code-switched text, by a linear-chain conditional random field.

A word's features are its affixes and other character n-grams and the word itself,
hashed; learned transitions say how readily a text changes its language between
two words. Forward-backward gives each word's probabilities in the light of the
whole text. A document's language is the one with the most probability.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlens.llm.linear_model import HASH_STEPS
from vidlens.llm.text_batches import with_text_columns
from vidlens.llm.word_codes import WordCodes, mixed

WORD = re.compile(r"[^\W\d_]+")
# Signs such as ½ or Ⅷ count as word characters in patterns, but aren't letters. Matching without them is slow.
NUMBER_SIGNS = "".join(c for c in map(chr, range(0x20000)) if c.isnumeric() and not c.isalpha())
LETTERS = re.compile(rf"[^\W\d_{NUMBER_SIGNS}]+")
FEATURE_BITS = 18
LONGEST_GRAM = 4
KEPT_WORDS = 500_000
UNDETERMINED = "und"
# Training passages for each language, and their length.
PASSAGES, PASSAGE_CHARS = 300, 500
RESCALE_STEPS = 8  # words between two rescalings of the messages
# Words of a training segment; segments of several languages form one sequence.
SEGMENT_WORDS, SEGMENTS = 25, 4


def words_of(text: str | None) -> list[str]:
    """Runs of letters, in lower case."""
    lowered = (text or "").lower()
    words = WORD.findall(lowered)
    return words if not words or "".join(words).isalpha() else LETTERS.findall(lowered)


def word_features(words: list[str], codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """Entries (word number, feature) of n-grams, with blanks as word ends, and of whole words."""
    chars = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    blank = chars == 32
    number = np.cumsum(blank) - 1
    owners, features = [np.arange(len(words))], [codes.of(words)]
    for size in range(1, LONGEST_GRAM + 1):
        count = len(chars) - size + 1
        if count < 1:
            break
        gram, inside = np.full(count, size, np.uint64), np.zeros(count, bool)
        for i in range(size):
            gram = gram * np.uint64(0x100000001B3) + chars[i:i + count]
            if 0 < i < size - 1 or size == 1:
                inside |= blank[i:i + count]
        owners.append(number[:count][~inside])
        features.append(mixed(gram[~inside]))
    shift = np.uint64(64 - FEATURE_BITS)
    return np.concatenate(owners), (np.concatenate(features) >> shift).astype(np.int64)


def evidence_of(scores: np.ndarray) -> np.ndarray:
    """Weights of at most 1 per word and language; none so small that products vanish."""
    return np.exp(np.maximum(scores - scores.max(1, keepdims=True), -30.0))


def forward_backward(evidence: np.ndarray, starts: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages of many texts laid end to end.

    ``evidence`` holds each word's positive weight per language, ``starts`` marks
    the first word of a text, where all languages are equally likely. The chain is
    cut into blocks: their products link the blocks, then all blocks run at once.
    """
    words, languages = evidence.shape
    steps = max(1, int(np.ceil(np.sqrt(words))))
    blocks = -(-words // steps)
    padded = np.ones((blocks * steps, languages))
    padded[:words] = evidence
    padded = padded.reshape(blocks, steps, languages)
    fresh = np.ones(blocks * steps, bool)
    fresh[:words] = starts
    fresh = fresh.reshape(blocks, steps)

    # First words of texts in each step; their messages don't depend on the word before.
    new = [np.flatnonzero(column) for column in fresh.T]

    product = np.repeat(np.eye(languages)[None], blocks, 0)
    for s in range(steps):
        passed = (product.reshape(-1, languages) @ moves).reshape(product.shape)
        passed[new[s]] = product[new[s]].sum(-1, keepdims=True) / languages
        product = passed * padded[:, s, None, :]
        if s % RESCALE_STEPS == 0:
            product /= product.sum((1, 2), keepdims=True)
    product /= product.sum((1, 2), keepdims=True)
    into, out = np.ones((blocks, languages)) / languages, np.ones((blocks, languages))
    for k in range(1, blocks):
        into[k] = into[k - 1] @ product[k - 1]
        into[k] /= into[k].sum()
    for k in range(blocks - 2, -1, -1):
        out[k] = product[k + 1] @ out[k + 1]
        out[k] /= out[k].sum()

    forward, backward = np.empty_like(padded), np.empty_like(padded)
    for s in range(steps):
        passed = into @ moves
        passed[new[s]] = into[new[s]].sum(-1, keepdims=True) / languages
        into = passed * padded[:, s]
        if s % RESCALE_STEPS == 0:
            into /= into.sum(-1, keepdims=True)
        forward[:, s] = into
    for s in range(steps - 1, -1, -1):
        backward[:, s] = out
        out = (padded[:, s] * out) @ moves.T
        out[new[s]] = 1.0
        if s % RESCALE_STEPS == 0:
            out /= out.sum(-1, keepdims=True)
    return forward.reshape(-1, languages)[:words], backward.reshape(-1, languages)[:words]


class LanguageModel:
    """Feature weights and transitions, with the scores of words met so far."""

    def __init__(self, languages: list[str], weights: np.ndarray, moves: np.ndarray):
        self.languages, self.weights, self.moves = languages, weights, moves
        self.codes, self.rows = WordCodes(), {}
        self.table = np.zeros((0, len(languages)), np.float32)

    def scores(self, words: list[str]) -> np.ndarray:
        """Sum of feature weights per word and language."""
        if len(self.rows) > KEPT_WORDS:
            self.rows, self.table = {}, self.table[:0]
        if new := list(set(words) - self.rows.keys()):
            owners, features = word_features(new, self.codes)
            made = [np.bincount(owners, self.weights[features, i], len(new)) for i in range(len(self.languages))]
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.table = np.concatenate([self.table, np.stack(made, 1).astype(np.float32)])
        return self.table[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[list[str]]) -> np.ndarray:
        """Probability of each language for every word of the texts, one after another."""
        scores = self.scores([w for words in texts for w in words]).astype(np.float64)
        starts = np.zeros(len(scores), bool)
        starts[np.cumsum([0] + [len(w) for w in texts if w])[:-1]] = True
        forward, backward = forward_backward(evidence_of(scores), starts, self.moves)
        both = forward * backward
        return both / both.sum(1, keepdims=True)


def train(passages: list[tuple[str, str]], steps: int = 40, rate: float = 0.15, decay: float = 1e-6) -> LanguageModel:
    """Fit weights and transitions to (language, text) passages by maximum likelihood.

    Segments of different passages are joined into sequences, so that the model
    also learns how languages change within a text.
    """
    languages = sorted({language for language, _ in passages})
    segments = []
    for language, text in passages:
        words = words_of(text)
        segments += [(languages.index(language), words[i:i + SEGMENT_WORDS]) for i in range(0, len(words), SEGMENT_WORDS)]
    order = np.random.default_rng(0).permutation(len(segments))
    segments = [segments[i] for i in order]
    truth = np.array([language for language, words in segments for _ in words], np.int64)
    starts = np.concatenate([np.arange(len(words)) == (0 if i % SEGMENTS == 0 else -1)
                             for i, (_, words) in enumerate(segments)] or [np.zeros(0, bool)])
    size = len(languages)
    weights, moves = np.zeros((1 << FEATURE_BITS, size), np.float32), np.zeros((size, size))
    if size < 2 or not len(truth):
        return LanguageModel(languages, weights, np.exp(moves))
    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for _, words in segments for w in words))}
    owners, features = word_features(list(vocabulary), WordCodes())
    used, columns = np.unique(features, return_inverse=True)
    which = np.array([vocabulary[w] for _, words in segments for w in words])
    inner = ~starts[1:]
    pairs = np.bincount((truth[:-1] * size + truth[1:])[inner], minlength=size * size).reshape(size, size)
    own, gained, own_moves, gained_moves = np.zeros((len(used), size)), 1e-8, moves, 1e-8
    for _ in range(steps):
        scores = np.stack([np.bincount(owners, own[columns, i], len(vocabulary)) for i in range(size)], 1)[which]
        evidence, chain = evidence_of(scores), np.exp(own_moves)
        forward, backward = forward_backward(evidence, starts, chain)
        both = forward * backward
        error = -both / both.sum(1, keepdims=True)
        error[np.arange(len(truth)), truth] += 1
        by_word = np.stack([np.bincount(which, error[:, i], len(vocabulary)) for i in range(size)], 1)
        slope = np.stack([np.bincount(columns, by_word[owners, i], len(used)) for i in range(size)], 1) - decay * own
        gained = gained + slope**2
        own = own + rate * slope / np.sqrt(gained)
        ahead = (forward[:-1, :, None] * chain * (evidence * backward)[1:, None, :])[inner]
        slope = pairs - (ahead / ahead.sum((1, 2), keepdims=True)).sum(0)
        gained_moves = gained_moves + slope**2
        own_moves = own_moves + 3 * rate * slope / np.sqrt(gained_moves)
    weights[used] = own
    return LanguageModel(languages, weights, np.exp(own_moves))


def training_passages(docs: DataFrame, language: str, text: str, key: str, passages: int) -> list[tuple[str, str]]:
    """About ``passages`` passages for each language, each from a hashed place of a hashed document."""
    usable = docs.where(F.col(language).isNotNull() & (F.length(text) > 0))
    counts = {row[0]: row[1] for row in usable.groupBy(language).count().collect()}
    if not counts:
        return []
    place = F.xxhash64(F.col(key), F.lit("passage"))
    shares = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, passages / n * HASH_STEPS)])
    start = F.pmod(place, F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(1))) + 1
    chosen = usable.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(HASH_STEPS)) < shares[F.col(language)])
    return sorted(map(tuple, chosen.select(language, F.substring(F.col(text), start, F.lit(PASSAGE_CHARS))).collect()))


def label_languages(docs: DataFrame, trained_on: Column, language: str = "lang", text: str = "text",
                    key: str = "doc_id", passages: int = PASSAGES, keep: list[str] | None = None) -> DataFrame:
    """Add each document's language, its probability and the runs of languages in its words.

    The model learns from passages of the rows where ``trained_on`` holds and the
    language is known. ``lang_pred`` is ``und`` with a score of 0 for null texts and
    texts without a letter, and where nothing could be learned. ``lang_runs`` lists
    (language, words) in text order.
    """
    model = train(training_passages(docs.where(trained_on), language, text, key, passages))
    parts = docs.sparkSession.sparkContext.broadcast((model.languages, model.weights, model.moves))

    def setup():
        model = LanguageModel(*parts.value)

        def compute(texts: list) -> dict:
            words = [words_of(t) if model.languages else [] for t in texts]
            names, scores, runs = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in texts]
            if filled := [i for i, w in enumerate(words) if w]:
                chances = model.label([words[i] for i in filled])
                firsts = np.cumsum([0] + [len(words[i]) for i in filled])
                means = np.add.reduceat(chances, firsts[:-1]) / np.diff(firsts)[:, None]
                best = chances.argmax(1)
                changes = np.union1d(np.flatnonzero(np.diff(best)) + 1, firsts)
                owner = np.searchsorted(firsts, changes[:-1], side="right") - 1
                for doc, at, length in zip(owner.tolist(), changes[:-1].tolist(), np.diff(changes).tolist()):
                    runs[filled[doc]].append((model.languages[best[at]], length))
                for i, mean in zip(filled, means):
                    names[i], scores[i] = model.languages[int(mean.argmax())], min(1.0, float(mean.max()))
            return {"lang_pred": names, "score": scores, "lang_runs": runs}

        return compute

    return with_text_columns(docs, text, setup,
                             "lang_pred string, score double, lang_runs array<struct<lang:string,words:int>>", keep)
