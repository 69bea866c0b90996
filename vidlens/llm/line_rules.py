"""Line-first cleaning: rules drop lines, and documents that lose too much text go.

Each line is judged on its own for punctuation, navigation and boilerplate. What
remains is the cleaned text; a document is rejected when its failing lines held
too large a share of its words, or when its text as a whole is too short or
repeats itself.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from vidlens.llm.text_batches import with_text_columns

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# Phrases of lines that a site repeats on every page.
BOILERPLATE = re.compile(
    r"\b(?:all rights reserved|accept (?:all )?cookies|we use cookies|cookie policy|privacy policy|terms of (?:use|service)"
    r"|javascript (?:is )?(?:disabled|required)|enable javascript|sign up for our newsletter|subscribe to our newsletter"
    r"|click here to|share (?:this )?on (?:facebook|twitter)|lorem ipsum)\b", re.IGNORECASE)
WINDOW = 8  # words of a window whose repetition counts


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules and of the documents' verdict."""

    max_symbol_share: float = 0.1  # symbols among a line's characters
    max_shouting_share: float = 0.1  # exclamation and question marks among a line's characters
    max_separators: float = 0.3  # lone separators (| > / » ·) among a line's words: a menu or a table row
    min_distinct_share: float = 0.2  # distinct words in a line of 20 words or more
    max_lost_share: float = 0.5  # words in failing lines among a document's words
    min_words: int = 20
    max_repeat_percent: int = 30  # words in repeated windows among a document's words

    def keeps(self, line: str, words: list[str]) -> bool:
        """Whether a line with at least one word passes every rule."""
        size = len(line)
        if sum(map(line.count, SYMBOLS)) > self.max_symbol_share * size and size >= 10:
            return False
        if line.count("!") + line.count("?") > max(3, self.max_shouting_share * size):
            return False
        if sum(map(words.count, ("|", ">", "/", "»", "·"))) > self.max_separators * len(words):
            return False
        if len(words) >= 20 and len(set(words)) < self.min_distinct_share * len(words):
            return False
        return len(words) > 30 or not BOILERPLATE.search(line)


def repeated_window_words(words: list[list[bytes]]) -> list[int]:
    """For each document, how many of its words lie in a window that it holds twice or more."""
    sizes = np.array([len(w) for w in words], np.int64)
    total = int(sizes.sum())
    counts = np.zeros(len(words), np.int64)
    if total < WINDOW:
        return counts.tolist()
    codes = np.fromiter((hash(w) for doc in words for w in doc), np.int64, total).view(np.uint64)
    doc = np.repeat(np.arange(len(words)), sizes)
    starts = np.flatnonzero(doc[:total - WINDOW + 1] == doc[WINDOW - 1:])
    rolled = np.zeros(total - WINDOW + 1, np.uint64)
    for i in range(WINDOW):
        rolled = (rolled ^ (rolled >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[i:total - WINDOW + 1 + i]
    keys = (rolled[starts] ^ (rolled[starts] >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    keys += doc[starts].astype(np.uint64) * np.uint64(0x94D049BB133111EB)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(starts), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    cover = np.zeros(total + 1, np.int64)
    np.add.at(cover, starts[twice], 1)
    np.add.at(cover, starts[twice] + WINDOW, -1)
    return np.bincount(doc[np.cumsum(cover[:-1]) > 0], minlength=len(words)).tolist()


def judge_text(text: str, rules: LineRules) -> tuple[int, int, str]:
    """Repeated lines, words in failing lines, and the text without failing lines."""
    seen, repeated, lost, kept = set(), 0, 0, []
    for line in text.split("\n"):
        if words := line.split():
            repeated += line in seen
            seen.add(line)
            if not rules.keeps(line, words):
                lost += len(words)
                continue
        elif line.strip(WHITE):  # white space beyond ASCII counts as a word
            repeated += line in seen
            seen.add(line)
        kept.append(line)
    return repeated, lost, "\n".join(kept) if lost else text


def clean_lines(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text",
                keep: list[str] | None = None, cleaned: bool = True) -> DataFrame:
    """Add word statistics, the cleaned text (if wanted) and the verdict to each document.

    Words are runs of anything but ASCII white space. ``base_failed`` marks
    documents that are too short or repeat themselves; ``kept`` is false for them
    and for documents that lose more than the allowed share of words with their
    failing lines. Null and empty texts have no words and are rejected; the
    cleaned text of a null is null. Repeated documents are judged alike.
    """
    def setup():
        def compute(texts: list) -> dict:
            known = [t or "" for t in texts]
            words = [t.encode("utf-8", "surrogatepass").split() for t in known]
            n_words = [len(w) for w in words]
            repeats = repeated_window_words(words)
            judged = [judge_text(t, rules) for t in known]
            failed = [n < rules.min_words or 100 * r > rules.max_repeat_percent * n
                      for n, r in zip(n_words, repeats)]
            texts_left = {"clean_text": [None if t is None else j[2] for t, j in zip(texts, judged)]} if cleaned else {}
            return texts_left | {
                "n_words": n_words,
                "word_chars": [len(t) - sum(map(t.count, WHITE)) for t in known],
                "n_symbols": [sum(map(t.count, SYMBOLS)) for t in known],
                "n_dup_lines": [j[0] for j in judged],
                "n_repeat_words": repeats,
                "n_lost_words": [j[1] for j in judged],
                "base_failed": failed,
                "kept": [not f and j[1] <= rules.max_lost_share * n for f, j, n in zip(failed, judged, n_words)],
            }

        return compute

    return with_text_columns(
        docs, text, setup,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, n_lost_words long" + ", clean_text string" * cleaned, keep)
