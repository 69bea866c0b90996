"""Benchmark passages in documents, found with a budget of edits.

A benchmark item that occurs in a text with at most ``b`` edits, cut into ``b + 1``
pieces, leaves at least one piece untouched. So exact hits of pieces point at every
occurrence, and Myers' bit-parallel edit distance checks the text around a hit.
Short items are found as whole words without edits only, so that chance hits stay rare.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.llm.text_batches import with_text_columns
from vidlens.session import cut_lineage

MAX_EDIT_SHARE = 0.1  # edits among an item's characters
MIN_CHARS = 30  # shorter items must occur as they are
BLOCK_CHARS = 4_000_000  # characters of items that are searched for at once
MATCHES = "doc_id {key}, item_id {item}, start_char long, end_char long, edits int"


def plain(text: str) -> str:
    """Lower case, white space as blanks; every character keeps its place."""
    lower = text.lower()
    if len(lower) != len(text):
        lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in text)
    for white in "\t\n\v\f\r\xa0":
        lower = lower.replace(white, " ")
    return lower


def cuts_word(text: str, place: int) -> bool:
    """Whether a place lies inside a word of a script that has blanks between words."""
    around = text[max(0, place - 1):place + 1]
    return len(around) == 2 and place > 0 and all(c.isalnum() and not ("\u0e00" <= c <= "\u0fff" or c >= "\u2e80") for c in around)


def best_match(pattern_bits: dict[str, int], size: int, text: str) -> tuple[int, int]:
    """Least edit distance of a pattern to any part of a text, and where that part ends."""
    full, last = (1 << size) - 1, 1 << (size - 1)
    up, down, score = full, 0, size
    best, end = size, 0
    get = pattern_bits.get
    for place, char in enumerate(text, 1):
        equal = get(char, 0)
        cross = equal | down
        equal |= ((equal & up) + up) ^ up
        plus = down | (full & ~(equal | up))
        minus = up & equal
        if plus & last:
            score += 1
        elif minus & last:
            score -= 1
            if score < best:
                best, end = score, place
        plus <<= 1
        minus <<= 1
        up = (minus | (full & ~(cross | plus))) & full
        down = plus & cross
    return best, end


def bits_of(pattern: str) -> dict[str, int]:
    """For each character, the places where the pattern has it."""
    bits: dict[str, int] = {}
    for i, char in enumerate(pattern):
        bits[char] = bits.get(char, 0) | 1 << i
    return bits


class LeakFinder:
    """Pieces of a block of benchmark items, ready to be looked up in texts.

    Pieces are taken in pairs (the last three together if their number is odd).
    As there are more pieces than edits, some such group has fewer edits than
    pieces. So a hit counts only if its group fits there with that few edits,
    which spares most chance hits the check of the whole item.
    """

    def __init__(self, items: list[tuple[object, str]], max_edit_share: float, min_chars: int):
        self.items, self.min_chars = [], min_chars
        pieces: dict[str, list[tuple]] = {}
        for number, (item, text) in enumerate(items):
            budget = int(len(text) * max_edit_share) if len(text) >= min_chars else 0
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            bounds = [*range(0, max(1, budget), 2), budget + 1]
            for first, last in zip(bounds, bounds[1:]):
                part = text[cuts[first]:cuts[last]]
                group = (cuts[first], len(part), last - first - 1, bits_of(part))
                for a, b in zip(cuts[first:last], cuts[first + 1:last + 1]):
                    pieces.setdefault(text[a:b], []).append((number, a, group))
            self.items.append((item, len(text), budget, bits_of(text), bits_of(text[::-1])))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def windows(self, text: str) -> dict[int, list[list[int]]]:
        """By item, the stretches of text where it may begin, overlapping ones merged."""
        starts: dict[int, list[int]] = {}
        for end, (length, uses) in self.pieces.iter(text):
            for number, offset, (group, size, edits, bits) in uses:
                start = end + 1 - length - offset
                begin = max(0, start + group - edits)
                if edits == 0 or best_match(bits, size, text[begin:start + group + size + edits])[0] <= edits:
                    starts.setdefault(number, []).append(start)
        merged = {}
        for number, found in starts.items():
            budget, parts = self.items[number][2], []
            for start in sorted(found):
                if parts and start - parts[-1][1] <= 2 * budget:
                    parts[-1][1] = start
                else:
                    parts.append([start, start])
            merged[number] = parts
        return merged

    def find(self, text: str) -> Iterator[tuple[object, int, int, int]]:
        """Item, first and last place and edits of the best match in each stretch."""
        for number, parts in self.windows(text).items():
            item, size, budget, forward, backward = self.items[number]
            for low, high in parts:
                begin = max(0, low - budget)
                edits, end = best_match(forward, size, text[begin:high + size + budget])
                if edits <= budget:
                    end += begin
                    back = text[max(0, end - size - budget):end][::-1]
                    start = end - best_match(backward, size, back)[1]
                    if size >= self.min_chars or not (cuts_word(text, start) or cuts_word(text, end)):
                        yield item, start, end, edits


def item_blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[object, str]]]:
    """The benchmark's items that aren't blank, in blocks of bounded size, streamed one partition at a time."""
    block, size = [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        if pattern := plain(row[1] or "").strip():
            block.append((row[0], pattern))
            size += len(pattern)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE,
               min_chars: int = MIN_CHARS, key: str = "doc_id", text: str = "text", item: str = "item_id",
               item_text: str = "text") -> DataFrame:
    """One row for each benchmark passage in a document: where it lies and its edits.

    Letter case and kinds of white space don't count as edits. Items shorter than
    ``min_chars`` match as whole words without edits; null and blank texts on either side
    match nothing; repeated documents and repeated items are reported each. Only blocks of items of bounded size go to the tasks:
    a larger benchmark is searched block by block, each over all documents.
    """
    spark = docs.sparkSession
    schema = MATCHES.format(key=docs.schema[key].dataType.simpleString(),
                            item=benchmark.schema[item].dataType.simpleString())
    texts = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).where("text IS NOT NULL")
    found = []
    for block in item_blocks(benchmark, item, item_text):
        if found:  # more than one block: finish each before the next is sent out
            found[-1] = cut_lineage(found[-1])
        sent = spark.sparkContext.broadcast((block, max_edit_share, min_chars))

        def search(frames: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            finder = LeakFinder(*sent.value)
            for frame in frames:
                rows = [(doc, *match) for doc, body in zip(frame["doc_id"], frame["text"])
                        for match in finder.find(plain(body))]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "start_char", "end_char", "edits"])

        found.append(texts.mapInPandas(search, schema))
    return reduce(DataFrame.unionAll, found) if found else spark.createDataFrame([], schema)


def without_leaks(docs: DataFrame, benchmark: DataFrame, max_edit_share: float = MAX_EDIT_SHARE,
                  min_chars: int = MIN_CHARS, text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """The documents that hold no benchmark passage, without a shuffle.

    Each block of items is one more pass over the documents still left; a column
    named ``leaked`` is replaced and dropped.
    """
    for block in item_blocks(benchmark, item, item_text):
        sent = docs.sparkSession.sparkContext.broadcast((block, max_edit_share, min_chars))

        def setup(sent=sent):
            finder = LeakFinder(*sent.value)
            return lambda texts: {"leaked": [any(True for _ in finder.find(plain(t or ""))) for t in texts]}

        docs = with_text_columns(docs, text, setup, "leaked boolean").where("not leaked").drop("leaked")
    return docs
