"""Exact ranked search by shared terms, with a ball tree over sparse document vectors.

A document's vector holds a whole number for each term, its weight by occurrence and
length; an item's vector holds the rarity of each of its terms. Their inner product is the
score. Only terms of some item matter, so documents are kept as their counts of those.

A task puts its documents into blocks and each block into a tree. A node knows the
centre of its documents and the distance of the farthest one, which bounds every score
below it. Nodes are visited best bound first, and a subtree is left out once its bound,
rounded upwards, is below the worst of the best documents so far. Leaves are scored in
whole numbers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlens.llm.text_batches import text_slices
from vidlens.session import cut_lineage

TOP = 50
BLOCK_DOCS, LEAF_DOCS = 8192, 128
ITEM_BYTES = 1_000_000  # text of the items searched for in one pass
# ASCII letters and digits stay, with letters in lower case; other ASCII characters separate terms.
FOLDED = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
NO_ID = np.iinfo(np.int64).max  # stands for a null id, which comes last among equal scores


def terms_of(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLDED).split()


def term_counts(docs: DataFrame, numbers: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Key, number of all terms and the counts of the numbered ones, of every document with a term."""
    sent = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        for batch in batches:
            for part in text_slices(batch, "text"):
                sizes, terms, uses = [], [], []
                for body in part.column("text").to_pylist():
                    found = terms_of(body)
                    numbered = np.array([known[t] for t in found if t in known], np.int32)
                    used, times = np.unique(numbered, return_counts=True)
                    sizes.append(len(found)), terms.append(used), uses.append(times)
                made = [part.column("key"), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                        pa.array(uses, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(made, names=["key", "size", "terms", "uses"])

    kind = docs.schema[key].dataType.simpleString()
    return cut_lineage(docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
                       .mapInArrow(count, f"key {kind}, size long, terms array<int>, uses array<long>").where("size > 0"))


@dataclass
class Rows:
    """Sparse whole-number vectors: row i has ``values`` at ``terms`` from place starts[i] to starts[i + 1]."""

    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> "Rows":
        sizes = np.diff(self.starts)[rows]
        starts = np.r_[0, np.cumsum(sizes)]
        places = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Rows(self.ids[rows], starts, self.terms[places], self.values[places])

    def products(self, vector: np.ndarray) -> np.ndarray:
        """Inner product of every row with a full vector."""
        sums = np.r_[np.zeros(1, vector.dtype), np.cumsum(vector[self.terms] * self.values)]
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def full(self, row: int, width: int) -> np.ndarray:
        vector, own = np.zeros(width), slice(self.starts[row], self.starts[row + 1])
        vector[self.terms[own]] = self.values[own]
        return vector


class BallTree:
    """Balls around groups of rows, split in two down to ``LEAF_DOCS`` rows."""

    def __init__(self, rows: Rows, width: int):
        self.leaves: dict[int, Rows] = {}
        self.children: dict[int, tuple[int, int]] = {}
        self.centres, self.radii = [], []
        self.width = width
        self.grow(rows)
        self.centres, self.radii = np.array(self.centres), np.array(self.radii)

    def grow(self, rows: Rows) -> int:
        node, count = len(self.radii), len(rows.ids)
        centre = np.bincount(rows.terms, rows.values, self.width) / count
        squares = np.add.reduceat(np.r_[rows.values.astype(float) ** 2, 0], rows.starts[:-1]) * (np.diff(rows.starts) > 0)
        inner = rows.products(centre)
        distances = np.sqrt(np.maximum(squares - 2 * inner + centre @ centre, 0))
        self.centres.append(centre)
        # Differences of large squares lose digits; the slack is far above that loss.
        self.radii.append(distances.max() + 1e-6 * math.sqrt(squares.max() + centre @ centre) + 1)
        if count <= LEAF_DOCS:
            self.leaves[node] = rows
            return node
        # Two far rows draw the others to their sides.
        one = rows.full(int(distances.argmax()), self.width)
        to_one = squares - 2 * rows.products(one)
        other = rows.full(int(to_one.argmax()), self.width)
        order = np.argsort(to_one - squares + 2 * rows.products(other), kind="stable")
        self.children[node] = (self.grow(rows.take(order[:count // 2])), self.grow(rows.take(order[count // 2:])))
        return node

    def search(self, item: np.ndarray, bounds: np.ndarray, best: "Best") -> None:
        """Add the rows that belong to the best ones of an item."""
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= best.least:
            node = heapq.heappop(waiting)[1]
            if node in self.leaves:
                best.add(self.leaves[node].products(item), self.leaves[node].ids)
            else:
                for child in self.children[node]:
                    if bounds[child] >= best.least:
                        heapq.heappush(waiting, (-bounds[child], child))

    def bounds(self, items: np.ndarray) -> np.ndarray:
        """For every item and node, a number that no score below the node exceeds."""
        reach = np.linalg.norm(items, axis=1)[:, None] * self.radii
        return (items @ self.centres.T + reach) * (1 + 1e-9) + 1


class Best:
    """The best rows of an item so far: highest score first, then smallest id."""

    def __init__(self, top: int):
        self.top, self.least = top, 1
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores, ids = np.r_[self.scores, scores[good]], np.r_[self.ids, ids[good]]
            order = np.lexsort((ids, -scores))[:self.top]
            self.scores, self.ids = scores[order], ids[order]
            if len(order) == self.top:
                self.least = int(self.scores[-1])


def best_of_tasks(counts: DataFrame, items: np.ndarray, documents: int, all_terms: int, top: int) -> DataFrame:
    """Of every task's documents, the best for each item: item, key, score."""
    sent = counts.sparkSession.sparkContext.broadcast(items)

    def vectors(batch: pa.RecordBatch) -> Rows:
        uses, terms = batch.column("uses"), batch.column("terms")
        sizes = terms.value_lengths().to_numpy()
        length = 50 + 50 * batch.column("size").to_numpy() * documents // all_terms
        tf = uses.flatten().to_numpy()
        values = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(length, sizes))
        return Rows(batch.column("key").cast(pa.int64()).fill_null(NO_ID).to_numpy(), np.r_[0, np.cumsum(sizes)],
                    terms.flatten().to_numpy(), values)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = sent.value
        best = [Best(top) for _ in weights]
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                rows = vectors(batch.slice(start, BLOCK_DOCS))
                # Only terms that the block has take part.
                used, rows.terms = np.unique(rows.terms, return_inverse=True)
                if not len(used):
                    continue
                own = np.ascontiguousarray(weights[:, used])
                tree = BallTree(rows, len(used))
                for item, bounds, found in zip(own, tree.bounds(own.astype(float)), best):
                    tree.search(item, bounds, found)
        sizes = [len(b.ids) for b in best]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(best)), sizes)), pa.array(np.concatenate([b.ids for b in best])),
                                          pa.array(np.concatenate([b.scores for b in best]))], names=["item", "key", "score"])

    return counts.mapInArrow(search, "item long, key long, score long")


def item_blocks(items: DataFrame, item_key: str, text: str) -> Iterator[list[tuple]]:
    """Items as (id, distinct terms) in blocks of about ``ITEM_BYTES``; items without a term are left out."""
    block, size = [], 0
    for row in items.select(item_key, text).distinct().toLocalIterator():
        if terms := sorted(set(terms_of(row[1]))):
            block.append((row[0], terms))
            size += sum(map(len, terms))
        if size >= ITEM_BYTES:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, key: str = "doc_id", item_key: str = "item_id",
                     text: str = "text") -> DataFrame:
    """The best documents of every item: item id, ``rank`` (from 1), document id, ``score``.

    Terms are runs of ASCII letters, digits and other characters beyond ASCII; only A to Z are
    lower-cased. Equal scores rank by smallest document id, a null id last; documents
    that share no weighted term with an item aren't returned. Texts that are null or without a term
    match nothing. Every row counts, also with a repeated id or text. An item that is stored twice
    counts once; different texts with one item id are ranked apart. Document ids are whole
    numbers. An empty table on either side gives an empty result.
    """
    spark = docs.sparkSession
    schema = f"{item_key} {items.schema[item_key].dataType.simpleString()}, rank int, {key} long, score long"
    found = []
    for block in item_blocks(items, item_key, text):
        numbers = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}))}
        counts = term_counts(docs, numbers, key, text)
        documents, all_terms = counts.agg(F.count("*"), F.sum("size")).first()
        if not documents:
            continue
        weights = np.zeros(len(numbers), np.int64)
        for term, holding in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
            weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
        vectors = np.zeros((len(block), len(numbers)), np.int64)
        for vector, (_, terms) in zip(vectors, block):
            places = [numbers[t] for t in terms]
            vector[places] = weights[places]
        order = Window.partitionBy("item").orderBy(F.desc("score"), "key")
        ranked = (best_of_tasks(counts, vectors, documents, all_terms, top).withColumn("rank", F.row_number().over(order))
                  .where(F.col("rank") <= top))
        ids = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item long, {schema.split(',')[0]}")
        found.append(ranked.join(F.broadcast(ids), "item").select(
            item_key, "rank", F.when(F.col("key") != int(NO_ID), F.col("key")).alias(key), "score"))
    return reduce(DataFrame.unionByName, found, spark.createDataFrame([], schema))
