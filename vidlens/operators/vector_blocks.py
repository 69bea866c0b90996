"""Comparing many sparse vectors with each other, block by block.

A vector travels as one row: its dimensions and its values. Vectors are dealt into blocks,
and each pair of blocks meets in one task. There are few blocks, as a block may hold up to
``BLOCK_VECTORS`` vectors or ``BLOCK_ENTRIES`` entries: up to ``LEAST_BLOCKS`` full ones,
the rows sent grow with the number of vectors, not with its square. Inside a task, products are made
for ``STRIP`` vectors at a time, so memory doesn't depend on the number of vectors either.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_BLOCKS = 16
SMALL_BLOCK = 256
BLOCK_VECTORS = 8192
BLOCK_ENTRIES = 8_000_000
STRIP = 512
DIM_CHUNK = 1024
# Dimensions in which fewer than one of this many pairs meet are multiplied pair by pair.
RARE = 4096
MEETINGS = 4_000_000


def pack_vectors(entries: DataFrame, name: str = "channel") -> DataFrame:
    """name, dims, vals: one row per vector with a non-zero entry, from rows (``name``, dim, value)."""
    entry = F.struct(F.col("dim").cast("int").alias("dim"), F.col("value").cast("double").alias("value"))
    packed = (entries.where(F.col(name).isNotNull() & (F.col("value") != 0)).groupBy(F.col(name).alias("name"))
              .agg(F.collect_list(entry).alias("entries")))
    return packed.select("name", F.col("entries.dim").alias("dims"), F.col("entries.value").alias("vals"))


def count_blocks(packed: DataFrame, least: int = LEAST_BLOCKS) -> int:
    """How many blocks the stored vectors need; ``least`` of them, unless they would be small."""
    n, size = packed.agg(F.count("*"), F.coalesce(F.sum(F.size("dims")), F.lit(0))).first()
    return max(1, min(least, math.ceil(n / SMALL_BLOCK)), math.ceil(n / BLOCK_VECTORS), math.ceil(size / BLOCK_ENTRIES))


class Block:
    """The vectors of one block, ordered by name."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("name")
        self.names = self.table["name"].combine_chunks()
        dims, vals = (self.table[c].combine_chunks() for c in ("dims", "vals"))
        self.dims, self.values = dims.flatten().to_numpy(), vals.flatten().to_numpy()
        self.ends = np.append(0, np.cumsum(dims.value_lengths().to_numpy()))
        self.owners = np.repeat(np.arange(len(dims)), np.diff(self.ends))
        self.norms = np.sqrt(np.add.reduceat(self.values ** 2, self.ends[:-1]))

    def __len__(self) -> int:
        return len(self.norms)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def strips_of_products(a: Block, b: Block):
    """First row and inner products with all of ``b``, for each strip of ``a``."""
    width = max(a.dims.max(), b.dims.max()) + 1
    uses = np.bincount(b.dims, minlength=width)
    meetings = np.bincount(a.dims, minlength=width) * uses
    common = np.flatnonzero(meetings * RARE >= len(a) * len(b))
    # Entries of ``b`` in order of dimension, the common dimensions first.
    place = np.full(width, -1)
    place[common] = np.arange(len(common))
    rest = np.flatnonzero(place < 0)
    place[rest] = len(common) + np.arange(len(rest))
    order = np.argsort(place[b.dims], kind="stable")
    owners, values = b.owners[order], b.values[order]
    ends = np.append(0, np.cumsum(uses[np.concatenate([common, rest])]))
    for low in range(0, len(a), STRIP):
        high = min(low + STRIP, len(a))
        own = slice(a.ends[low], a.ends[high])
        rows, at, weights = a.owners[own] - low, place[a.dims[own]], a.values[own]
        out = np.zeros((high - low, len(b)))
        for first in range(0, len(common), DIM_CHUNK):
            last = min(first + DIM_CHUNK, len(common))
            left, right = np.zeros((high - low, last - first)), np.zeros((last - first, len(b)))
            chosen = (at >= first) & (at < last)
            left[rows[chosen], at[chosen] - first] = weights[chosen]
            held = slice(ends[first], ends[last])
            right[np.repeat(np.arange(last - first), np.diff(ends[first:last + 1])), owners[held]] = values[held]
            out += left @ right
        rare = np.flatnonzero(at >= len(common))
        met = ends[at[rare] + 1] - ends[at[rare]]
        for part in np.split(np.arange(len(rare)), np.flatnonzero(np.diff(np.cumsum(met) // MEETINGS)) + 1):
            with_b = ranges(ends[at[rare[part]]], met[part])
            np.add.at(out, (np.repeat(rows[rare[part]], met[part]), owners[with_b]), np.repeat(weights[rare[part]], met[part]) * values[with_b])
        yield low, out


def _first(rows: np.ndarray, others: np.ndarray, cosines: np.ndarray, top: int):
    """Of each row's candidates the ``top`` first, by cosine (to 12 places) and then in order of the others."""
    order = np.lexsort((others, -np.round(cosines, 12), rows))
    rows = rows[order]
    kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < top
    return rows[kept], others[order][kept], cosines[order][kept]


def _best(cosines: np.ndarray, top: int):
    """Row, column and value of each row's ``top`` greatest finite cosines."""
    near = np.round(cosines, 12)
    if near.shape[1] > top:
        least = np.partition(near, -top, axis=1)[:, -top]
        rows, others = np.nonzero((near >= least[:, None]) & np.isfinite(near))
    else:
        rows, others = np.nonzero(np.isfinite(near))
    return _first(rows, others, cosines[rows, others], top)


def _top_rows(names: pa.Array, others: pa.Array, found: list, top: int) -> pa.Table:
    rows, cols, cosines = _first(*(np.concatenate(x) for x in zip(*found)), top)
    return pa.table({"name": names.take(pa.array(rows)), "other": others.take(pa.array(cols)), "cosine": cosines})


def block_pairs(packed: DataFrame, task: Callable[[Block, Block, bool], pa.Table], value: str = "cosine") -> DataFrame:
    """name, other, ``value``: ``task(a, b, same)`` for every two blocks of the stored vectors, and each with itself (``same``).

    Vectors are dealt into blocks by their column ``block``, if there is one, else by a hash.
    """
    if "block" in packed.columns:
        n, block = (packed.agg(F.max("block")).first()[0] or 0) + 1, F.col("block")
    else:
        n = count_blocks(packed)
        block = F.pmod(F.xxhash64("name"), F.lit(n)).cast("int")
    columns = lambda: [F.col(c).alias(c) for c in packed.columns]
    left = packed.select(block.alias("i"), F.explode(F.sequence(block, F.lit(n - 1))).alias("j"), *columns())
    right = packed.select(F.explode(F.sequence(F.lit(0), block)).alias("i"), block.alias("j"), *columns())
    return _meet(left, right, lambda a, b: task(a, b, a.table["i"][0] == b.table["j"][0]), value)


def _meet(left: DataFrame, right: DataFrame, task: Callable[[Block, Block], pa.Table], value: str = "cosine") -> DataFrame:
    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        if len(a) and len(b):
            return task(Block(a), Block(b))
        return pa.table({"name": pa.array([], a["name"].type), "other": pa.array([], b["name"].type), value: pa.array([], pa.float64())})

    types = [df.schema["name"].dataType.simpleString() for df in (left, right)]
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(run, f"name {types[0]}, other {types[1]}, {value} double")


def most_similar(packed: DataFrame, top: int) -> DataFrame:
    """name, other, cosine: candidates that hold each vector's ``top`` most similar other ones."""
    def task(a: Block, b: Block, same: bool) -> pa.Table:
        ahead, back = [], []
        for low, products in strips_of_products(a, b):
            cosines = products / np.outer(a.norms[low:low + len(products)], b.norms)
            if same:
                own = np.arange(len(products))
                cosines[own, own + low] = -np.inf
            rows, others, values = _best(cosines, top)
            ahead.append((rows + low, others, values))
            if not same:
                rows, others, values = _best(cosines.T, top)
                back.append((rows, others + low, values))
        found = _top_rows(a.names, b.names, ahead, top)
        return pa.concat_tables([found, _top_rows(b.names, a.names, back, top)]) if back else found

    return block_pairs(packed, task)


def closest(vectors: DataFrame, others: DataFrame, top: int) -> DataFrame:
    """name, other, cosine: candidates that hold the ``top`` ``others`` closest to each vector, with a cosine above 0."""
    n, m = count_blocks(vectors), count_blocks(others, 1)
    dealt = lambda blocks: F.pmod(F.xxhash64("name"), F.lit(blocks)).cast("int")
    columns = lambda: [F.col(c).alias(c) for c in ("name", "dims", "vals")]
    left = vectors.select(dealt(n).alias("i"), F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("j"), *columns())
    right = others.select(F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("i"), dealt(m).alias("j"), *columns())

    def task(a: Block, b: Block) -> pa.Table:
        found = []
        for low, products in strips_of_products(a, b):
            cosines = products / np.outer(a.norms[low:low + len(products)], b.norms)
            rows, cols, values = _best(np.where(products > 0, cosines, -np.inf), top)
            found.append((rows + low, cols, values))
        return _top_rows(a.names, b.names, found, top)

    return _meet(left, right, task)
