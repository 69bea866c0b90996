"""Distances between running word totals, for every length of a list of fixed centres.

A channel's running totals hold nearly every word, so writing them out takes channels times
words. But they differ from those of the channel before only by its own counts. Channels are
therefore dealt into blocks in order of their names. In a block, the first channel is stored with its
whole totals, each other one with its counts alone, and where two blocks meet, products
between totals are sums of products between these rows.

The centres of a smaller k are the first ones of a larger k. So a channel's nearest centre for
every k is a short list: the centres that are nearer than all before them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlens.operators.text import rank_channels
from vidlens.operators.vector_blocks import Block, block_pairs, count_blocks, pack_vectors, strips_of_products
from vidlens.session import cut_lineage

RANGE_KS = 1024  # values of k whose scores are summed in one group


def pack_totals(entries: DataFrame, ranked: DataFrame) -> DataFrame:
    """name, dims, vals, block: what each channel adds to the running totals, in a block's first row all totals so far.

    ``entries`` are word counts (channel, dim, value), ``ranked`` gives every channel its
    place by name (channel, rank), which becomes its name here. They are stored.
    """
    own = cut_lineage(entries.join(ranked, "channel").select("rank", F.col("dim").cast("int").alias("dim"), "value"))
    n = ranked.count()
    width = math.ceil(n / count_blocks(pack_vectors(own, "rank")))
    last = (n - 1) // width
    block = F.floor(F.col("rank") / width).cast("int")
    sums = own.groupBy(block.alias("block"), "dim").agg(F.sum("value").alias("value")).where(F.col("block") < last)
    before = sums.select(F.explode(F.sequence(F.col("block") + 1, F.lit(last))).alias("block"), "dim", "value").select(
        (F.col("block") * F.lit(width).cast("long")).alias("rank"), "dim", "value")
    packed = pack_vectors(own.unionByName(before).groupBy("rank", "dim").agg(F.sum("value").alias("value")), "rank")
    # A channel without words adds nothing.
    return cut_lineage(ranked.select(F.col("rank").alias("name"), block.alias("block")).join(packed, "name", "left").select(
        "name", F.coalesce("dims", F.array(F.lit(0))).alias("dims"), F.coalesce("vals", F.array(F.lit(0.0))).alias("vals"), "block"))


def _squares(block: Block) -> np.ndarray:
    """Squared norms of the running totals."""
    totals, square, out = np.zeros(block.dims.max() + 1), 0.0, np.empty(len(block))
    for i in range(len(block)):
        own = slice(block.ends[i], block.ends[i + 1])
        dims, added = block.dims[own], block.values[own]
        square += added @ (2 * totals[dims] + added)
        totals[dims] += added
        out[i] = square
    return out


def _nearer(points: Block, centres: Block) -> Iterator[pa.Table]:
    """name, other, d2 for each point and each centre (by its place in the list) nearer than all before it in this block."""
    places = centres.table["place"].to_numpy()
    order = np.argsort(places, kind="stable")
    order = order[places[order] >= 0]
    if not len(order):
        return
    own, others, above = _squares(points), _squares(centres)[order], 0.0
    for low, products in strips_of_products(points, centres):
        products[0] += above
        # Sums over the rows so far of both blocks; the strip's last row goes on into the next strip.
        summed = np.cumsum(products, axis=0)
        above = summed[-1].copy()
        totals = np.cumsum(summed, axis=1)[:, order]
        d2 = np.maximum(own[low:low + len(totals), None] + others - 2 * totals, 0.0)
        least = np.minimum.accumulate(d2, axis=1)
        nearer = np.ones(d2.shape, bool)
        nearer[:, 1:] = least[:, 1:] < least[:, :-1]
        rows, cols = np.nonzero(nearer)
        yield pa.table({"name": points.names.take(pa.array(rows + low)), "other": places[order[cols]], "d2": d2[rows, cols]})


def nearest_so_far(entries: DataFrame, channels: DataFrame, centres: DataFrame) -> DataFrame:
    """channel, cluster, d2, previous_d2: the centres nearer to a channel's running totals than all centres before them.

    ``centres`` (cluster, channel) lists distinct channels in order, from cluster 0 on. With the
    first k of them as centres, a channel's nearest one is its last row with a cluster below k.
    ``channel`` is the channel's place by name; ``previous_d2`` is null for the first centre.
    """
    ranked = rank_channels(channels)
    places = ranked.join(centres, "channel").select(F.col("rank").alias("name"), F.col("cluster").cast("long").alias("place"))
    packed = cut_lineage(pack_totals(entries, ranked).join(places, "name", "left").fillna(-1, ["place"]))

    def task(a: Block, b: Block, same: bool) -> pa.Table:
        found = [*_nearer(a, b), *(() if same else _nearer(b, a))]
        nothing = pa.table({"name": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "d2": pa.array([], pa.float64())})
        return pa.concat_tables([nothing, *found])

    before = Window.partitionBy("name").orderBy("other").rowsBetween(Window.unboundedPreceding, -1)
    found = block_pairs(packed, task, "d2").select("*", F.min("d2").over(before).alias("previous_d2"))
    return found.where("previous_d2 IS NULL OR d2 < previous_d2").select(
        F.col("name").alias("channel"), F.col("other").alias("cluster"), "d2", "previous_d2")


def scores_by_length(nearest: DataFrame, n: int, ks: list[int]) -> DataFrame:
    """k, avg_sq_distance: mean squared distance of ``n`` channels to the nearest of the first k centres, for k in a range.

    ``nearest`` comes from :func:`nearest_so_far`. Squared distances between totals are whole
    numbers, so their changes from k to k are summed exactly.
    """
    whole = lambda d2: F.coalesce(d2, F.lit(0.0)).cast("decimal(20,0)")
    changes = nearest.select((F.col("cluster") + 1).alias("k"), (whole(F.col("d2")) - whole(F.col("previous_d2"))).alias("change"))
    every = nearest.sparkSession.range(ks[0], ks[-1] + 1).select(F.col("id").alias("k"), F.lit(0).cast("decimal(21,0)").alias("change"))
    by_k = cut_lineage(changes.unionByName(every).groupBy("k").agg(F.sum("change").alias("change"))
                       .withColumn("_range", F.floor(F.col("k") / RANGE_KS)))
    # One row per range of k: a small table.
    earlier = by_k.groupBy("_range").agg(F.sum("change").alias("_all")).select(
        "_range", F.sum("_all").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    within = F.sum("change").over(Window.partitionBy("_range").orderBy("k"))
    total = F.coalesce("_before", F.lit(0)).cast("decimal(38,0)") + F.col("_within")
    return (by_k.select("k", "_range", within.alias("_within")).join(F.broadcast(earlier), "_range").where(F.col("k") >= ks[0])
            .select(F.col("k").cast("int"), (total.cast("double") / n).alias("avg_sq_distance")))
