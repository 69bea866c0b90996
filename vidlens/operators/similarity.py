"""Cosine similarity between channel word-count vectors.

Pairs above a threshold are found from hashed signatures. Each channel's most similar
ones are exact. Both compare blocks of packed vectors inside one task
(:mod:`vidlens.operators.vector_blocks`), and only the pairs asked for leave it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlens.operators.text import index_vocabulary, vocabulary
from vidlens.operators.vector_blocks import Block, block_pairs, closest, most_similar, pack_vectors, ranges
from vidlens.session import cut_lineage


def similar_channels_topk(entries: DataFrame, top: int = 5) -> DataFrame:
    """channel, rank, other_channel, cosine: each channel's ``top`` most similar channels.

    Ties (within 1e-12) are ordered by the other channel's name; zero-vector
    channels take no part.
    """
    candidates = most_similar(cut_lineage(pack_vectors(entries)), top).withColumnsRenamed({"name": "channel", "other": "other_channel"})
    w = Window.partitionBy("channel").orderBy(F.desc(F.round("cosine", 12)), F.asc("other_channel"))
    return (candidates.select("*", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= top)
            .select("channel", F.col("rank").cast("int"), "other_channel", "cosine"))


def recommended_titles(similar: DataFrame, selected: DataFrame, top: int = 10) -> DataFrame:
    """channel, rank, other_channel, line_id, title, views: the most viewed selected titles of similar channels.

    ``similar`` is the result of :func:`similar_channels_topk`, ``selected`` has
    channel, line_id, title and views. A title counts once per channel, by its most
    viewed video; ties go to the lowest line_id.
    """
    order = [F.desc("views"), F.asc("line_id")]
    best = F.max_by(F.struct("views", "line_id"), F.struct("views", -F.col("line_id")))
    titles = selected.groupBy("channel", "title").agg(best.alias("best")).select("channel", "title", "best.*")
    # No channel can contribute more than its own first ones.
    first = titles.select("*", F.row_number().over(Window.partitionBy("channel").orderBy(*order)).alias("own"))
    offered = first.where(F.col("own") <= top).withColumnRenamed("channel", "other_channel")
    ranked = similar.where(F.col("cosine") > 0).select("channel", "other_channel").join(offered, "other_channel").select(
        "*", F.row_number().over(Window.partitionBy("channel").orderBy(*order)).alias("rank"))
    return ranked.where(F.col("rank") <= top).select("channel", "rank", "other_channel", "line_id", "title", "views")


def closest_channels(profiles: DataFrame, counts: DataFrame, top: int = 5) -> DataFrame:
    """user_id, channel of the ``top`` channels whose word counts have the greatest cosine with a viewer's.

    ``profiles`` has user_id, word, n and ``counts`` channel, word, n. Only cosines above 0
    count. Ties (within 1e-12) go by the channel's name.
    """
    dims = cut_lineage(index_vocabulary(vocabulary(counts.select("word").unionByName(profiles.select("word")))))
    packed = lambda of, name: cut_lineage(pack_vectors(of.join(dims, "word").select(name, "dim", F.col("n").alias("value")), name))
    found = closest(packed(profiles, "user_id"), packed(counts, "channel"), top)
    order = Window.partitionBy("name").orderBy(F.desc(F.round("cosine", 12)), "other")
    return (found.select("*", F.row_number().over(order).alias("place")).where(F.col("place") <= top)
            .select(F.col("name").alias("user_id"), F.col("other").alias("channel")))


def titles_for_viewers(history: DataFrame, videos: DataFrame, words: DataFrame, counts: DataFrame, selected: DataFrame,
                       top: int = 10) -> DataFrame:
    """user_id, rank, channel, line_id, title, views: successful titles of the channels closest to a viewer's history.

    ``history`` has user_id and line_id; views of unknown videos and repeated ones don't
    count. Titles that the viewer has seen in that channel are left out.
    """
    viewed = history.select("user_id", "line_id").where("user_id IS NOT NULL").distinct()
    profiles = viewed.join(words.select("line_id", "word"), "line_id").groupBy("user_id", "word").agg(F.count("*").alias("n"))
    close = closest_channels(profiles, counts)
    seen = cut_lineage(viewed.join(videos.select("line_id", "channel", "title"), "line_id").select("user_id", "channel", "title").distinct())
    best = F.max_by(F.struct("views", "line_id"), F.struct("views", -F.col("line_id")))
    titles = selected.groupBy("channel", "title").agg(best.alias("best")).select("channel", "title", "best.*")
    by_views = [F.desc("views"), F.asc("line_id")]
    placed = titles.select("*", F.row_number().over(Window.partitionBy("channel").orderBy(*by_views)).alias("place"))
    # No more of a channel's titles are needed than the viewer has seen there, and ``top`` beyond.
    n_seen = seen.groupBy("user_id", "channel").agg(F.count("*").alias("n_seen"))
    places = close.join(n_seen, ["user_id", "channel"], "left").select(
        "user_id", "channel", F.explode(F.sequence(F.lit(1), (F.coalesce("n_seen", F.lit(0)) + top).cast("int"))).alias("place"))
    offered = places.join(placed, ["channel", "place"]).join(seen, ["user_id", "channel", "title"], "left_anti")
    ranked = offered.withColumn("rank", F.row_number().over(Window.partitionBy("user_id").orderBy(*by_views)))
    return ranked.where(F.col("rank") <= top).select("user_id", "rank", "channel", "line_id", "title", "views")


MIN_BAND_BITS = 8
# Chance that a pair exactly at the threshold shares no band.
MISSED = 0.02
# Signature bits that every candidate pair is compared by, and how many standard deviations
# more of them than expected may differ: 1 of 2000 pairs exactly at the threshold is beyond that.
COMPARED_BITS = 256
SPREAD = 3.3
SIGNATURES = "name string, dims array<int>, vals array<double>, compared array<long>, bands array<long>"
HASHED_STRIP = 256  # channels whose candidates are looked up at a time


def _side_bits(dims: np.ndarray, values: np.ndarray, n_bits: int) -> np.ndarray:
    """On which side of each of ``n_bits`` random hyperplanes a sparse vector lies."""
    words = np.arange(-(-n_bits // 64), dtype=np.uint64)
    above = np.zeros(len(words) * 64)
    for at in range(0, len(dims), 128):
        # splitmix64 of dimension and word number: a hyperplane's sign for a dimension is the same in every task.
        x = (dims[at:at + 128, None].astype(np.uint64) * np.uint64(len(words)) + words + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        positive = np.unpackbits((x ^ (x >> np.uint64(31))).view(np.uint8), axis=1)
        above += values[at:at + 128].astype(np.float32) @ positive.astype(np.float32)
    return 2 * above[:n_bits] > values.sum()


def signatures(packed: DataFrame, band_bits: int, n_bands: int) -> DataFrame:
    """Packed vectors with their signatures: compared, and bands, which are ``n_bands`` numbers of ``band_bits`` bits each."""
    n_bits = max(band_bits * n_bands, COMPARED_BITS)
    powers = 1 << np.arange(band_bits, dtype=np.int64)

    def sign(batches):
        for batch in batches:
            bits = [_side_bits(dims.values.to_numpy(), vals.values.to_numpy(), n_bits) for dims, vals in zip(batch["dims"], batch["vals"])]
            compared = [np.packbits(b[:COMPARED_BITS]).view(np.int64) for b in bits]
            bands = [b[:band_bits * n_bands].reshape(n_bands, band_bits) @ powers for b in bits]
            yield pa.RecordBatch.from_arrays([batch["name"], batch["dims"], batch["vals"], pa.array(compared, pa.list_(pa.int64())),
                                              pa.array(bands, pa.list_(pa.int64()))], ["name", "dims", "vals", "compared", "bands"])

    return packed.mapInArrow(sign, SIGNATURES)


def sign_channels(entries: DataFrame, threshold: float) -> DataFrame:
    """Packed vectors with signatures whose bands fit the number of channels and the threshold.

    A band has as many bits as the number of channels has digits in base two, so that a
    channel shares each band with about one unrelated channel, however many there are.
    There are enough bands for a pair at the threshold to share one. They are stored.
    """
    packed = cut_lineage(pack_vectors(entries))
    band_bits = max(MIN_BAND_BITS, packed.count().bit_length())
    agreeing = (1 - math.acos(threshold) / math.pi) ** band_bits
    n_bands = 1 if agreeing == 1 else math.ceil(math.log(MISSED) / math.log(1 - agreeing))
    return cut_lineage(signatures(packed, band_bits, n_bands))


def _sharing_a_band(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``a`` and of ``b`` (channels by bands) that have an equal band, each pair once."""
    shared = np.zeros((len(a), len(b)), bool)
    for own, other in zip(a.T, b.T):
        order = np.argsort(other, kind="stable")
        first, end = (np.searchsorted(other[order], own, side) for side in ("left", "right"))
        shared[np.repeat(np.arange(len(own)), end - first), order[ranges(first, end - first)]] = True
    return np.nonzero(shared)


def _cosines(a: Block, b: Block, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact cosines of the given pairs, which are in order of ``rows``."""
    out, dense = np.empty(len(rows)), np.zeros(max(a.dims.max(), b.dims.max()) + 1)
    chosen, starts = np.unique(rows, return_index=True)
    for row, first, end in zip(chosen, starts, np.append(starts[1:], len(rows))):
        own, cols = slice(a.ends[row], a.ends[row + 1]), others[first:end]
        dense[a.dims[own]] = a.values[own]
        lengths = b.ends[cols + 1] - b.ends[cols]
        at = ranges(b.ends[cols], lengths)
        dots = np.add.reduceat(b.values[at] * dense[b.dims[at]], np.cumsum(lengths) - lengths)
        out[first:end] = dots / (a.norms[row] * b.norms[cols])
        dense[a.dims[own]] = 0
    return out


def _hashed_pairs(signed: DataFrame, threshold: float, verified: bool) -> DataFrame:
    """channel_a, channel_b, cosine of candidates; if ``verified``, with exact cosines and only from the threshold on."""
    differing = math.acos(threshold) / math.pi
    most = COMPARED_BITS * differing + SPREAD * math.sqrt(COMPARED_BITS * differing * (1 - differing))

    def task(a: Block, b: Block, same: bool) -> pa.Table:
        bands, compared = ([np.stack(x.table[c].to_numpy()).view(np.uint64) for x in (a, b)] for c in ("bands", "compared"))
        found = []
        for low in range(0, len(a), HASHED_STRIP):
            rows, others = _sharing_a_band(bands[0][low:low + HASHED_STRIP], bands[1])
            rows = rows + low
            near = np.bitwise_count(compared[0][rows] ^ compared[1][others]).sum(axis=1) <= most
            if same:
                near &= rows < others
            rows, others = rows[near], others[near]
            cosines = _cosines(a, b, rows, others) if verified else np.ones(len(rows))
            reached = cosines >= threshold - 1e-12
            found.append((rows[reached], others[reached], cosines[reached]))
        rows, others, cosines = (np.concatenate(x) for x in zip(*found))
        return pa.table({"name": a.names.take(pa.array(rows)), "other": b.names.take(pa.array(others)), "cosine": cosines})

    return block_pairs(signed, task).select(F.least("name", "other").alias("channel_a"), F.greatest("name", "other").alias("channel_b"), "cosine")


def candidate_pairs(signed: DataFrame, threshold: float) -> DataFrame:
    """channel_a, channel_b of signatures that share a band and differ in few enough bits to reach the threshold."""
    return _hashed_pairs(signed, threshold, verified=False).select("channel_a", "channel_b")


def hashed_similar_pairs(entries: DataFrame, threshold: float = 0.8) -> DataFrame:
    """channel_a, channel_b, cosine of pairs that reach the threshold (0 to 1), from hashed candidates.

    Each bit of a channel's signature says on which side of a random hyperplane its
    vector lies, so similar vectors share many bits. Channels with an equal band of bits
    are compared by more bits, and exact cosines are computed for those still similar.
    All this happens where two blocks of channels meet, so candidates never leave a task.
    """
    return _hashed_pairs(sign_channels(entries, threshold), threshold, verified=True)
