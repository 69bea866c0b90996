"""k-means over sparse channel vectors, several k at once.

Points are sparse rows ``(channel, dim, value)`` plus the list of all channels
(zero vectors included). Every table carries a ``k`` column, so one round of one
Spark job serves every k being run. A centre is kept as the exact sum of its
members' vectors (``total``) and their number ``m``; the squared distance

    |x - total/m|^2 = (m^2 |x|^2 - 2 m x.total + |total|^2) / m^2

is then evaluated on integer-valued sums, which keeps ties exact for count data. For this,
blocks of packed vectors meet the centres inside tasks.

Later rounds do little work. Every channel keeps an upper bound of the distance to its
own centre and a lower bound of that to any other one. The centres' moves loosen both,
and only where they meet are distances computed again. Sums of members are kept up by
taking the channels that changed cluster out of one and into the other.

Each round cuts lineage with a written table in the shared checkpoint folder;
Spark's driver only sees the number of changed labels per k, and a k leaves the
active set once it has converged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vidlens.config import DEFAULT_MAX_ITER, TIE_RELATIVE
from vidlens.functions.ranking import rank_distinct
from vidlens.operators.vector_blocks import BLOCK_ENTRIES
from vidlens.session import cut_lineage


BOUND_SLACK = 1e-6  # relative distance from which bounds count as met


@dataclass
class Centroids:
    """Centres per (k, cluster): sparse sums ``totals`` (k, cluster, dim, total) and sizes (k, cluster, m)."""

    totals: DataFrame
    sizes: DataFrame
    packed: DataFrame | None = None  # if stored: k, cluster, m, dims, totals, one row per centre

    def pack(self) -> DataFrame:
        """k, cluster, m, dims, totals: one row per centre."""
        if self.packed is not None:
            return self.packed
        entry = F.struct("dim", F.col("total").cast("double").alias("total"))
        sums = self.totals.groupBy("k", "cluster").agg(F.collect_list(entry).alias("_entries"))
        return self.sizes.join(sums, ["k", "cluster"], "left").select(
            "k", "cluster", "m", F.col("_entries.dim").alias("dims"), F.col("_entries.total").alias("totals"))

    def materialise(self) -> "Centroids":
        """Write sums and sizes as one table and return both views of it."""
        table = cut_lineage(self.pack())
        totals = table.select("k", "cluster", F.inline(F.arrays_zip(F.col("dims").alias("dim"), F.col("totals").alias("total"))))
        return Centroids(totals, table.select("k", "cluster", "m"), table)

    def with_empty_from(self, previous: "Centroids") -> "Centroids":
        """These centres, but the previous one where a cluster has no member."""
        filled = self.sizes.where("m > 0")
        kept = previous.sizes.join(filled, ["k", "cluster"], "left_anti")
        return Centroids(
            self.totals.unionByName(previous.totals.join(kept.select("k", "cluster"), ["k", "cluster"], "left_semi")),
            filled.unionByName(kept))

    def only(self, ks: list[int]) -> "Centroids":
        chosen = F.col("k").isin(ks)
        return Centroids(self.totals.where(chosen), self.sizes.where(chosen), None if self.packed is None else self.packed.where(chosen))


def point_norms(entries: DataFrame, channels: DataFrame) -> DataFrame:
    """channel, sq: squared norm of every channel's vector (0 for a zero vector)."""
    sq = entries.groupBy("channel").agg(F.sum(F.col("value") * F.col("value")).alias("sq"))
    return channels.select("channel").join(sq, "channel", "left").fillna(0.0, ["sq"])


def seeds_frame(spark: SparkSession, seeds_by_k: dict[int, list[str]]) -> DataFrame:
    """k, cluster, channel from explicit seed lists (cluster i is seeds[i])."""
    rows = []
    for k, names in seeds_by_k.items():
        if len(set(names)) != len(names):
            raise ValueError(f"seeds of k={k} repeat a channel")
        rows.extend((int(k), i, name) for i, name in enumerate(names))
    return spark.createDataFrame(rows, "k int, cluster int, channel string")


def hashed_seeds(channels: DataFrame, ks: list[int], seed: int) -> DataFrame:
    """k, cluster, channel: for each k, the first k channels in a seeded hash order.

    The order ranks channels by ``xxhash64(seed, channel)`` (name breaks ties), so
    the same seed and input always choose the same distinct channels; the seeds of
    a smaller k are a prefix of those of a larger k.
    """
    keyed = channels.select(
        "channel", F.struct(F.xxhash64(F.lit(seed), "channel").alias("h"), "channel").alias("_key"))
    ranked = rank_distinct(keyed, "_key", "cluster").select("channel", F.col("cluster").cast("int"))
    ks_array = F.array(*[F.lit(int(k)) for k in ks])
    return ranked.select(
        F.explode(F.filter(ks_array, lambda k: k > F.col("cluster"))).alias("k"), "cluster", "channel")


def seed_centroids(entries: DataFrame, seeds: DataFrame) -> Centroids:
    """Centres equal to the seed channels' vectors (m = 1)."""
    totals = seeds.join(entries, "channel").select(
        "k", "cluster", "dim", F.col("value").alias("total"))
    sizes = seeds.select("k", "cluster", F.lit(1).cast("long").alias("m"))
    return Centroids(totals, sizes)


@dataclass
class Points:
    """Packed vectors of all channels, zero ones included (channel, sq, dims, vals), and the number of blocks they need."""

    vectors: DataFrame
    blocks: int


def packed_points(entries: DataFrame, norms: DataFrame) -> Points:
    """One stored row per channel, for many comparisons with centres."""
    packed = entries.groupBy("channel").agg(F.collect_list(F.struct("dim", "value")).alias("_entries"))
    vectors = cut_lineage(norms.join(packed, "channel", "left").select(
        "channel", "sq", F.col("_entries.dim").alias("dims"), F.col("_entries.value").alias("vals")))
    size = vectors.agg(F.sum(F.greatest(F.size("dims"), F.lit(1)))).first()[0] or 0
    return Points(vectors, max(entries.sparkSession.sparkContext.defaultParallelism, math.ceil(size / BLOCK_ENTRIES)))


def _block_distances(points: pa.Table, centres: pa.Table) -> pa.Table:
    """Squared distances of a block's points to the given centres, each point only for the k in its ``ks`` (null: all)."""
    def flat(table: pa.Table, dims: str, values: str) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        lengths = pc.fill_null(pc.list_value_length(table[dims]), 0).to_numpy()
        return pc.list_flatten(table[dims]), pc.list_flatten(table[values]).to_numpy(), lengths

    dims, values, lengths = flat(points, "dims", "vals")
    centre_dims, totals, centre_lengths = flat(centres, "dims", "totals")
    # Dimensions may be numbers or words.
    codes = pa.chunked_array([*dims.chunks, *centre_dims.chunks], dims.type).combine_chunks().dictionary_encode()
    width, codes = len(codes.dictionary), codes.indices.to_numpy()
    codes, centre_codes = codes[:len(dims)], codes[len(dims):]
    owners, sq = np.repeat(np.arange(len(lengths)), lengths), points["sq"].to_numpy()
    ends = np.append(0, np.cumsum(centre_lengths))
    wanted = points["ks"].to_pylist()
    rows_of = {k: np.flatnonzero([ks is None or k in ks for ks in wanted]) for k in set(centres["k"].to_pylist())}
    out, dense = [], np.zeros(width)
    for i, (k, cluster, m) in enumerate(zip(*(centres[c].to_pylist() for c in ("k", "cluster", "m")))):
        own = slice(ends[i], ends[i + 1])
        dense[centre_codes[own]] = totals[own]
        dots = np.bincount(owners, values * dense[codes], len(lengths))
        dense[centre_codes[own]] = 0
        rows, m = rows_of[k], float(m)
        d2 = (m * m * sq[rows] - 2.0 * m * dots[rows] + totals[own] @ totals[own]) / (m * m)
        out.append(pa.table({"k": np.full(len(rows), k, np.int32), "channel": points["channel"].take(pa.array(rows)),
                             "cluster": np.full(len(rows), cluster, np.int32), "d2": np.maximum(d2, 0.0)}))
    return pa.concat_tables(out)


def centroid_distances(entries: DataFrame, norms: DataFrame | Points, cents: Centroids,
                       only: DataFrame | None = None) -> DataFrame:
    """k, channel, cluster, d2 for every channel and every centre of every k, or of ``only`` the given (k, channel).

    Blocks of packed vectors meet the centres inside tasks, so only distances leave them.
    A task holds one block and up to ``BLOCK_ENTRIES`` entries of centres. ``norms`` may be
    :func:`packed_points`, which are then not packed again.
    """
    points = norms if isinstance(norms, Points) else packed_points(entries, norms)
    centres = cents.pack()
    size = centres.agg(F.sum(F.greatest(F.size("dims"), F.lit(1)))).first()[0] or 1
    parts = math.ceil(size / BLOCK_ENTRIES)
    vectors = points.vectors
    if only is None:
        vectors = vectors.withColumn("ks", F.lit(None).cast("array<int>"))
    else:
        vectors = vectors.join(only.groupBy("channel").agg(F.collect_list("k").alias("ks")), "channel")
    left = vectors.select("*", F.pmod(F.xxhash64("channel"), F.lit(points.blocks)).cast("int").alias("block"),
                          F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))
    right = centres.select("*", F.explode(F.sequence(F.lit(0), F.lit(points.blocks - 1))).alias("block"),
                           F.pmod(F.xxhash64("k", "cluster"), F.lit(parts)).cast("int").alias("part"))

    def run(a: pa.Table, b: pa.Table) -> pa.Table:
        return _block_distances(a, b) if len(a) and len(b) else pa.table(
            {"k": pa.array([], pa.int32()), "channel": pa.array([], a["channel"].type), "cluster": pa.array([], pa.int32()),
             "d2": pa.array([], pa.float64())})

    channel = vectors.schema["channel"].dataType.simpleString()
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(
        run, f"k int, channel {channel}, cluster int, d2 double")


def nearest(distances: DataFrame, keys: tuple[str, ...] = ("k", "channel"),
            tolerance: float = TIE_RELATIVE, second: bool = False) -> DataFrame:
    """Per key, the cluster with the smallest d2; ties within ``tolerance`` go to the lowest cluster.

    ``second`` adds ``other_d2``, the smallest d2 to any other cluster (null if there is none).
    Each group holds one row per centre of its k, so it is bounded by k.
    """
    grouped = distances.groupBy(*keys).agg(
        F.min("d2").alias("_min"), F.collect_list(F.struct("cluster", "d2")).alias("_c"))
    limit = F.col("_min") + F.abs(F.col("_min")) * F.lit(tolerance)
    best = F.array_min(F.transform(F.filter("_c", lambda c: c["d2"] <= limit), lambda c: c["cluster"]))
    chosen = grouped.select(*keys, "_c", best.alias("cluster"))
    d2 = F.get(F.filter("_c", lambda c: c["cluster"] == F.col("cluster")), 0)["d2"]
    others = F.transform(F.filter("_c", lambda c: c["cluster"] != F.col("cluster")), lambda c: c["d2"])
    return chosen.select(*keys, "cluster", d2.alias("d2"), *[F.array_min(others).alias("other_d2")] * second)


def assign_clusters(entries: DataFrame, norms: DataFrame | Points, cents: Centroids) -> DataFrame:
    """k, channel, cluster, d2: each channel's nearest centre."""
    return nearest(centroid_distances(entries, norms, cents))


def update_centroids(entries: DataFrame, assignments: DataFrame, previous: Centroids) -> Centroids:
    """Centres as the sums and counts of their members; a cluster with no member keeps its centre."""
    members = assignments.select("k", "channel", "cluster")
    sizes = members.groupBy("k", "cluster").agg(F.count(F.lit(1)).alias("m"))
    totals = (members.join(entries, "channel")
              .groupBy("k", "cluster", "dim").agg(F.sum("value").alias("total")))
    return Centroids(totals, sizes).with_empty_from(previous)


def shifted_centroids(entries: DataFrame, changed: DataFrame, members: Centroids) -> Centroids:
    """The members' sums after some channels changed cluster.

    ``changed`` comes from :func:`changed_assignments`, ``members`` has the sums and
    counts before it. Only the changed channels' entries are read. A cluster that is
    left without members stays, with a count of 0.
    """
    gone = changed.select("k", "channel", F.col("previous_cluster").alias("cluster"), F.lit(-1).alias("sign"))
    moves = gone.unionByName(changed.select("k", "channel", "cluster", F.lit(1).alias("sign")))
    sizes = (members.sizes.select("k", "cluster", "m").unionByName(moves.select("k", "cluster", F.col("sign").cast("long").alias("m")))
             .groupBy("k", "cluster").agg(F.sum("m").alias("m")))
    totals = (moves.join(entries, "channel").select("k", "cluster", "dim", (F.col("value") * F.col("sign")).alias("total"))
              .unionByName(members.totals).groupBy("k", "cluster", "dim").agg(F.sum("total").alias("total")).where("total != 0"))
    return Centroids(totals, sizes)


def centre_moves(before: Centroids, after: Centroids) -> DataFrame:
    """k, cluster, move, most: how far each centre moved, and the farthest move in its k."""
    means = [centre_vectors(c).withColumn("value", F.col("value") * sign) for c, sign in ((before, -1), (after, 1))]
    squares = (means[0].unionByName(means[1]).groupBy("k", "cluster", "dim").agg(F.sum("value").alias("by"))
               .groupBy("k", "cluster").agg(F.sqrt(F.sum(F.col("by") * F.col("by"))).alias("move")))
    moves = after.sizes.select("k", "cluster").join(squares, ["k", "cluster"], "left").fillna(0.0, ["move"])
    return moves.select("*", F.max("move").over(Window.partitionBy("k")).alias("most"))


def changed_assignments(current: DataFrame, previous: DataFrame) -> DataFrame:
    """k, channel, previous_cluster, cluster for channels whose label changed."""
    prev = previous.select("k", "channel", F.col("cluster").alias("previous_cluster"))
    return (current.select("k", "channel", "cluster").join(prev, ["k", "channel"])
            .where(F.col("cluster") != F.col("previous_cluster"))
            .select("k", "channel", "previous_cluster", "cluster"))


def centre_vectors(cents: Centroids) -> DataFrame:
    """Sparse centre means: k, cluster, dim, value (= total / m)."""
    return cents.totals.join(cents.sizes, ["k", "cluster"]).select(
        "k", "cluster", "dim", (F.col("total") / F.col("m")).alias("value"))


@dataclass
class KMeansResult:
    """Final labels, every round's labels and the final centres of a k-means run."""

    assignments: DataFrame  # k, channel, cluster, iteration, d2
    history: DataFrame      # k, iteration, channel, cluster
    centroids: Centroids    # final centres (means of final members; empty ones kept)
    iterations: dict[int, int]
    measured: list[int] | None = None  # channels whose distances were computed, by round, over all k


def _counts_by_k(df: DataFrame) -> dict[int, int]:
    return {row["k"]: row["n"] for row in df.groupBy("k").agg(F.count(F.lit(1)).alias("n")).collect()}


def _bounded_labels(entries: DataFrame, norms: Points, cents: Centroids, previous: DataFrame, moves: DataFrame) -> DataFrame:
    """Labels after the centres moved; distances are computed only for channels whose bounds meet."""
    bounds = previous.join(F.broadcast(moves), ["k", "cluster"]).select(
        "k", "channel", "cluster", (F.col("upper") + F.col("move")).alias("upper"), (F.col("lower") - F.col("most")).alias("lower"))
    # A little more than met, so that ties are always decided by distances.
    met = F.col("upper") * (1 + BOUND_SLACK) >= F.col("lower")
    fresh = nearest(centroid_distances(entries, norms, cents, bounds.where(met)), second=True)
    before = bounds.where(met).select("k", "channel", F.col("cluster").alias("previous_cluster"))
    kept = bounds.where(~met).select("k", "channel", "cluster", F.col("cluster").alias("previous_cluster"), "upper", "lower",
                                     F.lit(False).alias("measured"))
    return _with_bounds(fresh.join(before, ["k", "channel"])).unionByName(kept)


def _with_bounds(labels: DataFrame) -> DataFrame:
    """Labels with exact distances as their bounds."""
    return labels.select("k", "channel", "cluster", "previous_cluster", F.sqrt("d2").alias("upper"),
                         F.sqrt(F.coalesce("other_d2", F.lit(float("inf")))).alias("lower"), F.lit(True).alias("measured"))


def kmeans(entries: DataFrame, channels: DataFrame, seeds: DataFrame | Centroids,
           max_iter: int | None = DEFAULT_MAX_ITER, move_centroids: bool = True,
           fail_unconverged: bool = False) -> KMeansResult:
    """Lloyd's k-means from given seeds or centres, for every k in ``seeds`` at once.

    A round assigns every channel to its nearest centre and then moves each
    non-empty centre to its members' mean. A k stops after the first round whose
    labels equal the previous round's, or after ``max_iter`` rounds (then
    ``fail_unconverged`` decides whether that is an error). ``move_centroids=False``
    reproduces the original job, whose centres never moved: the second round
    repeats the first, so every k stops after two rounds. Without seeds the result is empty.
    """
    spark = entries.sparkSession
    entries = cut_lineage(entries.select("channel", "dim", "value"))
    norms = packed_points(entries, point_norms(entries, channels))
    cents = (seeds if isinstance(seeds, Centroids) else seed_centroids(entries, seeds)).materialise()
    active = sorted(_counts_by_k(cents.sizes))
    final_labels, final_cents, rounds = [], [], []
    iterations: dict[int, int] = {}
    measured: list[int] = []
    members = labels = moves = None
    iteration = 0

    def finish(ks: list[int], centres: Centroids) -> None:
        """Keep the labels of some k, with their distances to the given centres."""
        own = labels.where(F.col("k").isin(ks)).select("k", "channel", "cluster")
        distances = centroid_distances(entries, norms, centres.only(ks), own)
        final_labels.append(own.withColumn("iteration", F.lit(iteration)).join(distances, ["k", "channel", "cluster"]))
        final_cents.append(centres.only(ks))
        iterations.update({k: iteration for k in ks})

    while active:
        iteration += 1
        if labels is None:
            first = nearest(centroid_distances(entries, norms, cents), second=True)
            found = _with_bounds(first.withColumn("previous_cluster", F.lit(None).cast("int")))
        else:
            found = _bounded_labels(entries, norms, cents, labels.where(F.col("k").isin(active)), moves)
        labels = cut_lineage(found.withColumn("iteration", F.lit(iteration)))
        rounds.append(labels)
        if not move_centroids:
            # The second round would repeat the first exactly.
            iteration += 1
            rounds.append(labels.withColumn("iteration", F.lit(iteration)))
            finish(active, cents)
            break
        changed, used, seen = _changed_by_k(labels)
        measured.append(seen)
        if members is None:
            empty = Centroids(cents.totals.where("false"), cents.sizes.where("false"))
            members = update_centroids(entries, labels, empty).materialise()
        else:
            moved = changed_assignments(labels, labels.select("k", "channel", F.col("previous_cluster").alias("cluster")))
            members = shifted_centroids(entries, moved, members).materialise()
        after = members if all(used[k] == k for k in active) else members.with_empty_from(cents).materialise()
        converged = [k for k in active if iteration > 1 and changed.get(k, 0) == 0]
        capped = [k for k in active if k not in converged] if max_iter is not None and iteration >= max_iter else []
        if capped and fail_unconverged:
            raise RuntimeError(f"k-means did not converge within {max_iter} rounds for k={capped}")
        if converged or capped:
            finish(converged + capped, after)
        active = [k for k in active if k not in iterations]
        moves = cut_lineage(centre_moves(cents.only(active), after.only(active))) if active else None
        cents, members = after.only(active), members.only(active)
    if not rounds:
        nothing = spark.createDataFrame([], "k int, channel string, cluster int, iteration int, d2 double")
        return KMeansResult(nothing, nothing.select("k", "iteration", "channel", "cluster"), cents, {}, [])
    centroids = Centroids(_union([c.totals for c in final_cents]), _union([c.sizes for c in final_cents]))
    history = _union(rounds).select("k", "iteration", "channel", "cluster")
    return KMeansResult(_union(final_labels), history, centroids, iterations, measured)


def _with_previous(labels: DataFrame, previous: DataFrame | None) -> DataFrame:
    """Labels with the previous round's cluster of each channel (null in the first round)."""
    if previous is None:
        return labels.withColumn("previous_cluster", F.lit(None).cast("int"))
    prev = previous.select("k", "channel", F.col("cluster").alias("previous_cluster"))
    return labels.join(prev, ["k", "channel"], "left")


def _changed_by_k(labels: DataFrame) -> tuple[dict[int, int], dict[int, int], int]:
    """Per k, the channels whose label differs from the previous round and the clusters in use; channels measured in all k."""
    changed = (~F.col("cluster").eqNullSafe(F.col("previous_cluster"))).cast("long")
    rows = labels.groupBy("k").agg(F.sum(changed).alias("n"), F.count_distinct("cluster").alias("used"),
                                   F.sum(F.col("measured").cast("long")).alias("seen")).collect()
    return {r["k"]: r["n"] for r in rows}, {r["k"]: r["used"] for r in rows}, sum(r["seen"] for r in rows)


def _round_summary(labels: DataFrame) -> tuple[dict[int, int], dict[int, int]]:
    """Per k: channels whose label changed, and the number of clusters in use."""
    changed = (~F.col("cluster").eqNullSafe(F.col("previous_cluster"))).cast("long")
    rows = labels.groupBy("k").agg(F.sum(changed).alias("n"),
                                   F.count_distinct("cluster").alias("used")).collect()
    return {r["k"]: r["n"] for r in rows}, {r["k"]: r["used"] for r in rows}


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def save_centroids(cents: Centroids, path: str) -> None:
    """Store centres as a reusable model table: k, cluster, m, dim, total (dim null if empty)."""
    (cents.sizes.join(cents.totals, ["k", "cluster"], "left")
     .select("k", "cluster", "m", "dim", "total").write.mode("overwrite").parquet(path))


def load_centroids(spark: SparkSession, path: str) -> Centroids:
    """Load centres stored by :func:`save_centroids`."""
    table = spark.read.parquet(path)
    return Centroids(table.where(F.col("dim").isNotNull()).select("k", "cluster", "dim", "total"),
                     table.select("k", "cluster", "m").distinct())


def clustering_score(assignments: DataFrame) -> DataFrame:
    """k, n_channels, avg_sq_distance: mean squared distance to the assigned centre."""
    return assignments.groupBy("k").agg(
        F.count(F.lit(1)).alias("n_channels"), F.avg("d2").alias("avg_sq_distance"))


def top_words(centre_means: DataFrame, indexed_vocab: DataFrame, top: int = 10) -> DataFrame:
    """cluster, rank, word, weight: each centre's ``top`` heaviest words (ties by word)."""
    w = Window.partitionBy("k", "cluster").orderBy(F.desc("weight"), F.asc("word"))
    weights = (centre_means.where(F.col("value") > 0).join(indexed_vocab, "dim")
               .select("k", "cluster", "word", F.col("value").alias("weight")))
    return (weights.select("*", F.row_number().over(w).alias("rank"))
            .where(F.col("rank") <= top).select("k", "cluster", "rank", "word", "weight"))
