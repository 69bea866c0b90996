"""k-means operators on small invented vectors, against hand-worked results and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from vidlens.operators import clustering as C
from vidlens.plans import queries as q


def _entries(spark, points: dict[str, list[float]]):
    rows = [(ch, d, float(v)) for ch, vec in points.items() for d, v in enumerate(vec) if v != 0]
    entries = spark.createDataFrame(rows, "channel string, dim long, value double")
    channels = spark.createDataFrame([(c,) for c in points], "channel string")
    return entries, channels


LINE = {"p0": [0, 0], "p2": [2, 0], "p10": [10, 0], "p12": [12, 0]}


def test_moving_centres_converge_to_pair_means(spark):
    entries, channels = _entries(spark, LINE)
    seeds = C.seeds_frame(spark, {2: ["p0", "p10"]})
    result = C.kmeans(entries, channels, seeds)
    labels = {r["channel"]: r["cluster"] for r in result.assignments.collect()}
    assert labels == {"p0": 0, "p2": 0, "p10": 1, "p12": 1}
    score = C.clustering_score(result.assignments).collect()[0]
    assert score["avg_sq_distance"] == pytest.approx(1.0)
    assert result.iterations[2] == 2


def test_fixed_centres_score_against_seeds(spark):
    entries, channels = _entries(spark, LINE)
    seeds = C.seeds_frame(spark, {2: ["p0", "p10"]})
    result = C.kmeans(entries, channels, seeds, move_centroids=False)
    score = C.clustering_score(result.assignments).collect()[0]
    assert score["avg_sq_distance"] == pytest.approx(2.0)
    assert result.iterations[2] == 2


def test_tie_goes_to_lowest_cluster(spark):
    entries, channels = _entries(spark, {"a": [0, 0], "b": [2, 0], "mid": [1, 0]})
    seeds = C.seeds_frame(spark, {2: ["a", "b"]})
    norms = C.point_norms(entries, channels)
    cents = C.seed_centroids(entries, seeds)
    labels = {r["channel"]: r["cluster"] for r in C.assign_clusters(entries, norms, cents).collect()}
    assert labels["mid"] == 0


def test_zero_vector_channel_is_clustered(spark):
    entries, channels = _entries(spark, {"z": [0, 0, 0], "a": [1, 0, 0], "b": [0, 5, 0]})
    seeds = C.seeds_frame(spark, {2: ["a", "b"]})
    result = C.kmeans(entries, channels, seeds)
    labels = {r["channel"]: r["cluster"] for r in result.assignments.collect()}
    assert labels == {"z": 0, "a": 0, "b": 1}


def _numpy_lloyd(x: np.ndarray, seeds: list[int], max_iter: int = 100):
    centres = x[seeds].astype(float)
    previous = None
    for it in range(1, max_iter + 1):
        d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
        mins = d2.min(axis=1, keepdims=True)
        labels = np.argmax(d2 <= mins + np.abs(mins) * 1e-9, axis=1)
        if previous is not None and (labels == previous).all():
            return labels, it, d2[np.arange(len(x)), labels]
        for c in range(len(seeds)):
            if (labels == c).any():
                centres[c] = x[labels == c].mean(axis=0)
        previous = labels
    d2 = ((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    return labels, max_iter, d2[np.arange(len(x)), labels]


@pytest.mark.parametrize("trial", [0, 1])
def test_sparse_kmeans_matches_numpy(spark, trial):
    rng = np.random.default_rng(trial)
    x = rng.poisson(0.6, size=(30, 12)) * rng.integers(1, 4, size=(30, 1))
    names = [f"ch{i:02d}" for i in range(len(x))]
    points = {n: list(v) for n, v in zip(names, x)}
    entries, channels = _entries(spark, points)
    seed_idx = {3: [0, 5, 9], 5: [1, 2, 3, 4, 7]}
    seeds = C.seeds_frame(spark, {k: [names[i] for i in idx] for k, idx in seed_idx.items()})
    sparse = C.kmeans(entries, channels, seeds).assignments.collect()
    for k, idx in seed_idx.items():
        labels, iterations, d2 = _numpy_lloyd(x, idx)
        want = {names[i]: (int(labels[i]), iterations, round(float(d2[i]), 6)) for i in range(len(x))}
        have = {r["channel"]: (r["cluster"], r["iteration"], round(r["d2"], 6)) for r in sparse if r["k"] == k}
        assert have == want


def test_hashed_seeds_are_distinct_prefixes(spark):
    channels = spark.createDataFrame([(f"c{i}",) for i in range(20)], "channel string")
    seeds = C.hashed_seeds(channels, [2, 5, 9], seed=7).collect()
    by_k = {}
    for r in seeds:
        by_k.setdefault(r["k"], {})[r["cluster"]] = r["channel"]
    assert sorted(by_k) == [2, 5, 9]
    for k, chosen in by_k.items():
        assert sorted(chosen) == list(range(k))
        assert len(set(chosen.values())) == k
    assert all(by_k[9][c] == by_k[5][c] for c in range(5))


@pytest.mark.parametrize("word", [False, True])
def test_distances_do_not_depend_on_the_size_of_blocks(spark, monkeypatch, word):
    """Many small blocks and parts of centres, with numbers or words as dimensions, give the plain distances."""
    monkeypatch.setattr(C, "BLOCK_ENTRIES", 7)
    x = np.random.default_rng(5).poisson(0.7, size=(20, 6))
    x[4] = 0
    entries, channels = _entries(spark, {f"c{i:02d}": list(v) for i, v in enumerate(x)})
    if word:
        entries = entries.withColumn("dim", F.concat(F.lit("w"), "dim"))
    start = {2: [3, 4], 3: [0, 1, 2]}
    cents = C.seed_centroids(entries, C.seeds_frame(spark, {k: [f"c{i:02d}" for i in idx] for k, idx in start.items()}))
    norms = C.point_norms(entries, channels)
    want = {(k, f"c{i:02d}", c): float(((x[i] - x[s]) ** 2).sum()) for k, idx in start.items() for c, s in enumerate(idx) for i in range(20)}
    assert {(r.k, r.channel, r.cluster): r.d2 for r in C.centroid_distances(entries, norms, cents).collect()} == want
    only = spark.createDataFrame([(2, "c07"), (3, "c07"), (3, "c04")], "k int, channel string")
    some = {(r.k, r.channel, r.cluster): r.d2 for r in C.centroid_distances(entries, norms, cents, only).collect()}
    assert some == {key: d2 for key, d2 in want.items() if key[:2] in {(2, "c07"), (3, "c07"), (3, "c04")}}


def test_fewer_distances_are_computed_from_round_to_round(spark):
    """Groups that lie apart soon keep their labels by bounds alone; the result equals plain k-means."""
    rng = np.random.default_rng(3)
    x = np.vstack([rng.poisson(3, size=(40, 6)) + 30 * np.eye(6)[i] for i in range(5)]).round()
    names = [f"c{i:03d}" for i in range(len(x))]
    entries = spark.createDataFrame([(n, d, float(v)) for n, row in zip(names, x) for d, v in enumerate(row) if v], "channel string, dim int, value double")
    channels = spark.createDataFrame([(n,) for n in names], "channel string")
    start = [0, 1, 2, 80, 130]
    result = C.kmeans(entries, channels, C.seeds_frame(spark, {5: [names[i] for i in start]}))
    labels, _ = _numpy_lloyd(x, start)[:2]
    found = {r["channel"]: r["cluster"] for r in result.assignments.collect()}
    assert [found[n] for n in names] == list(labels)
    assert result.measured[0] == len(x) and result.measured[-1] < len(x) / 2
    sums = {(r["cluster"], r["dim"]): r["total"] for r in result.centroids.totals.collect()}
    recount = {(c, d): x[np.array(labels) == c, d].sum() for c in range(5) for d in range(6)}
    assert sums == {k: v for k, v in recount.items() if v}


@pytest.mark.parametrize("n", [0, 1, 2, 3])
def test_clustering_few_channels(spark, n):
    entries = spark.createDataFrame([(f"c{i}", i, 1.0) for i in range(n)], "channel string, dim int, value double")
    channels = entries.select("channel")
    result = C.kmeans(entries, channels, C.hashed_seeds(channels, [min(2, n)], 1))
    assert result.assignments.count() == result.assignments.select("channel").distinct().count() == n
    assert C.clustering_score(result.assignments).count() == min(n, 1)
    assert C.kmeans(entries, channels, C.hashed_seeds(channels, [min(2, n)], 1), move_centroids=False).assignments.count() == n


def test_starting_centres_follow_k_and_seed(spark, odd_dir):
    chosen = {seed: {(r.cluster, r.channel) for r in q.initial_centroids(spark, odd_dir, k=3, seed=seed).collect()} for seed in (1, 2)}
    assert all(sorted(c for c, _ in rows) == [0, 1, 2] for rows in chosen.values()) and chosen[1] != chosen[2]
    names = [c for _, c in sorted(chosen[1])]
    assert {r.cluster for r in q.assign_clusters(spark, odd_dir, seeds=names).collect()} <= {0, 1, 2}
    assert {r.iteration for r in q.kmeans(spark, odd_dir, seeds=names, max_iter=1).collect()} == {1}
    with pytest.raises(ValueError):
        q.initial_centroids(spark, odd_dir, k=1)
