"""Scores of fixed centres over running word totals, against totals written out in full."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from vidlens.operators import clustering, running_totals, vector_blocks
from vidlens.plans import jobs


def nearest_by_length(totals: np.ndarray, centres: list[int]) -> np.ndarray:
    """Squared distance of every channel to the nearest of the first k centres, a column for each k from 1 on."""
    d2 = ((totals[:, None, :] - totals[None, centres, :]) ** 2).sum(axis=2)
    return np.minimum.accumulate(d2, axis=1)


@pytest.mark.parametrize("n, small_block", [(4, 256), (90, 256), (90, 16)])
def test_scores_for_every_number_of_centres(spark, monkeypatch, n, small_block):
    monkeypatch.setattr(vector_blocks, "SMALL_BLOCK", small_block)
    rng = np.random.default_rng(n)
    counts = rng.poisson(0.3, (n, 40))
    counts[[0, n // 2]] = 0  # channels without words
    names = [f"c{i:03d}" for i in range(n)]
    entries = spark.createDataFrame([(names[i], int(j), float(counts[i, j])) for i, j in zip(*np.nonzero(counts))],
                                    "channel string, dim int, value double")
    order = [int(i) for i in rng.permutation(n)[:n - 2]]
    centres = spark.createDataFrame([(place, names[i]) for place, i in enumerate(order)], "cluster int, channel string")
    nearest = running_totals.nearest_so_far(entries, spark.createDataFrame([(x,) for x in names], "channel string"), centres)
    found = {r.k: r.avg_sq_distance for r in running_totals.scores_by_length(nearest, n, jobs.sweep_ks(n)).collect()}
    expected = nearest_by_length(np.cumsum(counts, axis=0), order).mean(axis=0)
    assert found == pytest.approx({k: expected[k - 1] for k in range(2, n - 1)})
    # A few rows a channel tell the nearest centre for every k.
    assert nearest.count() < n * 12


def test_totals_go_on_from_strip_to_strip(monkeypatch):
    monkeypatch.setattr(vector_blocks, "STRIP", 7)
    counts = np.random.default_rng(1).poisson(0.5, (30, 12)) + np.eye(30, 12, dtype=int)
    counts[:, 0] += 1
    held = [np.flatnonzero(row) for row in counts]
    block = vector_blocks.Block(pa.table({
        "name": np.arange(30), "dims": pa.array([list(d) for d in held], pa.list_(pa.int32())),
        "vals": pa.array([list(row[d].astype(float)) for row, d in zip(counts, held)]), "place": np.arange(30)[::-1]}))
    found = pa.concat_tables(running_totals._nearer(block, block)).to_pylist()
    expected = nearest_by_length(np.cumsum(counts, axis=0), list(range(30))[::-1])
    assert {(r["name"], r["other"]): r["d2"] for r in found} == {
        (i, k): expected[i, k] for i in range(30) for k in range(30) if k == 0 or expected[i, k] < expected[i, k - 1]}


def test_given_and_hashed_seeds_give_the_same_scores(spark, tmp_out):
    titles = ["red fox", "red red owl", "blue owl", "fox fox fox", "green", "blue blue fox owl", "a"]
    rows = [(i, f"channel{i}.txt", 0, f"{i} | 1 | 1 | 1 | {title}") for i, title in enumerate(titles)]
    spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string").write.parquet(f"{tmp_out}/video_lines.parquet")
    hashed = {r.k: r.avg_sq_distance for r in jobs.elbow_curve_as_coded(spark, tmp_out, f"{tmp_out}/hashed").collect()}
    channels = spark.createDataFrame([(f"channel{i}",) for i in range(len(titles))], "channel string")
    seeds = [r.channel for r in clustering.hashed_seeds(channels, [4], jobs.DEFAULT_SEED).orderBy("cluster").collect()]
    given = jobs.elbow_curve_as_coded(spark, tmp_out, f"{tmp_out}/given", seeds_by_k={3: seeds[:3], 4: seeds})
    assert sorted(hashed) == [2, 3, 4, 5]
    assert {r.k: r.avg_sq_distance for r in given.collect()} == pytest.approx(hashed)
