"""Similarities found block by block, against products of whole matrices."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from vidlens.operators import similarity
from vidlens.operators.vector_blocks import count_blocks, pack_vectors


def _counts(spark, n):
    """Invented word counts of channels in groups of ten: cosines are high within a group."""
    rng = np.random.default_rng(n)
    x = rng.poisson(rng.gamma(0.3, 6, size=(-(-n // 10), 60)).repeat(10, axis=0)[:n]).astype(float)
    x[:, 0] += 1
    rows = [(f"c{i:05d}", int(d), float(x[i, d])) for i, d in zip(*np.nonzero(x))]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    return spark.createDataFrame(rows, "channel string, dim int, value double"), unit


def test_top_channels_over_several_blocks(spark):
    entries, unit = _counts(spark, 600)
    cosines = np.round(unit @ unit.T, 12)
    np.fill_diagonal(cosines, -1)
    found = similarity.similar_channels_topk(entries).orderBy("channel", "rank").collect()
    assert len(found) == 3000
    assert np.allclose([r.cosine for r in found], -np.sort(-cosines, axis=1)[:, :5].ravel())
    assert all(np.isclose(r.cosine, cosines[int(r.channel[1:]), int(r.other_channel[1:])]) for r in found)


def test_vectors_are_sent_to_few_blocks_however_many_there_are(spark):
    entries = spark.range(9000).select(F.concat(F.lit("c"), "id").alias("channel"), (F.col("id") % 7).alias("dim"), F.lit(1.0).alias("value"))
    assert count_blocks(pack_vectors(entries)) == 16


def test_hashed_pairs_are_verified_without_joining_vectors(spark, capsys):
    entries, unit = _counts(spark, 600)
    pairs = similarity.hashed_similar_pairs(entries, 0.8)
    found = {(int(r.channel_a[1:]), int(r.channel_b[1:])): r.cosine for r in pairs.collect()}
    cosines = unit @ unit.T
    want = {(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(cosines >= 0.8, 1)))}
    assert found.keys() <= want and len(found) >= 0.9 * len(want)
    assert all(np.isclose(c, cosines[pair]) for pair, c in found.items())
    pairs.explain()
    assert "Join" not in capsys.readouterr().out


def test_closest_channels_equal_plain_cosines(spark):
    entries, unit = _counts(spark, 300)
    counts = entries.select("channel", F.col("dim").cast("string").alias("word"), F.col("value").cast("long").alias("n"))
    profiles = counts.where("channel < 'c00040'").select(F.substring("channel", 2, 5).cast("long").alias("user_id"), "word", "n")
    found = similarity.closest_channels(profiles, counts)
    cosines = np.round(unit[:40] @ unit.T, 12)
    want = {(u, int(c)) for u in range(40) for c in np.lexsort((np.arange(300), -cosines[u]))[:5]}
    assert {(r.user_id, int(r.channel[1:])) for r in found.collect()} == want
