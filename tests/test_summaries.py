"""Cluster summaries, daily selections and hashed similar pairs against plain computations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from tests.compare import assert_same_rows, rows_of_spark
from vidlens.operators.similarity import candidate_pairs, sign_channels
from vidlens.plans import queries as q


def test_cluster_summary_describes_the_callers_clusters(spark, sf_dir):
    channels = sorted(r.channel for r in q.channel_averages(spark, sf_dir).collect())
    videos = q.video_metrics(spark, sf_dir).collect()
    found = q.channel_cluster_summary(spark, sf_dir, {2: channels[:2], 3: channels[2:5]}, 3).collect()
    assert {r.cluster: r.seed_channel for r in found} == dict(enumerate(channels[2:5]))
    assert sum(r.n_videos for r in found) == len(videos) and sum(r.n_channels for r in found) >= len(channels)
    total = sum(r.avg_views * r.n_videos for r in found if r.n_videos)
    assert np.isclose(total, sum(v.views for v in videos))
    assert all(len(r.top_words) <= 10 for r in found)


def test_daily_selection_by_plain_counts(spark, sf_dir):
    days = defaultdict(dict)
    for r in sorted(q.videos_from_responses(spark, sf_dir).selectExpr(
            "*", "date_format(fetched_at, 'yyyy-MM-dd') day").collect(), key=lambda r: r.fetched_at):
        days[r.channel, r.day][r.video_id] = (r.views, r.comments, r.likes / (r.dislikes or 1))
    want = []
    for key, videos in days.items():
        values = np.array(list(videos.values()), float)
        want.append((*key, len(values), *values.mean(0).tolist(), int((values > values.mean(0)).all(1).sum())))
    found = q.selected_title_trends(spark, sf_dir)
    assert_same_rows(rows_of_spark(found.withColumn("fetch_day", found.fetch_day.cast("string")), found.columns), want, 4)


def test_hashed_pairs_are_exact_and_nearly_all(spark, sf_dir):
    vectors = {r.channel: np.array(r.vector) for r in q.channel_vectors(spark, sf_dir).collect() if any(r.vector)}
    cosine = lambda a, b: vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    names = sorted(vectors, key=lambda n: n.encode())
    for threshold in (0.8, 0.6):
        want = {(a, b) for i, a in enumerate(names) for b in names[i + 1:] if cosine(a, b) >= threshold + 1e-9}
        found = {(r.channel_a, r.channel_b): r.cosine for r in q.similar_channel_pairs_lsh(spark, sf_dir, threshold).collect()}
        assert all(np.isclose(c, cosine(*pair)) for pair, c in found.items())
        assert len(want & found.keys()) >= 0.9 * len(want)


def test_candidates_per_channel_stay_level(spark):
    """Four times as many invented channels, in pairs of similar ones, bring no more candidates for each."""
    found = {}
    for n in (1000, 4000):
        rng = np.random.default_rng(n)
        dims = rng.integers(0, 5000, (n // 2, 30))
        rows = [(f"c{i}-{twin}", int(d), float(v)) for i, own in enumerate(dims) for twin in (0, 1)
                for d, v in zip(np.unique(own)[twin:], rng.integers(3, 6, 30))]
        entries = spark.createDataFrame(rows, "channel string, dim long, value double")
        pairs = {(r.channel_a, r.channel_b) for r in candidate_pairs(sign_channels(entries, 0.8), 0.8).collect()}
        assert sum((f"c{i}-0", f"c{i}-1") in pairs for i in range(n // 2)) >= 0.95 * n / 2
        found[n] = len(pairs) / n
    assert found[4000] <= 1.1 * found[1000] and found[1000] < 1
