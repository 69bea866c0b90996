"""Approximate distinct counts and quantiles with stated error bounds.

HyperLogLog++ sketches (``approx_count_distinct``) and Greenwald-Khanna summaries
(``percentile_approx``) are mergeable partial aggregates: each task sketches its
rows and only the sketches are shuffled, whatever the skew of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches (well inside a 5% bound).
DISTINCT_RSD = 0.01
# Quantile summaries with a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_vocabulary_size(words: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """channel, approx_words per channel, plus a row with channel null for all channels."""
    per_channel = words.groupBy("channel").agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_words"))
    overall = words.agg(F.approx_count_distinct("word", rsd).cast("bigint").alias("approx_words"))
    return per_channel.unionByName(
        overall.select(F.lit(None).cast("string").alias("channel"), "approx_words"))


def approx_view_quantiles(videos: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """channel, n_videos, p50_views, p90_views over videos with known views (>= 0)."""
    known = videos.where(F.col("views") >= 0)
    q = F.percentile_approx("views", [0.5, 0.9], accuracy)
    return (known.groupBy("channel").agg(F.count(F.lit(1)).alias("n_videos"), q.alias("_q"))
            .select("channel", "n_videos", F.col("_q")[0].cast("bigint").alias("p50_views"),
                    F.col("_q")[1].cast("bigint").alias("p90_views")))


def approx_distinct_ids(ids: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """channel, approx_ids: estimated distinct video ids per channel."""
    return ids.groupBy("channel").agg(
        F.approx_count_distinct("video_id", rsd).cast("bigint").alias("approx_ids"))
