"""Data-quality checks and per-channel profiles of the collected videos.

All counts are two-level aggregates (first by the fine key, then by channel or
word), so no distinct count has to gather a hot channel's rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.functions.lines import channel_from_file_name
from vidlens.operators.engagement import EXACT


def repeated_titles(videos: DataFrame) -> DataFrame:
    """channel, title, n, n_lines_identical for titles occurring twice or more in a channel."""
    same_line = videos.groupBy("channel", "title", "views", "likes", "dislikes", "comments").agg(
        F.count(F.lit(1)).alias("_c"))
    return (same_line.groupBy("channel", "title")
            .agg(F.sum("_c").alias("n"),
                 F.sum(F.when(F.col("_c") >= 2, F.col("_c")).otherwise(0)).alias("n_lines_identical"))
            .where(F.col("n") >= 2)
            .select("channel", "title", F.col("n").cast("bigint"),
                    F.col("n_lines_identical").cast("bigint")))


def counter_availability(videos: DataFrame) -> DataFrame:
    """Per channel: n_videos and how many videos report each counter as -1; zero dislikes."""
    def count_if(cond):
        return F.sum(cond.cast("long"))

    return videos.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_videos"),
        count_if(F.col("views") == -1).alias("views_na"),
        count_if(F.col("likes") == -1).alias("likes_na"),
        count_if(F.col("dislikes") == -1).alias("dislikes_na"),
        count_if(F.col("comments") == -1).alias("comments_na"),
        count_if(F.col("dislikes") == 0).alias("zero_dislikes"))


def channel_files(lines: DataFrame, videos: DataFrame) -> DataFrame:
    """channel, n_files, n_lines, n_parsed over every collected line."""
    per_file = lines.groupBy(channel_from_file_name(F.col("file_name")).alias("channel"),
                             "file_name").agg(F.count(F.lit(1)).alias("_lines"))
    per_channel = per_file.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("_lines").alias("n_lines"))
    parsed = videos.groupBy("channel").agg(F.count(F.lit(1)).alias("n_parsed"))
    return (per_channel.join(parsed, "channel", "left")
            .select("channel", "n_files", F.col("n_lines").cast("bigint"),
                    F.coalesce("n_parsed", F.lit(0)).cast("bigint").alias("n_parsed")))


def channel_engagement_profile(averages: DataFrame, selected: DataFrame,
                               counts: DataFrame) -> DataFrame:
    """One row per channel: means, selected titles, tokens and distinct words."""
    n_selected = selected.groupBy("channel").agg(F.count(F.lit(1)).alias("n_selected"))
    words = counts.groupBy("channel").agg(F.sum("n").alias("n_tokens"),
                                          F.count(F.lit(1)).alias("n_words"))
    joined = averages.join(n_selected, "channel", "left").join(words, "channel", "left")
    return joined.select(
        "channel", "n_videos", "avg_views", "avg_comments", "avg_ratio",
        F.coalesce("n_selected", F.lit(0)).cast("bigint").alias("n_selected"),
        (F.coalesce("n_selected", F.lit(0)) / F.col("n_videos")).alias("share_selected"),
        F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"))


def _selected_flag(df: DataFrame, selected: DataFrame) -> DataFrame:
    ids = selected.select("line_id").distinct().select("line_id", F.lit(1).alias("_sel"))
    return df.join(ids, "line_id", "left").fillna(0, ["_sel"])


def selected_title_words(words: DataFrame, selected: DataFrame) -> DataFrame:
    """word, n_all, n_selected, n_channels_selected for every vocabulary word."""
    flagged = _selected_flag(words.select("line_id", "channel", "word"), selected)
    per_channel = flagged.groupBy("word", "channel").agg(
        F.count(F.lit(1)).alias("_all"), F.sum("_sel").alias("_selected"))
    return per_channel.groupBy("word").agg(
        F.sum("_all").cast("bigint").alias("n_all"),
        F.sum("_selected").cast("bigint").alias("n_selected"),
        F.sum((F.col("_selected") > 0).cast("long")).alias("n_channels_selected"))


def title_vs_performance_by_length(metrics: DataFrame, words: DataFrame,
                                   selected: DataFrame) -> DataFrame:
    """n_words, n_videos, avg_views, avg_ratio, share_selected per title word count."""
    per_video = words.groupBy("line_id").agg(F.count(F.lit(1)).alias("n_words"))
    joined = _selected_flag(
        metrics.select("line_id", "views", "ratio").join(per_video, "line_id", "left")
        .fillna(0, ["n_words"]), selected)
    return (joined.groupBy(F.col("n_words").cast("bigint").alias("n_words"))
            .agg(F.count(F.lit(1)).alias("n_videos"),
                 F.sum(F.col("views").cast(EXACT)).alias("_views"),
                 F.avg("ratio").alias("avg_ratio"),
                 F.avg("_sel").alias("share_selected"))
            .select("n_words", "n_videos",
                    (F.col("_views").cast("double") / F.col("n_videos")).alias("avg_views"),
                    "avg_ratio", "share_selected"))
