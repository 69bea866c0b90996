"""Engagement metrics, channel and global averages, and above-average filters.

The averages come from one scan of the videos: a per-channel aggregate with
partial (map-side) aggregation, from which the one global row is derived. A hot
channel therefore never concentrates in one task. Views and comments are summed
exactly as decimals, so the means do not depend on float summation order.

The global means reach every video as scalar subqueries (computed once and
shipped as constants); the channel means reach their videos through a join whose
small side is written first, so that Spark knows its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidlens.session import cut_lineage

EXACT = "decimal(38,0)"


def ratio(likes: Column, dislikes: Column) -> Column:
    """likes / dislikes as a double, with zero dislikes counted as one."""
    return likes.cast("double") / F.when(dislikes == 0, F.lit(1)).otherwise(dislikes).cast("double")


def video_metrics(videos: DataFrame) -> DataFrame:
    """Add each video's like/dislike ratio; keeps views and comments.

    Output: line_id (and any other key columns given), channel, views, comments, ratio.
    """
    keep = [c for c in videos.columns if c not in ("likes", "dislikes", "title")]
    return videos.select(*keep, ratio(F.col("likes"), F.col("dislikes")).alias("ratio"))


def _channel_sums(metrics: DataFrame) -> DataFrame:
    return metrics.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_videos"),
        F.sum(F.col("views").cast(EXACT)).alias("sum_views"),
        F.sum(F.col("comments").cast(EXACT)).alias("sum_comments"),
        F.sum("ratio").alias("sum_ratio"),
    )


def _means(df: DataFrame, *keys: str) -> DataFrame:
    n = F.col("n_videos").cast("double")
    return df.select(
        *keys,
        "n_videos",
        (F.col("sum_views").cast("double") / n).alias("avg_views"),
        (F.col("sum_comments").cast("double") / n).alias("avg_comments"),
        (F.col("sum_ratio") / n).alias("avg_ratio"),
    )


def group_averages(metrics: DataFrame, members: DataFrame, group: str) -> DataFrame:
    """Channels, videos and video means of groups of channels.

    ``members`` maps channels to ``group``. The means come from each channel's
    sums, so the videos are never joined.
    """
    sums = members.join(_channel_sums(metrics), "channel", "left").groupBy(group).agg(
        F.count(F.lit(1)).alias("n_channels"),
        *[F.sum(c).alias(c) for c in ("n_videos", "sum_views", "sum_comments", "sum_ratio")])
    return _means(sums, group, "n_channels")


def daily_selection(records: DataFrame) -> DataFrame:
    """Means per channel and UTC fetch day, and how many videos beat all three.

    A video counts once a day, with its latest record of that day.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86400).cast("int"))
    counters = ["views", "likes", "dislikes", "comments"]
    latest = (records.select("channel", "video_id", "fetched_at", day.alias("fetch_day"), *counters)
              .groupBy("channel", "fetch_day", "video_id")
              .agg(F.max_by(F.struct(*counters), "fetched_at").alias("_last"))
              .select("channel", "fetch_day", F.col("_last.views").alias("views"), F.col("_last.comments").alias("comments"),
                      ratio(F.col("_last.likes"), F.col("_last.dislikes")).alias("ratio")))
    means = _means(latest.groupBy("channel", "fetch_day").agg(
        F.count(F.lit(1)).alias("n_videos"), F.sum(F.col("views").cast(EXACT)).alias("sum_views"),
        F.sum(F.col("comments").cast(EXACT)).alias("sum_comments"), F.sum("ratio").alias("sum_ratio")),
        "channel", "fetch_day")
    beats = ((F.col("views") > F.col("avg_views")) & (F.col("comments") > F.col("avg_comments"))
             & (F.col("ratio") > F.col("avg_ratio")))
    columns = ["channel", "fetch_day", "n_videos", "avg_views", "avg_comments", "avg_ratio"]
    return latest.join(means, ["channel", "fetch_day"]).groupBy(*columns).agg(F.count_if(beats).alias("n_selected"))


def channel_averages(metrics: DataFrame) -> DataFrame:
    """Per channel: n_videos, avg_views, avg_comments, avg_ratio (mean of per-video ratios)."""
    return _means(_channel_sums(metrics), "channel")


def _global_from_sums(sums: DataFrame) -> DataFrame:
    totals = sums.agg(
        F.sum("n_videos").alias("n_videos"),
        F.sum("sum_views").alias("sum_views"),
        F.sum("sum_comments").alias("sum_comments"),
        F.sum("sum_ratio").alias("sum_ratio"),
    ).where(F.col("n_videos") > 0)
    return _means(totals)


def global_averages(metrics: DataFrame) -> DataFrame:
    """One row over all videos: n_videos, avg_views, avg_comments, avg_ratio.

    Weighted by video, not by channel. Computed from the per-channel partial sums,
    so it is exactly the count-weighted mean of the channel means' numerators.
    """
    return _global_from_sums(_channel_sums(metrics))


def channel_statistics(metrics: DataFrame) -> DataFrame:
    """Channel rows (is_global false) and the global row (is_global true, channel null)."""
    sums = _channel_sums(metrics)
    channels = _means(sums, "channel").select(
        "channel", F.lit(False).alias("is_global"), "n_videos", "avg_views", "avg_comments",
        "avg_ratio")
    overall = _global_from_sums(sums).select(
        F.lit(None).cast("string").alias("channel"), F.lit(True).alias("is_global"),
        "n_videos", "avg_views", "avg_comments", "avg_ratio")
    return channels.unionByName(overall)


def with_channel_averages(metrics: DataFrame, averages: DataFrame | None = None) -> DataFrame:
    """Attach each video's channel means (avg_views, avg_comments, avg_ratio).

    The per-channel table is written first, so that its size in bytes is known when
    Spark chooses between a broadcast and a shuffle of all videos.
    """
    if averages is None:
        averages = channel_averages(metrics)
    stored = cut_lineage(averages.select("channel", "avg_views", "avg_comments", "avg_ratio"))
    return metrics.join(stored, "channel").select(
        *metrics.columns, "avg_views", "avg_comments", "avg_ratio")


def global_scalars(metrics: DataFrame) -> tuple[Column, Column, Column]:
    """The three global means as fields of one scalar subquery (run once per query)."""
    overall = global_averages(metrics).select(
        F.struct("avg_views", "avg_comments", "avg_ratio").alias("g")).scalar()
    return overall["avg_views"], overall["avg_comments"], overall["avg_ratio"]


def with_global_averages(metrics: DataFrame) -> DataFrame:
    """Attach the global means to every video as g_views, g_comments, g_ratio."""
    g_views, g_comments, g_ratio = global_scalars(metrics)
    return metrics.select("*", g_views.alias("g_views"), g_comments.alias("g_comments"),
                          g_ratio.alias("g_ratio"))


def beats_channel() -> Column:
    """Whether a video with its channel's means is strictly above all three."""
    return ((F.col("views") > F.col("avg_views")) & (F.col("comments") > F.col("avg_comments"))
            & (F.col("ratio") > F.col("avg_ratio")))


def above_channel_average(with_averages: DataFrame) -> DataFrame:
    """Videos whose views, comments and ratio are all strictly above their channel's means."""
    return with_averages.where(beats_channel())


def above_global_average(with_globals: DataFrame, thresholds: str = "per_metric") -> DataFrame:
    """Videos strictly above the global means.

    ``thresholds="per_metric"`` compares each metric with its own mean;
    ``thresholds="views"`` reproduces the original filter, which compared all three
    metrics with the mean views.
    """
    if thresholds == "per_metric":
        cond = ((F.col("views") > F.col("g_views")) & (F.col("comments") > F.col("g_comments"))
                & (F.col("ratio") > F.col("g_ratio")))
    elif thresholds == "views":
        cond = ((F.col("views") > F.col("g_views")) & (F.col("comments") > F.col("g_views"))
                & (F.col("ratio") > F.col("g_views")))
    else:
        raise ValueError(f"unknown thresholds: {thresholds!r}")
    return with_globals.where(cond)
