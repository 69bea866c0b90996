"""Readers of the stored input tables.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Explicit
projections keep the scans pruned to the columns an operator needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("manifest_lines", "video_lines", "channel_responses", "playlist_pages",
          "video_batches")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table by name from a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Spread an under-split scan over the cluster's cores before CPU-heavy parsing.

    A scan with at least as many splits as the default parallelism is returned
    unchanged, so large inputs never pay for an extra shuffle; a small file with
    a single row group is hash-partitioned on ``keys`` (deterministic on retry).
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target, *[F.col(k) for k in keys])


def video_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected files, one row per line: line_id, file_name, line_no, line."""
    return spread(read_table(spark, data_dir, "video_lines").select(
        "line_id", "file_name", "line_no", "line"), "line_id")


def manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel manifest, one row per text line: line_id, line."""
    return read_table(spark, data_dir, "manifest_lines").select("line_id", "line")


def channel_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored channel lookups: channel, channel_ref, fetched_at, body."""
    return read_table(spark, data_dir, "channel_responses").select(
        "channel", "channel_ref", "fetched_at", "body")


def playlist_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored uploads-playlist pages: channel, playlist_id, page_token, fetched_at, body."""
    return spread(read_table(spark, data_dir, "playlist_pages").select(
        "channel", "playlist_id", "page_token", "fetched_at", "body"),
        "channel", "page_token", "fetched_at")


def video_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored video lookups: channel, batch_no, fetched_at, received_at, body."""
    return spread(read_table(spark, data_dir, "video_batches").select(
        "channel", "batch_no", "fetched_at", "received_at", "body"),
        "channel", "batch_no", "fetched_at")
