"""The channel manifest: parsing, reference kinds and collection status.

A manifest line is ``name,user-or-id``; ``#`` lines are comments. Channel names
are compared exactly (case-sensitive) everywhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ASCII_SPACE = r"[ \t\n\x0B\f\r]"


def trim_ascii(col: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(col, rf"^{_ASCII_SPACE}+|{_ASCII_SPACE}+$", "")


def read_manifest(lines: DataFrame) -> DataFrame:
    """line_id, channel, channel_ref for every entry line.

    An entry is a trimmed, non-empty line not starting with ``#`` that splits on
    ``,`` into exactly two fields, both non-empty after trimming.
    """
    trimmed = trim_ascii(F.col("line"))
    fields = F.split(trimmed, ",", -1)
    parsed = lines.select("line_id", trimmed.alias("_t"), fields.alias("_f"))
    channel = trim_ascii(F.get("_f", 0))
    ref = trim_ascii(F.get("_f", 1))
    return (parsed.where((F.col("_t") != "") & ~F.col("_t").startswith("#") & (F.size("_f") == 2))
            .select("line_id", channel.alias("channel"), ref.alias("channel_ref"))
            .where((F.col("channel") != "") & (F.col("channel_ref") != "")))


def ref_kind(channel_ref: Column) -> Column:
    """'id' for a reference starting with upper-case UC, else 'username'."""
    return F.when(channel_ref.startswith("UC"), "id").otherwise("username")


def classify_channel_refs(entries: DataFrame) -> DataFrame:
    """Manifest entries with ref_kind."""
    return entries.select("line_id", "channel", "channel_ref",
                          ref_kind(F.col("channel_ref")).alias("ref_kind"))


def pending_channels(entries: DataFrame, videos: DataFrame) -> DataFrame:
    """channel, channel_ref, ref_kind of listed channels without any parsed video.

    A name listed twice takes the reference of its first listing (lowest line_id).
    """
    first = entries.groupBy("channel").agg(
        F.min_by("channel_ref", "line_id").alias("channel_ref"))
    loaded = videos.select("channel").distinct()
    return (first.join(loaded, "channel", "left_anti")
            .select("channel", "channel_ref", ref_kind(F.col("channel_ref")).alias("ref_kind")))


def manifest_coverage(entries: DataFrame, videos: DataFrame, responses: DataFrame) -> DataFrame:
    """channel, n_listings, n_videos, has_responses, status for every name seen anywhere."""
    listed = entries.groupBy("channel").agg(F.count(F.lit(1)).alias("n_listings"))
    loaded = videos.groupBy("channel").agg(F.count(F.lit(1)).alias("n_videos"))
    fetched = responses.select("channel").distinct().select("channel", F.lit(True).alias("has_responses"))
    names = (listed.select("channel").unionByName(loaded.select("channel"))
             .unionByName(fetched.select("channel")).distinct())
    joined = (names.join(listed, "channel", "left").join(loaded, "channel", "left")
              .join(fetched, "channel", "left")
              .select("channel",
                      F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"),
                      F.coalesce("n_videos", F.lit(0)).cast("bigint").alias("n_videos"),
                      F.coalesce("has_responses", F.lit(False)).alias("has_responses")))
    status = (F.when(F.col("n_listings") == 0, "unlisted")
              .when(F.col("n_videos") > 0, "loaded")
              .when(F.col("has_responses"), "collected")
              .otherwise("pending"))
    return joined.select("*", status.alias("status"))


def case_colliding_channels(names: DataFrame) -> DataFrame:
    """folded, n_names, names for groups of distinct names that differ only in letter case."""
    distinct = names.select("channel").where(F.col("channel").isNotNull()).distinct()
    groups = distinct.groupBy(F.lower("channel").alias("folded")).agg(
        F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("channel")).alias("names"))
    return groups.where(F.col("n_names") >= 2)
