"""Categories of the channel manifest and the engagement of their channels.

A heading such as ``# Music`` starts a category, which holds the entries up to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlens.operators.engagement import group_averages
from vidlens.operators.manifest import read_manifest, trim_ascii

BLOCK_LINES = 1 << 16  # manifest lines whose headings are carried on in one group


def headings(lines: DataFrame) -> DataFrame:
    """line_id, category of the heading lines: ``#`` and a text without a comma."""
    line = trim_ascii(F.col("line"))
    name = trim_ascii(F.regexp_replace(line, "^#+", ""))
    return lines.where(line.startswith("#") & ~line.contains(",") & (name != "")).select("line_id", name.alias("category"))


def categorised_entries(lines: DataFrame) -> DataFrame:
    """line_id, channel, category of every manifest entry; the category before any heading is ''.

    Headings are carried on within blocks of lines, and from block to block by one row each.
    """
    block = F.floor(F.col("line_id") / BLOCK_LINES).alias("_block")
    rows = (read_manifest(lines).select("line_id", "channel", F.lit(None).cast("string").alias("category"))
            .unionByName(headings(lines).select("line_id", F.lit(None).cast("string").alias("channel"), "category"))
            .select("*", block))
    last = F.last("category", ignorenulls=True)
    within = Window.partitionBy("_block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("_block").agg(F.max_by("category", F.when(F.col("category").isNotNull(), F.col("line_id"))).alias("category"))
              .select("_block", last.over(earlier).alias("_carried")))
    return (rows.select("line_id", "channel", "_block", last.over(within).alias("_own")).where(F.col("channel").isNotNull())
            .join(blocks, "_block").select("line_id", "channel", F.coalesce("_own", "_carried", F.lit("")).alias("category")))


def category_report(lines: DataFrame, metrics: DataFrame, selected: DataFrame) -> DataFrame:
    """Channels, collected channels, videos, their means and selected titles of every category.

    A channel counts once in each category that lists it. Categories without an entry
    are reported too.
    """
    members = categorised_entries(lines).select("category", "channel").distinct()
    successes = selected.groupBy("channel").agg(F.count("*").alias("n_selected"))
    loaded = metrics.select("channel").distinct().select("channel", F.lit(1).alias("loaded"))
    counts = (members.join(loaded, "channel", "left").join(successes, "channel", "left").groupBy("category")
              .agg(F.count("loaded").alias("n_loaded"), F.sum("n_selected").alias("n_selected")))
    names = headings(lines).select("category").unionByName(members.select("category")).distinct()
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (names.join(group_averages(metrics, members, "category"), "category", "left").join(counts, "category", "left")
            .select("category", number("n_channels"), number("n_loaded"), number("n_videos"),
                    "avg_views", "avg_comments", "avg_ratio", number("n_selected")))
