"""Parsing collected video lines into video records.

A collected line holds views, likes, dislikes, comments and the title, joined by
space-pipe-space. The title is the fifth part and keeps any later separators.
Lines that do not parse are quarantined with a reason instead of failing the job;
together the two outputs cover every input line exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlens.functions.lines import (channel_from_file_name, counter_value, is_blank,
                                     split_fields, strip_cr)

COUNTERS = ("views", "likes", "dislikes", "comments")


def _fields(lines: DataFrame) -> DataFrame:
    clean = strip_cr(F.col("line"))
    cols = [F.col(c) for c in lines.columns if c != "line"]
    # The split runs once per line inside a one-row generator: filters on the
    # parsed fields stop above it instead of re-running the split per reference.
    split_once = F.inline(F.array(F.struct(clean.alias("line"), split_fields(clean).alias("_parts"))))
    out = lines.select(*cols, split_once)
    return out.select(
        "*",
        F.size("_parts").alias("_n_parts"),
        *[counter_value(F.get("_parts", i)).alias(name) for i, name in enumerate(COUNTERS)],
        F.get("_parts", 4).alias("title"),
    )


def _is_parsed() -> F.Column:
    ok = F.col("_n_parts") == 5
    for name in COUNTERS:
        ok = ok & F.col(name).isNotNull()
    return ok


def parse_video_lines(lines: DataFrame) -> DataFrame:
    """Video records from collected lines: line_id, channel, four counters, title.

    The channel is the file name up to its first dot, so ``Name.1.txt`` and
    ``Name.2.txt`` are one channel. Repeated lines stay (a bag); ``-1`` counters
    are kept as numbers.
    """
    fields = _fields(lines.select("line_id", "file_name", "line"))
    return fields.where(_is_parsed()).select(
        "line_id",
        channel_from_file_name(F.col("file_name")).alias("channel"),
        *COUNTERS,
        "title",
    )


def malformed_video_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not video records, with the first reason that applies.

    ``blank`` (empty or white space only), ``too_few_fields`` (fewer than five
    parts) or ``bad_counter`` (a counter that is not an in-range integer).
    """
    fields = _fields(lines.select("line_id", "file_name", "line_no", "line"))
    bad_counter = F.lit(False)
    for name in COUNTERS:
        bad_counter = bad_counter | F.col(name).isNull()
    reason = (F.when(is_blank(F.col("line")), "blank")
              .when(F.col("_n_parts") < 5, "too_few_fields")
              .when(bad_counter, "bad_counter"))
    return (fields.select("line_id", "file_name", "line_no", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def compact_lines(lines: DataFrame) -> DataFrame:
    """Every collected line with one trailing carriage return removed: file_name, line_no, line."""
    return lines.select("file_name", "line_no", strip_cr(F.col("line")).alias("line"))
