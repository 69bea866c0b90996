"""Readers and writers of the file formats the jobs exchange.

* compacted line store: Parquet (file_name, line_no, line), range-partitioned on
  the file so a channel's lines stay together while a huge channel still spreads
  over several files; optionally a Hadoop SequenceFile for interchange
* averages report: headerless ``name TAB views TAB comments TAB ratio`` lines
* selected titles: one title per line under ``scope=<scope>/channel=<name>/``
* vocabulary: one word per line in ascending byte order
* vectors: ``label TAB space-separated counts``
* assignments: ``channel TAB cluster`` under ``k=<k>/iteration=<i>/``
* score log: ``k TAB score`` lines, appended by every run
* channel files: the five-field video lines under ``channel=<name>/``

Names and titles may hold any character: line breaks inside them are written as
marked letters (see :mod:`vidlens.functions.lines`), and only a line feed ends a line.

Writers never delete anything but the partitions they replace; readers give
partition columns explicit string or integer types, so a channel named ``007``
stays a string.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlens.config import FIELD_SEP, GLOBAL_NAME
from vidlens.functions.lines import from_one_line, one_line, strip_cr
from vidlens.operators.parsing import parse_video_lines

# Compacted store -------------------------------------------------------------------

COMPACTED_SCHEMA = "file_name string, line_no int, line string"


def write_compacted_lines(lines: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write (file_name, line_no, line) as one Parquet store keyed by file name."""
    n = partitions or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (lines.select("file_name", "line_no", "line")
     .repartitionByRange(n, "file_name", "line_no")
     .sortWithinPartitions("file_name", "line_no")
     .write.mode("overwrite").parquet(path))


def read_compacted_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the compacted store back: file_name, line_no, line."""
    return spark.read.schema(COMPACTED_SCHEMA).parquet(path)


def write_sequence_file(lines: DataFrame, path: str) -> None:
    """Write (file_name, line) pairs as a Hadoop SequenceFile of Text keys and values."""
    lines.select("file_name", "line").rdd.map(tuple).saveAsSequenceFile(path)


def read_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a SequenceFile of (file name, line) Text pairs."""
    return spark.sparkContext.sequenceFile(path).toDF("file_name string, line string")


def read_channel_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every text file under ``path``, tagged with its base file name.

    Output: file_name, line. A line feed ends a line; one carriage return before it
    goes too.
    """
    raw = spark.read.text(path, lineSep="\n")
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return raw.select(name.alias("file_name"), strip_cr(F.col("value")).alias("line"))


# Averages report ---------------------------------------------------------------------

def stats_report_rows(stats: DataFrame) -> DataFrame:
    """Report rows name, avg_views, avg_comments, avg_ratio from channel statistics."""
    name = F.when(F.col("is_global"), F.lit(GLOBAL_NAME)).otherwise(F.col("channel"))
    return stats.select(name.alias("name"), "avg_views", "avg_comments", "avg_ratio")


def write_channel_stats(stats: DataFrame, path: str) -> None:
    """Write the averages report; fails if a channel is named like the global row."""
    clash = stats.where(~F.col("is_global") & (F.col("channel") == GLOBAL_NAME)).limit(1).count()
    if clash:
        raise ValueError(f"a channel is named {GLOBAL_NAME}, the reserved global name")
    rows = stats_report_rows(stats)
    line = F.concat_ws("\t", one_line(F.col("name")), *[F.col(c).cast("string")
                                       for c in ("avg_views", "avg_comments", "avg_ratio")])
    rows.orderBy("name").select(line.alias("value")).write.mode("overwrite").text(path, lineSep="\n")


def read_channel_stats(spark: SparkSession, path: str) -> DataFrame:
    """Read the averages report: name, avg_views, avg_comments, avg_ratio.

    No character is special but the last three tabs of a line; a name that occurs
    on two lines fails the read.
    """
    pattern = r"(?s)^(.*)\t([^\t]*)\t([^\t]*)\t([^\t]*)$"
    raw = spark.read.text(path, lineSep="\n")
    rows = raw.select(
        from_one_line(F.regexp_extract("value", pattern, 1)).alias("name"),
        *[F.regexp_extract("value", pattern, i).cast("double").alias(c)
          for i, c in ((2, "avg_views"), (3, "avg_comments"), (4, "avg_ratio"))])
    repeated = rows.groupBy("name").count().where(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"name {repeated[0]['name']!r} occurs twice in {path}")
    return rows


# Selected titles -----------------------------------------------------------------------

TITLES_SCHEMA = "value string, scope string, channel string"


def folder_channel() -> Column:
    """The channel of a channel folder; an empty name has the folder of missing values."""
    return F.coalesce(F.col("channel"), F.lit("")).alias("channel")


def write_titles(titles: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write titles one per line under scope=<scope>/channel=<channel>/.

    Range partitioning on (scope, channel, line_id) keeps small channels in few
    files and splits a huge channel over several tasks. No file is written for an
    empty group.
    """
    n = partitions or int(titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (titles.repartitionByRange(n, "scope", "channel", "line_id")
     .select(one_line(F.col("title")).alias("value"), "scope", "channel")
     .write.mode("overwrite").partitionBy("scope", "channel").text(path, lineSep="\n"))


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read title folders back: scope, channel, title."""
    return (spark.read.schema(TITLES_SCHEMA).text(path, lineSep="\n")
            .select("scope", folder_channel(), from_one_line(F.col("value")).alias("title")))


# Vocabulary --------------------------------------------------------------------------

def write_vocabulary(indexed_vocab: DataFrame, path: str) -> None:
    """Write one word per line in ascending byte order."""
    indexed_vocab.orderBy("dim").select(F.col("word").alias("value")).write.mode("overwrite").text(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """Read a written vocabulary: word."""
    return spark.read.text(path).select(F.col("value").alias("word"))


# A label, then what follows the line's last tab.
LABELLED_LINE = r"(?s)^(.*)\t([^\t]*)$"

# Vectors -------------------------------------------------------------------------------

def write_vectors(vectors: DataFrame, path: str) -> None:
    """Write ``label TAB counts``, the counts as space-separated integers."""
    counts = F.array_join(F.transform("vector", lambda x: x.cast("bigint").cast("string")), " ")
    (vectors.select(F.concat_ws("\t", one_line(F.col("channel")), counts).alias("value"))
     .write.mode("overwrite").text(path, lineSep="\n"))


def read_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Read labelled vectors back as channel, vector array<double>."""
    raw = spark.read.text(path, lineSep="\n").select(
        from_one_line(F.regexp_extract("value", LABELLED_LINE, 1)).alias("channel"),
        F.regexp_extract("value", LABELLED_LINE, 2).alias("_counts"))
    vector = F.when(F.col("_counts") == "", F.array().cast("array<double>")).otherwise(
        F.split("_counts", " ").cast("array<double>"))
    return raw.select("channel", vector.alias("vector"))


# Assignments and scores ----------------------------------------------------------------

ASSIGNMENTS_SCHEMA = "value string, k int, iteration int"


def write_assignments(history: DataFrame, path: str) -> None:
    """Write labels as ``channel TAB cluster`` under k=<k>/iteration=<iteration>/."""
    line = F.concat_ws("\t", one_line(F.col("channel")), F.col("cluster").cast("string"))
    (history.select(line.alias("value"), "k", "iteration")
     .write.mode("overwrite").partitionBy("k", "iteration").text(path, lineSep="\n"))


def read_assignments(spark: SparkSession, path: str, k: int | None = None,
                     iteration: int | None = None) -> DataFrame:
    """Read labels; filters on k and iteration prune the partitions that are scanned."""
    df = spark.read.schema(ASSIGNMENTS_SCHEMA).text(path, lineSep="\n").select(
        "k", "iteration", from_one_line(F.regexp_extract("value", LABELLED_LINE, 1)).alias("channel"),
        F.regexp_extract("value", LABELLED_LINE, 2).cast("int").alias("cluster"))
    if k is not None:
        df = df.where(F.col("k") == k)
    if iteration is not None:
        df = df.where(F.col("iteration") == iteration)
    return df


SCORES_SCHEMA = "k int, avg_sq_distance double"


def append_scores(scores: DataFrame, path: str) -> None:
    """Append one ``k TAB score`` line per row, keeping earlier lines."""
    (scores.select("k", F.col("avg_sq_distance").cast("string"))
     .coalesce(1).write.mode("append").option("sep", "\t").csv(path))


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the score log: k, avg_sq_distance (k may repeat)."""
    return spark.read.schema(SCORES_SCHEMA).option("sep", "\t").csv(path)


# Channel text files --------------------------------------------------------------------

CHANNEL_FILES_SCHEMA = "value string, channel string"


def video_line(videos: DataFrame):
    """The five-field line of a video: views, likes, dislikes, comments, title."""
    return F.concat_ws(FIELD_SEP, *[F.col(c).cast("string")
                                    for c in ("views", "likes", "dislikes", "comments")],
                       one_line(F.col("title")))


def write_channel_files(videos: DataFrame, path: str, emptied: DataFrame | None = None) -> None:
    """Write each channel's videos as five-field lines under channel=<name>/.

    Dynamic partition overwrite replaces only the channels present in ``videos``,
    and those in ``emptied``, which have no video left: their file becomes one
    blank line. Range partitioning gives a small channel one file and splits a
    huge one over several tasks.
    """
    n = int(videos.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = videos.select(video_line(videos).alias("value"), "channel")
    if emptied is not None:
        lines = lines.unionByName(emptied.select(F.lit("").alias("value"), "channel"))
    (lines.repartitionByRange(n, "channel", F.xxhash64("value"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("channel").text(path, lineSep="\n"))


LOADED = "_loaded"


def mark_loaded(spark: SparkSession, path: str) -> None:
    """Note beside the channel folders that their first load is complete."""
    spark.range(1).select(F.lit("loaded").alias("value")).write.mode("overwrite").text(f"{path}/{LOADED}")


def is_loaded(spark: SparkSession, path: str) -> bool:
    """Whether the first load of a store of channel files was completed."""
    try:
        return not spark.read.text(f"{path}/{LOADED}").isEmpty()
    except AnalysisException:  # there is no such folder yet
        return False


def read_channel_files(spark: SparkSession, path: str) -> DataFrame:
    """Read channel folders back as collected lines: line_id, file_name, line.

    The folder's channel becomes the file name, so parsing recovers the channel.
    """
    raw = spark.read.schema(CHANNEL_FILES_SCHEMA).text(path, lineSep="\n")
    return raw.select(F.monotonically_increasing_id().alias("line_id"),
                      folder_channel().alias("file_name"), F.col("value").alias("line"))


def read_channel_videos(spark: SparkSession, path: str) -> DataFrame:
    """Parsed videos of written channel folders."""
    return parse_video_lines(read_channel_files(spark, path)).withColumn("title", from_one_line(F.col("title")))
