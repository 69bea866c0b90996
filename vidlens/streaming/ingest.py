"""Structured Streaming ingest of stored video responses.

Stored video batches are read as a file stream. Every query keeps its progress in a
checkpoint folder and writes each micro-batch with ``foreachBatch`` into a partition
named after the batch id, overwriting that partition if the batch is replayed; a restart
after a failure therefore neither loses nor duplicates output. Readers merge the
partitions into the final table.

Latest records and word sightings are merged on disk (:mod:`vidlens.streaming.merged_batches`),
so those streams hold no state, however many videos there are. Only the hourly volume
keeps some, and its watermark bounds it.

* ``video_upserts``: latest record per video (a late row is never dropped, it just loses
  to a newer fetch)
* ``read_channel_averages``: channel means over that table, which follow the latest
  counters
* ``hourly_volume``: records per channel and event-time hour, with a watermark
* ``word_sightings``: first sighting of every title word
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vidlens.operators import engagement, responses, text
from vidlens.session import work_path
from vidlens.streaming.merged_batches import merging_writer, read_merged

VIDEO_BATCHES_SCHEMA = ("channel string, batch_no int, fetched_at timestamp, "
                        "received_at timestamp, body string")


def read_video_batches_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                              files_per_trigger: int | None = None) -> DataFrame:
    """Stored video batches arriving as Parquet files in ``folder`` (matching ``file_glob``)."""
    reader = spark.readStream.schema(VIDEO_BATCHES_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def _table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    # As a pattern, the path may name a single file as well as a folder of files.
    return read_video_batches_stream(spark, f"{data_dir.rstrip('/')}/video_batches[.]parquet")


def _start(df: DataFrame, write, checkpoint: str, mode: str = "append") -> StreamingQuery:
    return (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


# Latest record per video --------------------------------------------------------------

UPSERT_SCHEMA = ("channel string, video_id string, fetched_at timestamp, title string, "
                 "views bigint, likes bigint, dislikes bigint, comments bigint")


def video_upserts(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Start the upsert stream: each batch merges its latest records into the table."""
    items = responses.video_items(stream).select(*responses.VIDEO_COLUMNS)
    merge = responses.latest_records
    return _start(items, merging_writer(table, UPSERT_SCHEMA, merge, merge), checkpoint)


def read_upserted_videos(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table: one row per video with the record of its greatest fetched_at."""
    return responses.latest_records(read_merged(spark, table, UPSERT_SCHEMA)).select(*responses.VIDEO_COLUMNS)


def _ingested(spark: SparkSession, data_dir: str, out: str) -> str:
    """Bring the video table under ``out`` up to date, from where its checkpoint stopped."""
    video_upserts(_table_stream(spark, data_dir), f"{out}/videos", f"{out}/_checkpoint").awaitTermination()
    return f"{out}/videos"


def streaming_video_ingest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the stored video batches into a video table that keeps each latest record.

    A later call with the same ``out`` resumes from its checkpoint.
    """
    return read_upserted_videos(spark, _ingested(spark, data_dir, out or work_path(spark, "streaming_video_ingest")))


# Channel means that follow the latest counters ----------------------------------------

def read_channel_averages(spark: SparkSession, table: str) -> DataFrame:
    """Channel means over the upserted videos, each with its latest counters."""
    return engagement.channel_averages(engagement.video_metrics(read_upserted_videos(spark, table)))


def streaming_channel_averages(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Stream the stored video batches into channel means over each video's latest record."""
    return read_channel_averages(spark, _ingested(spark, data_dir, out or work_path(spark, "streaming_channel_averages")))


# Hourly volume with a watermark -------------------------------------------------------

VOLUME_SCHEMA = "channel string, window_start timestamp, window_end timestamp, n_records long"


def hourly_volume(stream: DataFrame, table: str, checkpoint: str,
                  lateness: str = "72 hours") -> StreamingQuery:
    """Start counting records per channel and one-hour fetch window.

    A record stored twice counts once. Rows whose fetch time is older than the
    watermark (the latest fetch time seen minus ``lateness``) are dropped. Every
    batch writes the windows that it changed, so the newest are never missing.
    """
    items = responses.video_items(stream).select("channel", "video_id", "fetched_at")
    counts = (items.withWatermark("fetched_at", lateness).dropDuplicates(["channel", "video_id", "fetched_at"])
              .groupBy(F.window("fetched_at", "1 hour"), "channel")
              .agg(F.count(F.lit(1)).alias("n_records")))
    flat = counts.select("channel", F.col("window.start").alias("window_start"),
                         F.col("window.end").alias("window_end"), "n_records")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
    return _start(flat, write, checkpoint, "update")


def read_hourly_volume(spark: SparkSession, table: str) -> DataFrame:
    """The latest count of every window: channel, window_start, window_end, n_records."""
    written = spark.read.schema(f"{VOLUME_SCHEMA}, batch_id long").parquet(table)
    return written.groupBy("channel", "window_start", "window_end").agg(
        F.max_by("n_records", "batch_id").alias("n_records"))


def hourly_fetch_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched video records per channel and event-time hour, late rows dropped by a watermark."""
    out = work_path(spark, "hourly_fetch_volume")
    stream = _table_stream(spark, data_dir)
    hourly_volume(stream, f"{out}/volume", f"{out}/_checkpoint").awaitTermination()
    return read_hourly_volume(spark, f"{out}/volume")


# First sighting of title words --------------------------------------------------------

SIGHTING_SCHEMA = "word string, channel string, video_id string, fetched_at timestamp"


def _sightings(videos: DataFrame) -> DataFrame:
    """word, channel, video_id, fetched_at: the earliest fetch of a video containing each word."""
    titled = videos.select(F.col("video_id").alias("line_id"), "channel", "title", "fetched_at")
    words = text.title_words(text.split_titles_keeping(titled))
    return (words.groupBy("word", "channel", F.col("line_id").alias("video_id"))
            .agg(F.min("fetched_at").alias("fetched_at")))


def _merged_sightings(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("word", "channel", "video_id").agg(F.min("fetched_at").alias("fetched_at"))


def word_first_sightings(videos: DataFrame) -> DataFrame:
    """word, first_fetched_at, first_channel, n_videos from video records.

    ``videos`` has channel, video_id, fetched_at and title. The first channel is
    the least name among records of the earliest fetch time containing the word.
    """
    return finish_first_seen(_sightings(videos))


def finish_first_seen(sightings: DataFrame) -> DataFrame:
    """Merge sightings (possibly from several batches) into one row per word."""
    return _merged_sightings(sightings).groupBy("word").agg(
        F.min(F.struct(F.col("fetched_at").alias("t"), "channel")).alias("_first"), F.count(F.lit(1)).alias("n_videos")
    ).select("word", F.col("_first.t").alias("first_fetched_at"),
             F.col("_first.channel").alias("first_channel"), "n_videos")


def word_sightings(stream: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Start merging each batch's word sightings into the table."""
    items = responses.video_items(stream).select("channel", "video_id", "fetched_at", "title")
    return _start(items, merging_writer(table, SIGHTING_SCHEMA, _sightings, _merged_sightings), checkpoint)


def first_seen_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """First sighting of every title word in the stored responses, read as a stream."""
    out = work_path(spark, "first_seen_words")
    stream = _table_stream(spark, data_dir)
    word_sightings(stream, f"{out}/sightings", f"{out}/_checkpoint").awaitTermination()
    return finish_first_seen(read_merged(spark, f"{out}/sightings", SIGHTING_SCHEMA))
