"""Written formats give back names and titles of any characters."""

from __future__ import annotations

import json

from vidlens.plans import jobs, queries
from vidlens.sources import files

# Invented names and titles with the characters that text formats trip over.
NAMES = ["", " outer spaces ", "tab\there", "line\nfeed", "return\rhere", "separator here", "back\\slash", '"quoted"',
         "esc\x1bn", "a=b%2Fc"]


def test_titles(spark, tmp_out):
    rows = [("Channel", name, i, title) for i, (name, title) in enumerate(zip(NAMES, reversed(NAMES)))]
    files.write_titles(spark.createDataFrame(rows, "scope string, channel string, line_id long, title string"), tmp_out)
    assert sorted(map(tuple, files.read_titles(spark, tmp_out).collect())) == sorted((s, c, t) for s, c, _, t in rows)


def test_channel_files(spark, tmp_out):
    # The channel of a file ends at its first dot, so names hold none.
    rows = [(name, 5, 4, 3, 2, title) for name, title in zip(NAMES, reversed(NAMES))] * 2
    columns = "channel string, views long, likes long, dislikes long, comments long, title string"
    files.write_channel_files(spark.createDataFrame(rows, columns), tmp_out)
    found = files.read_channel_videos(spark, tmp_out)
    assert sorted(map(tuple, found.drop("line_id").collect())) == sorted(rows)
    per_channel = spark.read.schema(files.CHANNEL_FILES_SCHEMA).text(tmp_out).selectExpr("channel", "_metadata.file_path")
    assert per_channel.distinct().count() <= len(NAMES) + 8  # a range border may split a channel


def test_reports_vectors_and_assignments(spark, tmp_out):
    stats = spark.createDataFrame([(n, False, 1.0, 2.0, 0.5) for n in NAMES],
                                  "channel string, is_global boolean, avg_views double, avg_comments double, avg_ratio double")
    files.write_channel_stats(stats, f"{tmp_out}/stats")
    assert {r.name for r in files.read_channel_stats(spark, f"{tmp_out}/stats").collect()} == set(NAMES)
    vectors = spark.createDataFrame([(n, [1.0, float(i)]) for i, n in enumerate(NAMES)], "channel string, vector array<double>")
    files.write_vectors(vectors, f"{tmp_out}/vectors")
    assert sorted(map(tuple, files.read_vectors(spark, f"{tmp_out}/vectors").collect())) == sorted(map(tuple, vectors.collect()))
    labels = spark.createDataFrame([(2, 1, n, i) for i, n in enumerate(NAMES)], "k int, iteration int, channel string, cluster int")
    files.write_assignments(labels, f"{tmp_out}/labels")
    assert sorted(map(tuple, files.read_assignments(spark, f"{tmp_out}/labels", k=2).collect())) == sorted(map(tuple, labels.collect()))


def test_a_collected_channel_without_videos_keeps_no_old_file(spark, tmp_out):
    lines = [(1, "Gone.txt", 1, "1 | 2 | 3 | 4 | old"), (2, "Other.txt", 1, "1 | 2 | 3 | 4 | kept")]
    spark.createDataFrame(lines, "line_id long, file_name string, line_no int, line string").write.parquet(f"{tmp_out}/in/video_lines.parquet")
    spark.sql("select 'Gone' channel, 0 batch_no, timestamp'2026-04-01' fetched_at, timestamp'2026-04-01' received_at, "
              f"'{json.dumps({'items': []})}' body").write.parquet(f"{tmp_out}/in/video_batches.parquet")
    jobs.export_channel_files(spark, f"{tmp_out}/in", f"{tmp_out}/files")
    returned = jobs.ingest_stored_responses(spark, f"{tmp_out}/in", f"{tmp_out}/files")
    stored = files.read_channel_videos(spark, f"{tmp_out}/files")
    assert [r.title for r in stored.collect()] == ["kept"] == [r.title for r in returned.collect()]


def test_a_channel_with_empty_pages_lists_no_ids(spark, tmp_out):
    spark.sql("select 'Empty' channel, 'p' playlist_id, string(null) page_token, timestamp'2026-04-01' fetched_at, "
              f"'{json.dumps({'items': []})}' body").write.parquet(f"{tmp_out}/playlist_pages.parquet")
    assert list(map(tuple, queries.approx_distinct_video_ids(spark, tmp_out).collect())) == [("Empty", 0)]
