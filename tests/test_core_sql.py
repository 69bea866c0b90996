"""Core queries against their reference SQL, on the stored tables and on the odd copy."""

from __future__ import annotations

import pytest

from vidlens.plans import queries as q
from vidlens.plans import reference_sql as sql
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark

CASES = [
    ("parse_video_lines", q.parse_video_lines, sql.PARSED_VIDEOS_SQL,
     ["line_id", "channel", "views", "likes", "dislikes", "comments", "title"]),
    ("malformed_video_lines", q.malformed_video_lines, sql.MALFORMED_LINES_SQL,
     ["line_id", "file_name", "line_no", "reason"]),
    ("video_metrics", q.video_metrics, sql.VIDEO_METRICS_SQL,
     ["line_id", "channel", "views", "comments", "ratio"]),
    ("channel_averages", q.channel_averages, sql.CHANNEL_AVERAGES_SQL,
     ["channel", "n_videos", "avg_views", "avg_comments", "avg_ratio"]),
    ("global_averages", q.global_averages, sql.GLOBAL_AVERAGES_SQL,
     ["n_videos", "avg_views", "avg_comments", "avg_ratio"]),
    ("channel_statistics", q.channel_statistics, sql.CHANNEL_STATISTICS_SQL,
     ["channel", "is_global", "n_videos", "avg_views", "avg_comments", "avg_ratio"]),
    ("with_channel_averages", q.with_channel_averages, sql.WITH_CHANNEL_AVERAGES_SQL,
     ["line_id", "channel", "views", "comments", "ratio", "avg_views", "avg_comments", "avg_ratio"]),
    ("with_global_averages", q.with_global_averages, sql.WITH_GLOBAL_AVERAGES_SQL,
     ["line_id", "channel", "views", "comments", "ratio", "g_views", "g_comments", "g_ratio"]),
    ("above_channel_average", q.above_channel_average, sql.ABOVE_CHANNEL_AVERAGE_SQL,
     ["line_id", "channel", "title"]),
    ("above_global_average", q.above_global_average, sql.ABOVE_GLOBAL_AVERAGE_SQL,
     ["line_id", "channel", "title"]),
    ("above_global_average_as_coded", q.above_global_average_as_coded,
     sql.ABOVE_GLOBAL_AVERAGE_AS_CODED_SQL, ["line_id", "channel", "title"]),
    ("split_titles", q.split_titles, sql.SPLIT_TITLES_SQL, ["line_id", "channel", "pos", "token"]),
    ("title_words", q.title_words, sql.TITLE_WORDS_SQL, ["line_id", "channel", "pos", "word"]),
    ("title_words_as_coded", q.title_words_as_coded, sql.TITLE_WORDS_AS_CODED_SQL,
     ["line_id", "channel", "pos", "word"]),
    ("vocabulary", q.vocabulary, sql.VOCABULARY_SQL, ["word"]),
    ("vocabulary_as_coded", q.vocabulary_as_coded, sql.VOCABULARY_AS_CODED_SQL, ["word"]),
    ("channel_word_counts", q.channel_word_counts, sql.CHANNEL_WORD_COUNTS_SQL,
     ["channel", "word", "n"]),
    ("index_vocabulary", q.index_vocabulary, sql.INDEX_VOCABULARY_SQL, ["word", "dim"]),
    ("index_tokens", q.index_tokens, sql.INDEX_TOKENS_SQL, ["line_id", "pos", "channel", "word", "dim"]),
    ("cumulative_word_counts", q.cumulative_word_counts, sql.CUMULATIVE_WORD_COUNTS_SQL,
     ["channel", "word", "n"]),
    ("read_manifest", q.read_manifest, sql.READ_MANIFEST_SQL, ["line_id", "channel", "channel_ref"]),
    ("classify_channel_refs", q.classify_channel_refs, sql.CLASSIFY_CHANNEL_REFS_SQL,
     ["line_id", "channel", "channel_ref", "ref_kind"]),
    ("pending_channels", q.pending_channels, sql.PENDING_CHANNELS_SQL,
     ["channel", "channel_ref", "ref_kind"]),
    ("manifest_coverage", q.manifest_coverage, sql.MANIFEST_COVERAGE_SQL,
     ["channel", "n_listings", "n_videos", "has_responses", "status"]),
    ("channel_uploads", q.channel_uploads, sql.CHANNEL_UPLOADS_SQL,
     ["channel", "fetched_at", "playlist_id", "video_count", "page_count"]),
    ("distinct_video_ids", q.distinct_video_ids, sql.DISTINCT_VIDEO_IDS_SQL, ["channel", "video_id"]),
    ("batch_video_ids", q.batch_video_ids, sql.BATCH_VIDEO_IDS_SQL, ["channel", "batch", "n_ids", "ids"]),
    ("videos_from_responses", q.videos_from_responses, sql.VIDEOS_FROM_RESPONSES_SQL,
     ["channel", "video_id", "fetched_at", "title", "views", "likes", "dislikes", "comments"]),
    ("latest_video_snapshot", q.latest_video_snapshot, sql.LATEST_VIDEO_SNAPSHOT_SQL,
     ["channel", "video_id", "fetched_at", "title", "views", "likes", "dislikes", "comments"]),
    ("video_counter_growth", q.video_counter_growth, sql.VIDEO_COUNTER_GROWTH_SQL,
     ["channel", "video_id", "first_at", "last_at", "views_delta", "likes_delta", "comments_delta"]),
    ("unfetched_video_ids", q.unfetched_video_ids, sql.UNFETCHED_VIDEO_IDS_SQL,
     ["channel", "batch", "n_ids", "ids"]),
    ("ingest_stored_responses", q.ingest_stored_responses, sql.INGEST_STORED_RESPONSES_SQL,
     ["channel", "source", "video_id", "line_id", "views", "likes", "dislikes", "comments", "title"]),
    ("repeated_titles", q.repeated_titles, sql.REPEATED_TITLES_SQL,
     ["channel", "title", "n", "n_lines_identical"]),
    ("counter_availability", q.counter_availability, sql.COUNTER_AVAILABILITY_SQL,
     ["channel", "n_videos", "views_na", "likes_na", "dislikes_na", "comments_na", "zero_dislikes"]),
    ("channel_files", q.channel_files, sql.CHANNEL_FILES_SQL,
     ["channel", "n_files", "n_lines", "n_parsed"]),
    ("channel_engagement_profile", q.channel_engagement_profile, sql.CHANNEL_ENGAGEMENT_PROFILE_SQL,
     ["channel", "n_videos", "avg_views", "avg_comments", "avg_ratio", "n_selected",
      "share_selected", "n_tokens", "n_words"]),
    ("selected_title_words", q.selected_title_words, sql.SELECTED_TITLE_WORDS_SQL,
     ["word", "n_all", "n_selected", "n_channels_selected"]),
    ("title_vs_performance_by_length", q.title_vs_performance_by_length,
     sql.TITLE_VS_PERFORMANCE_BY_LENGTH_SQL,
     ["n_words", "n_videos", "avg_views", "avg_ratio", "share_selected"]),
]


@pytest.mark.parametrize("name,query,reference,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_dir, duck, name, query, reference, columns):
    assert_same_rows(rows_of_spark(query(spark, sf_dir), columns),
                     rows_of_duck(duck, reference, columns))


@pytest.mark.parametrize("name,query,reference,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, duck_odd, name, query, reference,
                                           columns):
    assert_same_rows(rows_of_spark(query(spark, odd_dir), columns),
                     rows_of_duck(duck_odd, reference, columns))
