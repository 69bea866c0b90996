"""Operators on small rows built by the tests, including odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vidlens.config import GLOBAL_NAME
from vidlens.operators import engagement, manifest, parsing, responses, text
from vidlens.sources import files


def _lines(spark, rows):
    data = [(i, name, no, line) for i, (name, no, line) in enumerate(rows)]
    return spark.createDataFrame(data, "line_id long, file_name string, line_no int, line string")


# Invented collected files: two channels worked by hand, plus odd lines.
ALPHA_BETA = [
    ("alpha.txt", 1, "100 | 10 | 5 | 4 | Plain title"),
    ("alpha.txt", 2, '400 | 12 | 0 | 9 | "Best" one | Part 2\r'),
    ("alpha.txt", 3, "100 | -1 | -1 | -1 | Ratings off"),
    ("beta.txt", 1, "1000 | 50 | 2 | 20 | Only video"),
]


def test_hand_worked_averages_and_selections(spark):
    videos = parsing.parse_video_lines(_lines(spark, ALPHA_BETA))
    metrics = engagement.video_metrics(videos.select("line_id", "channel", "views", "likes",
                                                     "dislikes", "comments"))
    stats = {r["channel"]: r for r in engagement.channel_statistics(metrics).collect()}
    assert (stats["alpha"]["avg_views"], stats["alpha"]["avg_comments"], stats["alpha"]["avg_ratio"]) == (200, 4, 5)
    assert (stats["beta"]["avg_views"], stats["beta"]["avg_comments"], stats["beta"]["avg_ratio"]) == (1000, 20, 25)
    overall = stats[None]
    assert overall["is_global"] and (overall["avg_views"], overall["avg_comments"], overall["avg_ratio"]) == (400, 8, 10)

    titled = videos.select("line_id", "channel", "views", "comments", "title",
                           engagement.ratio(F.col("likes"), F.col("dislikes")).alias("ratio"))
    by_channel = engagement.above_channel_average(engagement.with_channel_averages(titled))
    assert [r["title"] for r in by_channel.collect()] == ['"Best" one | Part 2']
    by_global = engagement.above_global_average(engagement.with_global_averages(titled))
    assert [r["title"] for r in by_global.collect()] == ["Only video"]
    as_coded = engagement.above_global_average(engagement.with_global_averages(titled), "views")
    assert as_coded.count() == 0


# Invented odd lines: blank, short, non-numeric, padded, overflowing and signed counters.
ODD_LINES = [
    ("x.txt", 1, ""),
    ("x.txt", 2, " \t "),
    ("x.txt", 3, "1 | 2 | 3"),
    ("x.txt", 4, "1 | 2 | x | 4 | bad"),
    ("x.txt", 5, " 7  | 2 | 3 | 4 |  spaced title "),
    ("x.txt", 6, "99999999999999999999 | 1 | 1 | 1 | overflow"),
    ("x.txt", 7, "+5 | -1 | 0 | 1 | signed"),
    ("x.txt", 8, "1.5 | 1 | 1 | 1 | fraction"),
    ("x.2.txt", 1, "1 | 1 | 1 | 1 | "),
]


def test_parse_and_quarantine_cover_every_line(spark):
    lines = _lines(spark, ODD_LINES)
    parsed = {r["line_id"]: r for r in parsing.parse_video_lines(lines).collect()}
    reasons = {r["line_id"]: r["reason"] for r in parsing.malformed_video_lines(lines).collect()}
    assert set(parsed) | set(reasons) == set(range(len(ODD_LINES)))
    assert not set(parsed) & set(reasons)
    assert reasons == {0: "blank", 1: "blank", 2: "too_few_fields", 3: "bad_counter",
                       5: "bad_counter", 7: "bad_counter"}
    assert parsed[4]["views"] == 7 and parsed[4]["title"] == " spaced title "
    assert parsed[6]["views"] == 5 and parsed[6]["likes"] == -1
    assert parsed[8]["channel"] == "x" and parsed[8]["title"] == ""


@pytest.mark.parametrize("title,default,as_coded", [
    ("Crazy old man - Funny!", ["crazy", "old", "man", "funny"], []),
    ("EPIC Banana_Split/NASA 2020", ["epic", "banana", "split", "nasa", "2020"], ["epic", "baaa", "nasa"]),
    ("Alabama AND Canada", ["alabama", "and", "canada"], ["aaaa", "and", "caaa"]),
    ("L'Hôpital's rule", ["lhpitals", "rule"], ["lha"]),
    ("OMG\u00a0WOW", ["omgwow"], ["omgwow"]),
    ("", [], []),
])
def test_tokeniser(spark, title, default, as_coded):
    videos = spark.createDataFrame([(1, "c", title)], "line_id long, channel string, title string")
    tokens = text.split_titles(videos)
    got = [r["word"] for r in text.title_words(tokens).orderBy("pos").collect()]
    got_coded = [r["word"] for r in text.title_words_as_coded(tokens).orderBy("pos").collect()]
    assert got == default
    assert got_coded == as_coded


def test_vectors_and_running_totals(spark):
    videos = spark.createDataFrame([(1, "a", "CAT CAT DOG"), (2, "b", "DOG EEL"), (3, "z", "ab")],
                                   "line_id long, channel string, title string")
    words = text.title_words(text.split_titles(videos))
    indexed = text.index_vocabulary(text.vocabulary(words))
    counts = text.channel_word_counts(words)
    vectors = {r["channel"]: r["vector"] for r in text.channel_vectors(videos, indexed, counts).collect()}
    assert vectors == {"a": [2.0, 1.0, 0.0], "b": [0.0, 1.0, 1.0], "z": [0.0, 0.0, 0.0]}
    running = {(r["channel"], r["word"]): r["n"]
               for r in text.cumulative_word_counts(counts, text.video_channels(videos)).collect()}
    assert running == {("a", "cat"): 2, ("a", "dog"): 1, ("b", "cat"): 2, ("b", "dog"): 2,
                       ("b", "eel"): 1, ("z", "cat"): 2, ("z", "dog"): 2, ("z", "eel"): 1}


def test_running_totals_over_many_ranges_of_channels(spark, monkeypatch):
    monkeypatch.setattr(text, "RANGE_CHANNELS", 3)
    rows = [(f"c{i:02d}", w, 1 + i * len(w) % 5) for i in range(20) for w, step in (("all", 1), ("some", 7), ("last", 19)) if i % step == 0 and (w != "last" or i)]
    channels = spark.createDataFrame([(f"c{i:02d}",) for i in range(20)], "channel string")
    found = {(r.channel, r.word): r.n for r in text.cumulative_word_counts(spark.createDataFrame(rows, "channel string, word string, n long"), channels).collect()}
    totals = {(f"c{i:02d}", w): sum(n for c, word, n in rows if word == w and c <= f"c{i:02d}") for i in range(20) for w in ("all", "some", "last")}
    assert found == {k: n for k, n in totals.items() if n}


def test_empty_vocabulary_gives_empty_vectors(spark):
    videos = spark.createDataFrame([(1, "a", "ab"), (2, "b", "")],
                                   "line_id long, channel string, title string")
    words = text.title_words(text.split_titles(videos))
    indexed = text.index_vocabulary(text.vocabulary(words))
    vectors = {r["channel"]: r["vector"]
               for r in text.channel_vectors(videos, indexed, text.channel_word_counts(words)).collect()}
    assert vectors == {"a": [], "b": []}


# Invented manifest lines covering comments, blanks, separators and repeats.
MANIFEST = ["# heading", "Alpha,UCabc", "  Beta , someuser  ", "", "   ", "Gamma;UCx",
            "Delta,UC1,extra", "#Eps,UCy", "Alpha,UCdef", "Zeta,ucLower", "Eta,", ",x"]


def test_manifest_entries_and_pending(spark):
    lines = spark.createDataFrame(list(enumerate(MANIFEST)), "line_id long, line string")
    entries = manifest.read_manifest(lines)
    got = [(r["line_id"], r["channel"], r["channel_ref"]) for r in entries.orderBy("line_id").collect()]
    assert got == [(1, "Alpha", "UCabc"), (2, "Beta", "someuser"), (8, "Alpha", "UCdef"),
                   (9, "Zeta", "ucLower")]
    kinds = {r["line_id"]: r["ref_kind"] for r in manifest.classify_channel_refs(entries).collect()}
    assert kinds == {1: "id", 2: "username", 8: "id", 9: "username"}
    videos = spark.createDataFrame([("beta",), ("Zeta",)], "channel string")
    pending = {r["channel"]: (r["channel_ref"], r["ref_kind"])
               for r in manifest.pending_channels(entries, videos).collect()}
    assert pending == {"Alpha": ("UCabc", "id"), "Beta": ("someuser", "username")}


def test_stats_report_round_trip_and_rejections(spark, tmp_out):
    metrics = spark.createDataFrame(
        [(1, "007", 10, 1, 2.0), (2, "a b+c", 30, 3, 4.0), (3, "Ünï", 5, 0, 1.0)],
        "line_id long, channel string, views long, comments long, ratio double")
    stats = engagement.channel_statistics(metrics)
    files.write_channel_stats(stats, f"{tmp_out}/stats")
    back = {r["name"]: (r["avg_views"], r["avg_comments"], r["avg_ratio"])
            for r in files.read_channel_stats(spark, f"{tmp_out}/stats").collect()}
    assert back == {"007": (10.0, 1.0, 2.0), "a b+c": (30.0, 3.0, 4.0), "Ünï": (5.0, 0.0, 1.0),
                    GLOBAL_NAME: (15.0, 4 / 3, 7 / 3)}
    reserved = metrics.withColumn("channel", F.lit(GLOBAL_NAME))
    with pytest.raises(ValueError):
        files.write_channel_stats(engagement.channel_statistics(reserved), f"{tmp_out}/bad")
    spark.createDataFrame([("x\t1\t2\t3",), ("x\t4\t5\t6",)], "value string").write.text(
        f"{tmp_out}/twice")
    with pytest.raises(ValueError):
        files.read_channel_stats(spark, f"{tmp_out}/twice")


def _body(items):
    import json
    return json.dumps({"items": items})


def test_counters_and_latest_records(spark):
    # Invented video responses: absent, empty and zero counters, a refetch and a copy.
    first = _body([{"id": "v1", "snippet": {"title": "T1"},
                    "statistics": {"viewCount": "10", "likeCount": "", "dislikeCount": "0"}}])
    later = _body([{"id": "v1", "snippet": {"title": "T1b"},
                    "statistics": {"viewCount": "15", "likeCount": "3", "dislikeCount": "1",
                                   "commentCount": "2"}}])
    import datetime as dt
    t0, t1 = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 5)
    batches = spark.createDataFrame(
        [("c", 0, t0, t0, first), ("c", 0, t0, t0, first), ("c", 0, t1, t1, later)],
        "channel string, batch_no int, fetched_at timestamp, received_at timestamp, body string")
    records = {(r["fetched_at"], r["views"], r["likes"], r["dislikes"], r["comments"])
               for r in responses.videos_from_responses(batches).collect()}
    assert records == {(t0, 10, -1, 0, -1), (t1, 15, 3, 1, 2)}
    latest = responses.latest_video_snapshot(batches).collect()
    assert [(r["title"], r["views"]) for r in latest] == [("T1b", 15)]
    growth = responses.video_counter_growth(batches).collect()[0]
    assert (growth["views_delta"], growth["likes_delta"], growth["comments_delta"]) == (5, None, None)


def test_request_batches_of_fifty(spark):
    ids = [(ch, f"id{i:03d}") for ch, n in (("a", 49), ("b", 50), ("c", 51)) for i in range(n)]
    df = spark.createDataFrame(ids, "channel string, video_id string")
    got = {(r["channel"], r["batch"]): r["n_ids"] for r in responses.batch_ids(df).collect()}
    assert got == {("a", 0): 49, ("b", 0): 50, ("c", 0): 50, ("c", 1): 1}
    first = [r["ids"] for r in responses.batch_ids(df).where("channel = 'c' AND batch = 1").collect()]
    assert first == ["id050"]


def test_raw_text_files_and_sequence_file_round_trip(spark, tmp_out):
    import os

    folder = f"{tmp_out}/raw"
    os.makedirs(folder)
    # Invented collected files with CRLF endings and names needing escapes.
    with open(f"{folder}/a b+c.txt", "wb") as out:
        out.write(b"1 | 2 | 3 | 4 | first\r\n5 | 6 | 7 | 8 | x | y\r\n")
    with open(f"{folder}/007.2.txt", "wb") as out:
        out.write("9 | 9 | 0 | 9 | café\n".encode())
    lines = files.read_channel_text_files(spark, folder)
    got = sorted((r["file_name"], r["line"]) for r in lines.collect())
    assert got == [("007.2.txt", "9 | 9 | 0 | 9 | café"), ("a b+c.txt", "1 | 2 | 3 | 4 | first"),
                   ("a b+c.txt", "5 | 6 | 7 | 8 | x | y")]
    files.write_sequence_file(lines, f"{tmp_out}/seq")
    back = sorted((r["file_name"], r["line"]) for r in files.read_sequence_file(spark, f"{tmp_out}/seq").collect())
    assert back == got
    parsed = parsing.parse_video_lines(lines.withColumn("line_id", F.monotonically_increasing_id()))
    assert sorted(r["channel"] for r in parsed.collect()) == ["007", "a b+c", "a b+c"]
