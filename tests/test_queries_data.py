"""Queries over the stored tables checked by round trips, laws and brute force."""

from __future__ import annotations

import json
import math
import os
import shutil
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of_spark
from vidlens.operators import engagement
from vidlens.plans import queries as q
from vidlens.plans import reference_sql as sql
from vidlens.sources import files, tables
from vidlens.streaming import ingest as streams


def test_compacted_store_round_trip(spark, sf_dir):
    written = rows_of_spark(q.compact_channel_lines(spark, sf_dir), ["file_name", "line_no", "line"])
    back = rows_of_spark(q.read_compacted_lines(spark, sf_dir), ["file_name", "line_no", "line"])
    raw = tables.video_lines(spark, sf_dir).collect()
    assert len(written) == len(raw)
    assert Counter(written) == Counter(back)
    expected = Counter((r["file_name"], r["line_no"], r["line"][:-1] if r["line"].endswith("\r")
                        else r["line"]) for r in raw)
    assert Counter(written) == expected


def test_stats_report_reads_back_the_statistics(spark, sf_dir, duck):
    back = {r["name"]: (r["avg_views"], r["avg_comments"], r["avg_ratio"])
            for r in q.read_channel_stats(spark, sf_dir).collect()}
    want = {("GLOBALYOUTUBECHANNEL" if r[1] else r[0]): (r[3], r[4], r[5])
            for r in duck.sql(sql.CHANNEL_STATISTICS_SQL).fetchall()}
    assert back.keys() == want.keys()
    for name, values in want.items():
        assert back[name] == pytest.approx(values, rel=1e-12)


def test_title_folders_round_trip(spark, sf_dir):
    exported = Counter((r["scope"], r["channel"], r["title"])
                       for r in q.above_average_title_export(spark, sf_dir).collect())
    back = Counter((r["scope"], r["channel"], r["title"])
                   for r in q.read_selected_titles(spark, sf_dir).collect())
    assert exported == back
    assert {s for s, _, _ in exported} <= {"Channel", "Global"}


def test_vectors_follow_laws_and_round_trip(spark, sf_dir, duck):
    vectors = {r["channel"]: r["vector"] for r in q.channel_vectors(spark, sf_dir).collect()}
    size = len(duck.sql(sql.VOCABULARY_SQL).fetchall())
    sums = dict(duck.sql(sql.CHANNEL_VECTOR_SUMS_SQL).fetchall())
    assert vectors.keys() == sums.keys()
    for channel, vector in vectors.items():
        assert len(vector) == size
        assert sum(vector) == sums[channel]
    counts = {(c, w): n for c, w, n in duck.sql(sql.CHANNEL_WORD_COUNTS_SQL).fetchall()}
    dims = dict(duck.sql(sql.INDEX_VOCABULARY_SQL).fetchall())
    for (channel, word), n in list(counts.items())[:500]:
        assert vectors[channel][dims[word]] == n
    back = {r["channel"]: r["vector"] for r in q.read_channel_vectors(spark, sf_dir).collect()}
    assert back == vectors


def test_running_total_vectors_end_with_corpus_totals(spark, sf_dir, duck):
    vectors = {r["channel"]: r["vector"]
               for r in q.cumulative_channel_vectors_as_coded(spark, sf_dir).collect()}
    last = max(vectors, key=lambda name: name.encode())
    totals = Counter()
    for _, word, n in duck.sql(sql.CHANNEL_WORD_COUNTS_SQL).fetchall():
        totals[word] += n
    dims = dict(duck.sql(sql.INDEX_VOCABULARY_SQL).fetchall())
    assert all(vectors[last][dims[w]] == n for w, n in totals.items())


def test_channel_files_round_trip(spark, sf_dir):
    cols = ["channel", "views", "likes", "dislikes", "comments", "title"]
    back = rows_of_spark(q.export_channel_files(spark, sf_dir), cols)
    parsed = rows_of_spark(q.parse_video_lines(spark, sf_dir), cols)
    assert Counter(back) == Counter(parsed)


def test_score_log_keeps_every_run(spark, sf_dir):
    log = Counter((r["k"], r["avg_sq_distance"]) for r in q.score_log_append(spark, sf_dir).collect())
    assert log and all(n == 2 for n in log.values())
    assert len({k for k, _ in log}) == len(log)


def test_assignment_reads_prune_partitions(spark, tmp_out):
    history = spark.createDataFrame([(2, 1, "a", 0), (2, 2, "a", 1), (3, 1, "007", 2)],
                                    "k int, iteration int, channel string, cluster int")
    files.write_assignments(history, tmp_out)
    picked = files.read_assignments(spark, tmp_out, k=3, iteration=1)
    assert [(r["channel"], r["cluster"]) for r in picked.collect()] == [("007", 2)]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "k#" in plan.split("PartitionFilters")[1][:200]


def _dense(spark, sf_dir):
    rows = q.channel_vectors(spark, sf_dir).collect()
    names = [r["channel"] for r in rows]
    return names, np.array([r["vector"] for r in rows])


def test_top_similar_channels_match_brute_force(spark, sf_dir):
    names, x = _dense(spark, sf_dir)
    keep = x.sum(axis=1) > 0
    names = [n for n, k in zip(names, keep) if k]
    x = x[keep]
    norms = np.linalg.norm(x, axis=1)
    cos = (x @ x.T) / np.outer(norms, norms)
    got = {}
    for r in q.similar_channels_topk(spark, sf_dir).collect():
        got.setdefault(r["channel"], []).append((r["rank"], r["other_channel"], r["cosine"]))
    for i, name in enumerate(names):
        others = sorted(((-round(cos[i, j], 12), names[j].encode(), j) for j in range(len(names)) if j != i))
        want = [(rank + 1, names[j]) for rank, (_, _, j) in enumerate(others[:5])]
        have = sorted(got[name])
        assert [(r, o) for r, o, _ in have] == want
        assert all(abs(c - cos[i, names.index(o)]) < 1e-9 for _, o, c in have)


def test_similar_pairs_have_recall_and_exact_cosines(spark, sf_dir):
    names, x = _dense(spark, sf_dir)
    keep = x.sum(axis=1) > 0
    names = [n for n, k in zip(names, keep) if k]
    x = x[keep]
    norms = np.linalg.norm(x, axis=1)
    cos = (x @ x.T) / np.outer(norms, norms)
    truth = {(a, b) for i, a in enumerate(names) for j, b in enumerate(names)
             if a < b and cos[i, j] >= 0.8}
    got = {(r["channel_a"], r["channel_b"]): r["cosine"]
           for r in q.approx_similar_channels(spark, sf_dir).collect()}
    assert len(truth & set(got)) >= 0.9 * len(truth)
    for (a, b), c in got.items():
        exact = cos[names.index(a), names.index(b)]
        assert a < b and exact >= 0.8 - 1e-9 and abs(c - exact) < 1e-9


def _fixed_point(x: np.ndarray, labels: np.ndarray, tol: float = 1e-9) -> bool:
    clusters = sorted(set(labels))
    centres = {c: x[labels == c].mean(axis=0) for c in clusters}
    for i, row in enumerate(x):
        own = ((row - centres[labels[i]]) ** 2).sum()
        best = min(((row - centres[c]) ** 2).sum() for c in clusters)
        if own > best + tol * max(abs(best), 1.0):
            return False
    return True


def test_kmeans_reaches_a_fixed_point(spark, sf_dir):
    names, x = _dense(spark, sf_dir)
    rows = {r["channel"]: r for r in q.kmeans(spark, sf_dir).collect()}
    labels = np.array([rows[n]["cluster"] for n in names])
    assert _fixed_point(x, labels)
    score = q.clustering_score(spark, sf_dir).collect()[0]
    assert score["avg_sq_distance"] == pytest.approx(np.mean([rows[n]["d2"] for n in names]))


def test_sweep_export_is_a_fixed_point_for_every_k(spark, sf_dir):
    names, x = _dense(spark, sf_dir)
    rows = q.kmeans_sweep_export(spark, sf_dir).collect()
    by_k = {}
    for r in rows:
        by_k.setdefault(r["k"], {})[r["channel"]] = (r["cluster"], r["avg_sq_distance"])
    assert sorted(by_k) == list(range(2, len(names) - 1))
    for k, assigned in by_k.items():
        labels = np.array([assigned[n][0] for n in names])
        assert set(labels) <= set(range(k))
        assert _fixed_point(x, labels)
        centres = {c: x[labels == c].mean(axis=0) for c in set(labels)}
        score = np.mean([((x[i] - centres[labels[i]]) ** 2).sum() for i in range(len(names))])
        assert {round(v[1], 6) for v in assigned.values()} == {round(score, 6)}


def test_approximations_stay_within_bounds(spark, sf_dir, duck):
    words = duck.sql(sql.TITLE_WORDS_SQL).fetchall()
    exact = Counter()
    for channel, word in {(w[1], w[3]) for w in words}:
        exact[channel] += 1
    exact[None] = len({w[3] for w in words})
    approx = {r["channel"]: r["approx_words"] for r in q.approx_vocabulary_size(spark, sf_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - n) <= 0.05 * n for c, n in exact.items())

    views = {}
    for row in duck.sql(sql.PARSED_VIDEOS_SQL).fetchall():
        if row[2] >= 0:
            views.setdefault(row[1], []).append(row[2])
    for r in q.approx_view_quantiles(spark, sf_dir).collect():
        values = sorted(views[r["channel"]])
        n = len(values)
        assert r["n_videos"] == n
        for quantile, got in ((0.5, r["p50_views"]), (0.9, r["p90_views"])):
            target = math.ceil(quantile * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks)

    ids = Counter(c for c, _ in duck.sql(sql.DISTINCT_VIDEO_IDS_SQL).fetchall())
    for r in q.approx_distinct_video_ids(spark, sf_dir).collect():
        assert abs(r["approx_ids"] - ids[r["channel"]]) <= 0.05 * ids[r["channel"]]


def _bodies(spark, sf_dir, name):
    return [r.asDict() for r in tables.read_table(spark, sf_dir, name).collect()]


def test_response_problem_counts_by_brute_force(spark, sf_dir):
    want = Counter()
    for name in ("channel_responses", "playlist_pages", "video_batches"):
        rows = _bodies(spark, sf_dir, name)
        keyed = Counter(tuple(sorted((k, str(v)) for k, v in r.items())) for r in rows)
        want[(name, "stored_twice")] = sum(c - 1 for c in keyed.values())
        for r in rows:
            if r["body"] is None:
                want[(name, "null_body")] += 1
                continue
            body = json.loads(r["body"])
            items = body.get("items")
            if items == []:
                want[(name, "empty_items")] += 1
            if name == "channel_responses" and items and "videoCount" not in (items[0].get("statistics") or {}):
                want[(name, "no_video_count")] += 1
            if name == "video_batches":
                for item in items or []:
                    stats = item.get("statistics") or {}
                    for field in ("viewCount", "likeCount", "dislikeCount", "commentCount"):
                        if field not in stats or stats[field] is None:
                            want[(name, "absent_counter")] += 1
                        elif stats[field] == "":
                            want[(name, "empty_counter")] += 1
    want = {k: v for k, v in want.items() if v > 0}
    got = {(r["table_name"], r["problem"]): r["n"] for r in q.response_problem_counts(spark, sf_dir).collect()}
    assert got == want


def test_incomplete_collections_by_brute_force(spark, odd_dir):
    uploads = {r["channel"]: r for r in q.channel_uploads(spark, odd_dir).collect()}
    pages = _bodies(spark, odd_dir, "playlist_pages")
    listed, tokens, nexts = {}, {}, {}
    for p in pages:
        body = json.loads(p["body"])
        for item in body.get("items") or []:
            vid = ((item.get("snippet") or {}).get("resourceId") or {}).get("videoId")
            if vid is not None:
                listed.setdefault(p["channel"], set()).add(vid)
        if p["page_token"] is not None:
            tokens.setdefault(p["channel"], set()).add(p["page_token"])
        if body.get("nextPageToken"):
            nexts.setdefault(p["channel"], set()).add(body["nextPageToken"])
    returned = Counter(r["channel"] for r in q.latest_video_snapshot(spark, odd_dir).collect())
    want = {c: (u["video_count"], len(listed.get(c, ())), returned.get(c, 0),
                bool(nexts.get(c, set()) - tokens.get(c, set())))
            for c, u in uploads.items() if u["playlist_id"] is not None}
    got = {r["channel"]: (r["expected"], r["listed"], r["returned"], r["missing_page"])
           for r in q.incomplete_collections(spark, odd_dir).collect()}
    assert got == want


def test_case_collisions_and_refresh_delta_by_brute_force(spark, odd_dir):
    names = {r["channel"] for r in q.read_manifest(spark, odd_dir).collect()}
    names |= {r["file_name"].split(".")[0] for r in tables.video_lines(spark, odd_dir).collect()}
    names |= {r["channel"] for r in tables.channel_responses(spark, odd_dir).collect()}
    groups = {}
    for name in names:
        groups.setdefault(name.lower(), set()).add(name)
    want = {k: sorted(v, key=str.encode) for k, v in groups.items() if len(v) > 1}
    got = {r["folded"]: r["names"] for r in q.case_colliding_channels(spark, odd_dir).collect()}
    assert got == want

    old = [r for r in q.parse_video_lines(spark, odd_dir).collect()]
    new = [r for r in q.ingest_stored_responses(spark, odd_dir).collect() if r["source"] == "responses"]
    old_by, new_by = {}, {}
    for r in old:
        old_by.setdefault(r["channel"], []).append(r)
    for r in new:
        new_by.setdefault(r["channel"], []).append(r)
    want_delta = {}
    for c in old_by.keys() & new_by.keys():
        ot = Counter(r["title"] for r in old_by[c])
        nt = Counter(r["title"] for r in new_by[c])
        want_delta[c] = (len(old_by[c]), len(new_by[c]), sum(r["views"] for r in old_by[c]),
                         sum(r["views"] for r in new_by[c]), sum((nt - ot).values()),
                         sum((ot - nt).values()))
    got_delta = {r["channel"]: (r["n_old"], r["n_new"], r["views_old"], r["views_new"],
                                r["titles_added"], r["titles_removed"])
                 for r in q.channel_refresh_delta(spark, odd_dir).collect()}
    assert got_delta == want_delta


def test_streams_survive_a_restart(spark, sf_dir, tmp_out):
    batches = tables.read_table(spark, sf_dir, "video_batches")
    ordered = batches.orderBy("received_at").collect()
    inbox = f"{tmp_out}/inbox"
    half = len(ordered) // 2
    schema = batches.schema

    def drop_files(rows, part):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_out}/staging{part}")
        for path in spark.read.parquet(f"{tmp_out}/staging{part}").inputFiles():
            shutil.copy(path.replace("file://", ""), f"{inbox}/part{part}.parquet")

    os.makedirs(inbox)
    drop_files(ordered[:half], 1)
    stream = streams.read_video_batches_stream(spark, inbox, files_per_trigger=1)
    streams.video_upserts(stream, f"{tmp_out}/videos", f"{tmp_out}/ck1").awaitTermination()
    drop_files(ordered[half:], 2)
    drop_files(ordered[half:half + 5], 3)  # made-up replay: a few rows stored a second time
    stream = streams.read_video_batches_stream(spark, inbox, files_per_trigger=1)
    streams.video_upserts(stream, f"{tmp_out}/videos", f"{tmp_out}/ck1").awaitTermination()

    cols = ["channel", "video_id", "fetched_at", "title", "views", "likes", "dislikes", "comments"]
    assert_same_rows(rows_of_spark(streams.read_upserted_videos(spark, f"{tmp_out}/videos"), cols),
                     rows_of_spark(q.latest_video_snapshot(spark, sf_dir), cols))
    snapshot = q.latest_video_snapshot(spark, sf_dir)
    metrics = snapshot.select("channel", "views", "comments",
                              engagement.ratio(F.col("likes"), F.col("dislikes")).alias("ratio"))
    avg_cols = ["channel", "n_videos", "avg_views", "avg_comments", "avg_ratio"]
    assert_same_rows(rows_of_spark(streams.read_channel_averages(spark, f"{tmp_out}/videos"), avg_cols),
                     rows_of_spark(engagement.channel_averages(metrics), avg_cols))


def test_streamed_words_equal_batch_words(spark, sf_dir):
    cols = ["word", "first_fetched_at", "first_channel", "n_videos"]
    videos = q.videos_from_responses(spark, sf_dir)
    assert_same_rows(rows_of_spark(streams.first_seen_words(spark, sf_dir), cols),
                     rows_of_spark(streams.word_first_sightings(videos), cols))


def test_hourly_volume_counts_every_record_once(spark, sf_dir):
    volume = streams.hourly_fetch_volume(spark, sf_dir).collect()
    records = q.videos_from_responses(spark, sf_dir).select("channel", "video_id", "fetched_at").distinct()
    hours = records.groupBy("channel", F.date_trunc("hour", "fetched_at").alias("hour")).count().collect()
    assert {(r.channel, r.window_start): r.n_records for r in volume} == {(r.channel, r.hour): r["count"] for r in hours}


def test_streams_read_tables_of_several_files(spark, sf_dir, tmp_out):
    batches = tables.read_table(spark, sf_dir, "video_batches")
    batches.repartition(3, "channel").write.parquet(f"{tmp_out}/video_batches.parquet")
    cols = ["channel", "window_start", "window_end", "n_records"]
    assert_same_rows(rows_of_spark(streams.hourly_fetch_volume(spark, tmp_out), cols),
                     rows_of_spark(streams.hourly_fetch_volume(spark, sf_dir), cols))
    assert streams.streaming_video_ingest(spark, tmp_out).count() == q.latest_video_snapshot(spark, sf_dir).count() > 0
