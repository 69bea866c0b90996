"""Category reports, new titles, viewers' recommendations and refreshed clusters against plain computations."""

from __future__ import annotations

import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from vidlens.operators.categories import categorised_entries
from vidlens.plans import queries as q
from vidlens.plans import reference_sql as sql


@pytest.mark.parametrize("data", ["sf", "odd"])
def test_category_report_equals_sql(spark, request, data):
    folder, con = (request.getfixturevalue(n) for n in (("sf_dir", "duck") if data == "sf" else ("odd_dir", "duck_odd")))
    found = q.category_report(spark, folder)
    assert_same_rows(rows_of_spark(found, found.columns), rows_of_duck(con, sql.CATEGORY_REPORT_SQL, found.columns), 4)


def test_headings_reach_over_blocks_of_lines(spark):
    lines = [(1, "a,r"), (2, " ## Music "), (3, "b,r"), (4, "# note, with a comma"), (5, "#"), (200_000, "c,r"), (200_001, "#Art"),
             (400_000, "d,r"), (400_001, None)]
    found = categorised_entries(spark.createDataFrame(lines, "line_id long, line string")).collect()
    assert {r.channel: r.category for r in found} == {"a": "", "b": "Music", "c": "Music", "d": "Art"}


def _plain_suggestions(good: list[tuple], used: set[tuple]) -> dict[tuple, float]:
    """Log chance of every possible new title, by trying all word sequences."""
    steps = Counter(s for t in good for s in zip((None, *t), (*t, None)))
    starts = Counter()
    for (a, _), n in steps.items():
        starts[a] += n
    length = sorted(map(len, good))[(len(good) - 1) // 2]
    out = {}
    for t in itertools.product({w for g in good for w in g}, repeat=length):
        path = list(zip((None, *t), (*t, None)))
        if all(s in steps for s in path) and all(a != b for a, b in path) and t not in used:
            out[t] = sum(math.log(steps[s] / starts[s[0]]) for s in path)
    return out


def test_viewers_get_titles_close_to_their_history(spark, sf_dir):
    videos = {r.line_id: r for r in q.parse_video_lines(spark, sf_dir).collect()}
    words = defaultdict(Counter)
    for r in q.title_words(spark, sf_dir).collect():
        words[r.line_id][r.word] += 1
    channels = defaultdict(Counter)
    for line, counts in words.items():
        channels[videos[line].channel].update(counts)
    selected = [videos[r.line_id] for r in q.above_channel_average(spark, sf_dir).collect()]
    ids = sorted(videos)
    views = {1: ids[:3], 2: ids[40:41], 3: [s.line_id for s in selected[:30]], 4: [-5]}  # -5: no such video
    history = [(u, i) for u, seen in views.items() for i in seen] + [(1, ids[0]), (None, ids[1])]
    found = q.recommend_for_viewers(spark, sf_dir, spark.createDataFrame(history, "user_id long, line_id long")).collect()
    norm = lambda c: math.sqrt(sum(n * n for n in c.values()))
    want = set()
    for user, seen in views.items():
        profile = sum((words[i] for i in seen if i in videos), Counter())
        cosines = {c: round(sum(n * v[w] for w, n in profile.items()) / (norm(profile) * norm(v)), 12) for c, v in channels.items() if profile}
        close = sorted((c for c in cosines if cosines[c] > 0), key=lambda c: (-cosines[c], c.encode()))[:5]
        known = {(videos[i].channel, videos[i].title) for i in seen if i in videos}
        rank = 0
        for v in sorted((s for s in selected if s.channel in close), key=lambda v: (-v.views, v.line_id)):
            if (v.channel, v.title) not in known and rank < 10:
                known.add((v.channel, v.title))
                rank += 1
                want.add((user, rank, v.channel, v.line_id, v.title, v.views))
    assert {tuple(r) for r in found} == want and len(found) == len(want)


def test_refreshed_clusters_start_from_earlier_centres(spark, odd_dir, tmp_out):
    names = sorted((r.channel for r in q.channel_averages(spark, odd_dir).collect()), key=str.encode)[:3]
    first = {r.channel: r for r in q.refresh_channel_clusters(spark, odd_dir, names[::-1], out_path=f"{tmp_out}/centres").collect()}
    old = {r.channel: r.cluster for r in q.kmeans(spark, odd_dir, names).collect()}
    assert {c: r.old_cluster for c, r in first.items() if r.old_cluster is not None} == old
    assert {c for c, r in first.items() if r.is_seed} == set(names)
    assert {c for c, r in first.items() if r.new_cluster is not None} == {
        r.channel for r in q.ingest_stored_responses(spark, odd_dir).select("channel").distinct().collect()}
    # The kept centres are final: another run from them moves no channel.
    again = {r.channel: r for r in q.refresh_channel_clusters(spark, odd_dir, start_path=f"{tmp_out}/centres").collect()}
    assert {c: r.new_cluster for c, r in again.items()} == {c: r.new_cluster for c, r in first.items()}
