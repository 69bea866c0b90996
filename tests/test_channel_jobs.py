"""Jobs over channel files, recommendations and the chance of success, against plain computations."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from urllib.parse import unquote

import numpy as np

from vidlens.operators import similarity, success
from vidlens.plans import jobs
from vidlens.plans import queries as q
from vidlens.sources import files


def test_recommended_titles_by_plain_sorting(spark, sf_dir):
    similar = defaultdict(list)
    for r in q.similar_channels_topk(spark, sf_dir).collect():
        if r.cosine > 0:
            similar[r.channel].append(r.other_channel)
    views = {r.line_id: r.views for r in q.video_metrics(spark, sf_dir).collect()}
    selected = [(-views[r.line_id], r.line_id, r.channel, r.title) for r in q.above_channel_average(spark, sf_dir).collect()]
    want = set()
    for channel, others in similar.items():
        seen = []
        for minus, line_id, other, title in sorted(selected):
            if other in others and (other, title) not in seen and len(seen) < 10:
                seen.append((other, title))
                want.add((channel, len(seen), other, line_id, title, -minus))
    assert {tuple(r) for r in q.recommend_titles(spark, sf_dir).collect()} == want


def test_repeated_titles_are_recommended_once(spark):
    similar = spark.createDataFrame([("me", "a", 0.5), ("me", "b", 0.0)], "channel string, other_channel string, cosine double")
    selected = spark.createDataFrame([("a", 3, "x", 9), ("a", 2, "x", 9), ("a", 1, "X", 9), ("b", 4, "y", 99)],
                                     "channel string, line_id long, title string, views long")
    found = similarity.recommended_titles(similar, selected).orderBy("rank").collect()
    assert [(r.line_id, r.title) for r in found] == [(1, "X"), (2, "x")]


def test_a_deciding_word_is_found_and_chance_is_not(spark, tmp_out):
    rng = random.Random(5)
    words = [f"word{i}" for i in range(400)]
    rows = []
    for i in range(1500):  # invented titles: "magic" alone decides the first outcome, nothing the second
        chosen = rng.sample(words, 5) + (["Magic!"] if rng.random() < 0.07 else [])
        rows.append((i, "c", " ".join(chosen), "Magic!" in chosen, rng.random() < 0.05))
    titles = spark.createDataFrame(rows, "line_id long, channel string, title string, decided boolean, chance boolean")
    found = success.cross_scores(titles.selectExpr("line_id", "channel", "title", "decided succeeded"), f"{tmp_out}/m").collect()
    good, bad = [np.array([r.score for r in found if r.succeeded == s]) for s in (True, False)]
    assert (good[:, None] > bad).mean() >= 0.95
    new = success.score_new_titles(spark.createDataFrame([("magic",), ("",), ("word1",)], "title string"), f"{tmp_out}/m")
    scores = {r.title: r.score for r in new.collect()}
    assert scores["magic"] > scores["word1"] and 0 <= scores[""] <= 1
    found = success.cross_scores(titles.selectExpr("line_id", "channel", "title", "chance succeeded"), f"{tmp_out}/n").collect()
    share = np.mean([r.succeeded for r in found])
    loss = -np.mean([np.log(r.score if r.succeeded else 1 - r.score) for r in found])
    assert loss <= 1.02 * -(share * np.log(share) + (1 - share) * np.log(1 - share))


def test_collection_resumes_without_touching_loaded_channels(spark, sf_dir, tmp_out):
    store = f"{tmp_out}/store"
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    columns = ["channel", "views", "likes", "dislikes", "comments", "title"]
    first = rows(q.resume_channel_collection(spark, sf_dir, store))
    on_file = rows(q.parse_video_lines(spark, sf_dir).select(*columns))
    listed = {r.channel for r in q.read_manifest(spark, sf_dir).collect()} - {key[0] for key in on_file}
    collected = q.ingest_stored_responses(spark, sf_dir).where("source = 'responses'").select(*columns)
    assert first == on_file + Counter({key: n for key, n in rows(collected).items() if key[0] in listed})
    written = {path: os.path.getmtime(path) for path in spark.read.text(store).inputFiles()
               for path in [unquote(path.removeprefix("file://"))]}
    assert rows(q.resume_channel_collection(spark, sf_dir, store)) == first
    assert all(os.path.getmtime(path) == time for path, time in written.items())


def test_folder_analysis_matches_the_single_queries(spark, tmp_out):
    os.makedirs(f"{tmp_out}/raw")
    names = ["b c+d", "A", "a", "007", "é"]
    for i, name in enumerate(names):  # invented channels
        with open(f"{tmp_out}/raw/{name}.txt", "w", newline="") as out:
            out.write(f"{i} | 1 | 1 | 2 | Cats cats dogs\r\n90 | 9 | 1 | 9 | Word{i % 2} birds | fly\nbroken line\n")
    for runs in (1, 2):
        found = {r.channel: r for r in jobs.analyse_channel_folder(spark, f"{tmp_out}/raw", f"{tmp_out}/out", 2, ["é", "A"]).collect()}
        assert sorted(found) == sorted(names)
        assert all((r.n_videos, r.n_selected, r.n_words) == (2, 1, 5) for r in found.values())
        # Channels with an even place hold "Word0", as "b c+d", "a" and "é" do; the others "Word1".
        assert {name: r.cluster for name, r in found.items()} == {"A": 0, "007": 0, "b c+d": 1, "a": 1, "é": 1}
        assert {name for name, r in found.items() if r.is_seed} == {"A", "é"}
        assert Counter(r.k for r in files.read_scores(spark, f"{tmp_out}/out/scores").collect()) == {2: runs, 3: runs}
    assert files.read_compacted_lines(spark, f"{tmp_out}/out/lines").count() == 15
    assert {r.k for r in files.read_assignments(spark, f"{tmp_out}/out/assignments").collect()} == {2, 3}
