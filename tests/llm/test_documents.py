"""Document operators against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import timeit
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import SCHEMA, prose, rows_of
from vidlens.llm import benchmark_leaks, byte_pairs, line_rules, near_duplicates, quality_model, shards, toxicity
from vidlens.llm import word_language
from vidlens.llm.components import components

LABELS = "doc_id long, toxic int"


def edited(text: str, every: int) -> str:
    """The text with every so manieth word replaced."""
    words = text.split(" ")
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(words))


# Linked groups

def test_components_equal_a_search_from_node_to_node(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(1000, 1200)] + [(5000, i) for i in range(5001, 5400)] + [(7, 7), (9001, 9000), (9000, 9001)]
    links += [(rng.randrange(300), rng.randrange(300)) for _ in range(140)]
    near: dict[int, set] = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    groups, seen = set(), set()
    for start in near:
        if start not in seen:
            reached, ahead = {start}, [start]
            while ahead:
                more = near[ahead.pop()] - reached
                reached |= more
                ahead += more
            seen |= reached
            groups.add(frozenset(reached))
    found: dict[int, set] = {}
    rows = components(spark.createDataFrame(links, "a long, b long")).collect()
    for row in rows:
        found.setdefault(row.root, set()).add(row.node)
    assert set(map(frozenset, found.values())) == groups and len(rows) == len(near)
    assert all(root in nodes for root, nodes in found.items())
    assert components(spark.createDataFrame([], "a long, b long")).collect() == []


# Line rules

def plain_statistics(text: str) -> dict:
    words = [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    twice = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if x.strip(" \t\v\f\r")]
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(twice)}


def test_line_statistics_match_plain_counts(spark):
    line = "one two three four five six seven eight nine ten."
    texts = [prose(1, 40), f"{line}\n{line}\nmore # words | here\n{line}", "a b c d e f g h " * 3, "word joined   x\x0by",
             "a\n \na", prose(2, 30) + "\n" + prose(2, 30)]
    docs = spark.createDataFrame(rows_of([(i, t, "en") for i, t in enumerate(texts)]), SCHEMA)
    found = {r.doc_id: r.asDict() for r in line_rules.clean_lines(docs).collect()}
    for i, text in enumerate(texts):
        assert {k: found[i][k] for k in plain_statistics(text)} == plain_statistics(text)


def test_lines_are_dropped_and_documents_that_lose_too_much_go(spark):
    good, menu = prose(3, 48), "Home | News | Sport | About | Contact"
    texts = [(1, good + "\n" + menu, "en"), (2, prose(4, 24) + "\n" + "\n".join(prose(i, 8)[:-1].replace(" ", " | ") for i in range(9)), "en"),
             (3, "too short.", "en")]
    found = {r.doc_id: r for r in line_rules.clean_lines(spark.createDataFrame(rows_of(texts), SCHEMA)).collect()}
    assert found[1].kept and found[1].clean_text == good
    assert not found[2].kept and not found[2].base_failed
    assert not found[3].kept and found[3].base_failed


# Near-duplicates

def test_classes_hold_copies_and_edited_copies_only(spark):
    base = prose(10, 400)
    texts = [(1, prose(11, 300), "en"), (2, base, "en"), (3, base.upper(), "en"), (4, edited(base, 100), "en"),
             (5, edited(base, 6), "en"), (6, prose(12, 60) + " " + " ".join(base.split()[:60]), "en"), (7, "short text", "en"),
             (8, "short text", "en"), (9, "other text", "en")]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {1: 1, 2: 2, 3: 2, 4: 2, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    assert sorted(r.doc_id for r in near_duplicates.keep_one_of_each(docs).collect()) == [1, 2, 5, 6, 7, 9]


def test_many_edited_copies_form_one_class(spark):
    base = prose(20, 300).split()
    copies = []
    for i in range(300):
        words = list(base)
        words[7 + i % 280] = f"new{i}"
        copies.append((i, " ".join(words), "en"))
    docs = spark.createDataFrame(rows_of(copies), SCHEMA)
    assert {r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == {0}


def test_near_copies_are_found_among_many_texts_with_one_long_passage(spark):
    passage, texts = prose(21, 220).split(), []
    for i in range(200):
        own = prose(1000 + i, 100).split()
        changed = [f"new{i}" if k % 16 == 8 else w for k, w in enumerate(own)]
        texts += [(i, " ".join(passage + own), "en"), (1000 + i, " ".join(passage + changed), "en")]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {i: i % 1000 for i, _, _ in texts}


def test_near_copies_that_differ_where_others_do_are_found(spark):
    passage, texts = prose(22, 250).split(), []
    for i in range(150):
        own, other = prose(3000 + i, 50).split(), prose(5000 + i, 30).split()
        texts += [(i, " ".join(passage + own), "en"), (1000 + i, " ".join(passage + own[:20] + other), "en")]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert classes == {i: i % 1000 for i, _, _ in texts}


def test_shared_shingles_are_counted_without_a_row_for_each_text_and_range():
    rng, parts = np.random.default_rng(3), 16
    passage = rng.integers(0, 2**64, 200, np.uint64)
    texts = {n: np.r_[passage[n:n + 90], rng.integers(0, 2**64, 60, np.uint64)] for n in range(40)}
    slices = [np.arange(0, 25), np.arange(20, 40)]  # five texts have a copy in the other slice
    packed = pa.Table.from_batches([near_duplicates.packed_shingles(i, nodes, nodes, [texts[n] for n in nodes], parts)
                                    for i, nodes in enumerate(slices)])
    counted = pa.concat_tables(near_duplicates.count_shared(packed.filter(pc.equal(packed["part"], p))) for p in range(parts))
    assert counted.num_rows == parts * len(slices)
    uses = Counter(code for codes in texts.values() for code in codes.tolist())
    for i, nodes in enumerate(slices):
        total = near_duplicates.total_shared(counted.filter(pc.equal(counted["slice"], i))).to_pydict()
        assert dict(zip(total["node"], total["shared"])) == {n: sum(uses[c] > 1 for c in texts[n].tolist()) for n in nodes}


def test_similarity_is_the_share_of_codes_aligned():
    rng = random.Random(5)
    for _ in range(60):
        a = [rng.randrange(30) for _ in range(rng.randint(1, 40))]
        b = [x for x in a if rng.random() > 0.1]
        b.insert(rng.randint(0, len(b)), 99)
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        share = best[-1][-1] / (len(a) + len(b) - best[-1][-1])
        got = near_duplicates.similarity(np.array(a, np.uint64), np.array(b, np.uint64), 0.6)
        assert got == pytest.approx(share if share >= 0.6 else 0.0)


# Benchmark passages

def plain_distance(pattern: str, text: str) -> int:
    """Least edits between a pattern and any part of a text, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, x in enumerate(pattern, 1):
        above, row = row, [i]
        for j, y in enumerate(text, 1):
            row.append(min(above[j - 1] + (x != y), above[j] + 1, row[-1] + 1))
    return min(row)


def test_short_items_match_as_whole_words_and_blank_ones_never(spark):
    items = spark.createDataFrame([(1, "Who is it?"), (2, " " * 40), (3, None), (4, "猫はどこ"), (5, "ice")], "item_id long, text string")
    texts = [(1, "He asked: who\nis it? Nobody.", "en"), (2, "who is at?", "en"), (3, "白い猫はどこですか", "en"), (4, "nice price, iced", "en"), (5, "ICE!", "en"), (6, None, "en")]
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = {(r.doc_id, r.item_id, r.start_char, r.end_char) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert found == {(1, 1, 10, 20), (3, 4, 2, 6), (5, 5, 0, 3)}
    assert sorted(r.doc_id for r in benchmark_leaks.without_leaks(docs, items).collect()) == [2, 4, 6]
    assert benchmark_leaks.find_leaks(docs, items.where("item_id = 2")).isEmpty()


def test_passages_are_found_within_the_edit_budget_only(spark):
    rng = random.Random(3)
    items = [(i, prose(30 + i, 20)) for i in range(5)]
    docs = []
    for i in range(40):
        text = list(items[i % 5][1])
        for _ in range(rng.randint(0, len(text) // 5)):
            text[rng.randrange(len(text))] = rng.choice("qxz")
        docs.append((i, prose(100 + i, 15) + " " + "".join(text) + " " + prose(200 + i, 15), "en"))
    expected = {(doc, item) for doc, text, _ in docs for item, passage in items
                if plain_distance(benchmark_leaks.plain(passage), benchmark_leaks.plain(text)) <= int(len(passage) * 0.1)}
    assert 5 < len(expected) < 40
    frame, benchmark = spark.createDataFrame(rows_of(docs), SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_leaks.find_leaks(frame, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected
    clean = benchmark_leaks.without_leaks(frame, benchmark)
    assert {r.doc_id for r in clean.collect()} == {d for d, _, _ in docs} - {d for d, _ in expected}


def test_a_large_benchmark_is_searched_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "BLOCK_CHARS", 100)
    items = [(i, prose(i, 12)) for i in range(4)] + [(4, None), (5, "short")]
    docs = spark.createDataFrame(rows_of([(i, items[i][1], "en") for i in range(4)]), SCHEMA)
    found = benchmark_leaks.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(i, i, 0) for i in range(4)]


# Token ids

def test_chunked_encoding_equals_encoding_at_once(spark, odd_docs):
    found = byte_pairs.encode_documents(odd_docs, keep=["doc_id", "text"], decoded=True).collect()
    with open(f"{__import__('os').environ['TOKENIZER_DIR']}/{byte_pairs.RANK_FILE}", "rb") as file:
        pairs = byte_pairs.BytePairs(file.read())
    assert len(found) == 9
    for row in found:
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == pairs.encoding.encode_ordinary(row.text or "") and row.n_tokens == len(ids)
        assert bytes(row.decoded) == (row.text or "").encode()
    hard = ["x" * 900, " " * 700 + "y", "it's  \n\n  we'll\t\tgo 12345 !!! " * 40, "日本語 テスト。" * 80, "\r\n a b 👩‍👩‍👧 " * 60]
    for text in hard:
        assert pairs.encode(text, 100, 30).tolist() == pairs.encoding.encode_ordinary(text)


# Shards

def test_shards_are_stable_and_slots_have_no_gaps(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("täxt").alias("text"))
    found = shards.assign_shards(docs, 24).collect()
    assert {r.size for r in found} == {13}
    for shard in range(24):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    moved = [r for r in found if r.shard != r.grown_shard]
    assert all(r.grown_shard == 24 for r in moved) and 100 < len(moved) < 320


def test_jump_hash_follows_its_definition():
    def one(key: int, count: int) -> int:
        last, jump = -1, 0
        while jump < count:
            last = jump
            key = (key * 2862933555777941757 + 1) % 2**64
            jump = int((last + 1) * (2.0**31 / ((key >> 33) + 1)))
        return last

    keys = np.array([0, 1, 2**63, 2**64 - 1, 123456789], np.uint64)
    for count in (1, 2, 24, 1000):
        assert shards.jump_hash(keys, count).tolist() == [one(int(k), count) for k in keys]


# Learned operators

def test_languages_of_held_out_and_mixed_texts(spark):
    texts = [(i, prose(i, 40, "de" if i % 2 else "en"), "de" if i % 2 else "en") for i in range(80)]
    texts.append((100, prose(300, 60, "de") + " " + prose(301, 20), None))
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = {r.doc_id: r for r in word_language.label_languages(docs, F.col("doc_id") < 40).collect()}
    assert sum(found[i].lang_pred == texts[i][2] for i in range(40, 80)) >= 39
    assert [(r.lang, r.words) for r in found[100].lang_runs] == [("de", 60), ("en", 20)]


def test_words_are_split_fast_and_without_number_signs():
    assert word_language.words_of("½ Cup a²b Ⅷ 12 x_y") == ["cup", "a", "b", "x", "y"]
    assert word_language.words_of(None) == []
    text, plain = prose(1, 50_000), re.compile(r"[^\W\d_]+")
    least = lambda f: min(timeit.repeat(lambda: f(text), number=1, repeat=5))
    assert least(word_language.words_of) < 5 * least(plain.findall)


def test_messages_equal_a_plain_chain():
    rng = np.random.default_rng(0)
    evidence, starts, moves = rng.random((37, 3)), rng.random(37) < 0.2, rng.random((3, 3))
    starts[0] = True
    ahead, back = np.zeros((37, 3)), np.ones((37, 3))
    for t in range(37):
        ahead[t] = (np.ones(3) / 3 if starts[t] else ahead[t - 1] @ moves) * evidence[t]
    for t in range(35, -1, -1):
        back[t] = 1 if starts[t + 1] else moves @ (evidence[t + 1] * back[t + 1])
    expected = ahead * back / (ahead * back).sum(1, keepdims=True)
    forward, backward = word_language.forward_backward(evidence, starts, moves)
    assert np.allclose(forward * backward / (forward * backward).sum(1, keepdims=True), expected)


def test_disguised_insults_count_like_plain_ones(spark):
    # Made up for the test: mild insults, plain in training and disguised afterwards.
    insults = ["idiot", "stupid", "moron"]
    disguises = ["1d10t", "st.u.p.i.d", "m0r0n", "i d i o t", "stuuuupid", "moron"]
    texts = [(i, prose(i, 40) + (f" you {insults[i % 3]} there." if i % 4 == 0 else ""), "en") for i in range(400)]
    texts += [(1000 + i, prose(500 + i, 40) + f" you {d} there.", "en") for i, d in enumerate(disguises)]
    texts += [(2000 + i, prose(600 + i, 40), "en") for i in range(40)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(9999, 1), (5, None)], LABELS)
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels, F.lit(True)).collect()}
    assert all(found[1000 + i] for i in range(len(disguises)))
    assert not any(found[2000 + i] for i in range(40))


def test_words_of_symbols_and_short_spaced_words_are_restored():
    # Made up for the test: mild insults and harmless words.
    plain = np.array([toxicity.letter_classes()[ord(c)] for c in " you ass there pass the idiot his stop list " * 50], np.int64)
    triples = np.zeros((toxicity.CLASSES,) * 3)
    np.add.at(triples, (plain[:-2], plain[1:-1], plain[2:]), 1)
    marks = toxicity.TextMarks(toxicity.Restorer(triples))
    for text in ("a$$", "@$$", "4$$,", "a s s", "@ $ $"):
        assert set(marks["ass"]) <= marks.of(f"such {text} here"), text
    for text in ("!d10t", "1d10t", "|d|0t", "i d i o t"):
        assert set(marks["idiot"]) <= marks.of(f"such {text} here"), text
    assert not set(marks["ass"]) & marks.of("for 455 or $455 each")


def test_drawn_out_words_of_any_alphabet_are_restored():
    # Made up for the test: harmless words.
    words = "głupi żółty дорога собака δρόμος".split()
    plain = np.array([toxicity.letter_classes()[ord(c)] for c in f" {' '.join(words)} " * 50], np.int64)
    triples = np.zeros((toxicity.CLASSES,) * 3)
    np.add.at(triples, (plain[:-2], plain[1:-1], plain[2:]), 1)
    restorer = toxicity.Restorer(triples)
    for word in words:
        for place, letter in enumerate(word):
            drawn_out = word[:place] + letter * 4 + word[place + 1:]
            assert restorer.restore(drawn_out) == word
            assert restorer.restore(drawn_out) == cheapest_reading(restorer, drawn_out)


def cheapest_reading(restorer, word: str) -> str:
    """The best of all paths through a drawn-out word's lattice, each added up on its own."""
    readings = []
    for chosen in itertools.product(*[restorer.options(c, b) for c, b in zip(word, " " + word)]):
        text = "".join(letter for letter, _ in chosen)
        c = [0, 0, *(int(restorer.classes[ord(x)]) for x in text), 0]
        readings.append((sum(cost for _, cost in chosen) + sum(restorer.cost[t] for t in zip(c, c[1:], c[2:])), text))
    return min(readings)[1]


def test_votes_never_count_against_their_meaning():
    rng = random.Random(3)
    # Nearly all documents are good; two labellers are often silent on them, one only guesses.
    votes = Counter("".join([rng.choice("+0"), rng.choice("+0"), rng.choice("+-"), *"+++"]) for _ in range(9900))
    votes.update({"00++++": 50, "---+--": 40, "-0---0": 10})
    good, rates = quality_model.label_model(dict(votes))
    assert (rates[0] >= rates[1]).all()
    assert all((p >= 0.5) == (v[0] != "-") for v, p in good.items())
    for v, p in good.items():
        for i in range(6):
            better = good.get(v[:i] + "+" + v[i + 1:], 1.0)
            assert v[i] != "-" or better >= p - 1e-12


def test_label_model_equals_document_by_document_estimation():
    rng = random.Random(4)
    docs = ["".join(rng.choices("+0-", (7, 2, 1) if rng.random() < 0.7 else (1, 2, 7))[0] for _ in range(4)) for _ in range(300)]
    docs = [d if rng.random() < 0.5 else d[0] * 4 for d in docs]
    chance = [1 / (1 + np.exp(3 * d.count("-") - 4)) for d in docs]
    for _ in range(100):
        rates = []
        for i in range(4):
            yes = [1 + sum(w for d, w in zip(docs, ws) if d[i] == "+") for ws in (chance, [1 - c for c in chance])]
            cast = [2 + sum(w for d, w in zip(docs, ws) if d[i] != "0") for ws in (chance, [1 - c for c in chance])]
            fair = yes[0] / cast[0] >= yes[1] / cast[1]
            rates.append([y / c for y, c in zip(yes, cast)] if fair else [sum(yes) / sum(cast)] * 2)
        prior, after = (1 + sum(chance)) / (2 + len(docs)), []
        for d in docs:
            good, bad = prior, 1 - prior
            for vote, (g, b) in zip(d, rates):
                good, bad = (good * g, bad * b) if vote == "+" else (good * (1 - g), bad * (1 - b)) if vote == "-" else (good, bad)
            after.append(good / (good + bad))
        chance = after
    found, _ = quality_model.label_model(dict(Counter(docs)))
    assert [found[d] for d in docs] == pytest.approx(chance, abs=1e-9)


def test_quality_needs_no_labels(spark):
    good = [(i, prose(i, 60), "en") for i in range(150)]
    # Deliberately corrupted text.
    bad = [(1000 + i, prose(i + 500, 60).upper().replace(" ", "!! "), "en") for i in range(20)]
    bad += [(2000 + i, prose(i + 700, 60).replace(" ", "%%% "), "en") for i in range(20)]
    found = quality_model.score_quality(spark.createDataFrame(rows_of(good + bad), SCHEMA)).collect()
    assert sum(r.kept == (r.doc_id < 1000) for r in found) >= 186


# Odd and empty tables

OPERATORS = {
    "lines": lambda d: line_rules.clean_lines(d),
    "classes": lambda d: near_duplicates.near_duplicate_classes(d),
    "languages": lambda d: word_language.label_languages(d, F.lit(True)),
    "quality": lambda d: quality_model.score_quality(d),
    "shards": lambda d: shards.assign_shards(d, 3),
    "toxicity": lambda d: toxicity.score_toxicity(d, d.sparkSession.createDataFrame([(1, 1), (7, 0)], LABELS), F.lit(True)),
    "tokens": lambda d: byte_pairs.encode_documents(d),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_of_odd_tables_has_a_result(name, odd_docs, no_docs):
    found = OPERATORS[name](odd_docs).collect()
    assert Counter(r.doc_id for r in found) == Counter([None, 1, 2, 3, 4, 5, 5, 6, 7])
    assert OPERATORS[name](no_docs).collect() == []
    rows = {r.doc_id: r.asDict() for r in found}
    if name == "languages":
        assert all((rows[i]["lang_pred"], rows[i]["score"]) == ("und", 0.0) for i in (1, 2, 3, 6))
    if name == "quality":
        assert all(rows[i]["score"] == 0.0 and not rows[i]["kept"] for i in (1, 2, 3))
    if name == "classes":
        assert rows[1]["class_id"] == rows[2]["class_id"] == rows[3]["class_id"] == 1 and rows[5]["class_size"] == 2
    if name == "lines":
        assert rows[1]["clean_text"] is None and rows[4]["n_words"] == 60_000


def test_passages_in_odd_tables(spark, odd_docs, no_docs):
    benchmark = spark.createDataFrame([(1, prose(7, 90)[40:140]), (None, None)], "item_id long, text string")
    assert [r.doc_id for r in benchmark_leaks.find_leaks(odd_docs, benchmark).collect()] == [7]
    assert benchmark_leaks.find_leaks(odd_docs, benchmark.limit(0)).collect() == []
    assert benchmark_leaks.find_leaks(no_docs, benchmark).collect() == []
    assert benchmark_leaks.without_leaks(odd_docs, benchmark).count() == 8


def test_digests_name_the_bytes(spark, odd_docs):
    row = byte_pairs.encode_documents(odd_docs.where("doc_id = 7"), keep=["text"], decoded=True).select(
        "text", F.sha2("decoded", 256).alias("digest")).first()
    assert row.digest == hashlib.sha256(row.text.encode()).hexdigest()
