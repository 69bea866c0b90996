"""Ranked search, web archives and whitening against plain computations on invented rows."""

from __future__ import annotations

import gzip
import hashlib
import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests.llm.conftest import SCHEMA, prose, rows_of
from vidlens.llm import ranked_search, web_archives, whitening

# Ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text: str | None) -> list[str]:
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_ranking(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    """Every document scored for every item."""
    counted = [(doc, Counter(plain_terms(text))) for doc, text, _ in docs if plain_terms(text)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, c in counted:
            length = 50 + 50 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * length))
                        for t in set(plain_terms(text)) if c[t])
            scores += [(-score, doc is None, doc)] * (score > 0)
        found |= {(item, i + 1, doc, -score) for i, (score, _, doc) in enumerate(sorted(scores, key=lambda s: (s[0], s[1], s[2] or 0))[:top])}
    return found


def test_ranking_equals_scores_of_all_documents(spark):
    texts = [(i, prose(i % 700, 5 + i % 60), "en") for i in range(900)]
    texts += [(None, prose(3, 30), "en"), (1000, None, "en"), (1001, " \n!", "en"), (1002, "É über-ÉTÉ é 2024\x85x", "en"), (5, prose(5, 10), "en"),
              (1003, prose(9, 20_000), "en")]
    items = [(1, prose(1, 12)), (2, prose(650, 40)), (3, "über 2024 É"), (4, None), (5, "..."), (6, "unseen words only"), (1, prose(1, 12))]
    found = ranked_search.search_documents(spark.createDataFrame(rows_of(texts), SCHEMA), spark.createDataFrame(items, "item_id long, text string"), top=20)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_ranking(texts, items[:-1], 20)


def test_search_of_nothing_is_empty(spark, no_docs, odd_docs):
    items = spark.createDataFrame([(1, "the thing")], "item_id long, text string")
    assert ranked_search.search_documents(no_docs, items).isEmpty()
    assert ranked_search.search_documents(odd_docs, items.where("false")).isEmpty()


def test_no_score_exceeds_the_bound_of_its_nodes():
    rng = np.random.default_rng(2)
    sizes = rng.integers(0, 9, 700)
    rows = ranked_search.Rows(np.arange(700), np.r_[0, np.cumsum(sizes)], np.concatenate([rng.choice(40, s, False) for s in sizes]),
                              rng.integers(1, 10**6, sizes.sum()))
    tree, item = ranked_search.BallTree(rows, 40), rng.integers(0, 9000, 40)
    bounds = tree.bounds(item[None].astype(float))[0]

    def below(node: int) -> int:
        worst = int(tree.leaves[node].products(item).max()) if node in tree.leaves else max(map(below, tree.children[node]))
        assert worst <= bounds[node]
        return worst

    assert below(0) == rows.products(item).max() and sum(len(leaf.ids) for leaf in tree.leaves.values()) == 700


# Web archives

PAGES = "page_id long, url string, html string, file string, shard string"


def page_rows() -> list[tuple]:
    """Copies, short copies, nulls, a repeated row and a url with a line break."""
    shared, short = f"<p>{prose(1, 60)}</p>", "<p>é</p>"
    rows = [(i, f"http://a.example/{i}", f"<p>{prose(i, 80)}</p>", "f", "s") for i in range(10, 300)]
    rows += [(i, "http://b.example/", shared, "f", "s") for i in (7, 3, 900, None)] + [(i, None, short, "f", "s") for i in (4, 5)]
    return rows + [(6, "http://c.example/a\r\nb ü", None, "f", "s"), (8, "u", "", "f", "s"), (3, "http://b.example/", shared, "f", "s")]


def test_archives_give_back_every_page(spark, tmp_out, monkeypatch):
    monkeypatch.setattr(web_archives, "SHARD_UNIT", 10_000)
    pages = spark.createDataFrame(page_rows(), PAGES)
    manifest = web_archives.write_archives(pages, f"{tmp_out}/one", file_bytes=6_000)
    assert manifest.select("shard").distinct().count() > 2 and manifest.count() > manifest.select("shard").distinct().count()
    found = web_archives.read_archives(spark, f"{tmp_out}/one").collect()
    wanted = Counter()
    for page, _, html, *_ in page_rows():
        payload = (html or "").encode()
        again = prose(1, 60) in (html or "") and page != 3
        wanted[page, None if again else payload, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 3 if again else None] += 1
    assert Counter((r.page_id, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                   for r in found) == wanted
    # Rows in another order and number of partitions give the same files.
    web_archives.write_archives(pages.orderBy("html").repartition(5), f"{tmp_out}/two", file_bytes=6_000)
    files = [{p.name: p.read_bytes() for p in Path(tmp_out, n).glob("*.warc.gz")} for n in ("one", "two")]
    assert files[0] == files[1] and len(files[0]) == manifest.count() and not Path(tmp_out, "one", "_writing").exists()
    assert all(gzip.decompress(data).startswith(b"WARC/1.1\r\n") for data in files[0].values())
    with pytest.raises(FileExistsError):
        web_archives.write_archives(pages, f"{tmp_out}/one")


def test_archives_of_no_pages_are_empty(spark, tmp_out):
    assert web_archives.write_archives(spark.createDataFrame([], PAGES), f"{tmp_out}/none").isEmpty()
    assert web_archives.read_archives(spark, f"{tmp_out}/none").isEmpty()


# Whitening

VECTORS = "vec_id long, embedding array<float>, n string"


def test_whitened_vectors_equal_those_of_the_full_covariance(spark):
    rng = np.random.default_rng(4)
    made = (rng.standard_normal((400, 12)) * np.linspace(0.2, 1, 12)).astype(np.float32)
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(made)] + [(5, [float(c) for c in made[5]], "x")] * 3
    odd = [(900, None, "x"), (901, [float("nan")] * 12, "x"), (902, [None] * 12, "x"), (903, [float("inf")] + [0.0] * 11, "x")]
    short = [(None, [0.5, 0.25], "x")]
    found = whitening.whiten(spark.createDataFrame(rows + odd + short, VECTORS)).toPandas()
    x = np.array([np.floor(np.pad(np.float64(v), (0, 12 - len(v))) * 256) for _, v, _ in rows + short])
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fit))
    assert len(found) == 4 * len(x) and set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-12
    for i in range(4):
        own = found[found["component"] == i + 1].set_index("vec_id").sort_index()
        expected = {k: (v - fit.mean(axis=0)) @ axes[:, -1 - i] / np.sqrt(values[-1 - i]) for (k, *_), v in zip(rows + short, x)}
        sign = np.sign(own["whitened"].loc[7] * expected[7])
        assert np.allclose(own["explained"], values[-1 - i] / values.sum(), rtol=1e-12)
        assert all(abs(sign * w - expected[None if np.isnan(k) else int(k)]) < 1e-9 for k, w in own["whitened"].items())
    deviation = {int(v) for v in ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)}
    assert set(found["deviation"]) == deviation


def test_vectors_that_vary_in_few_directions_have_few_components(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 1.0], "x") for i in range(9)], VECTORS)
    assert {r.component for r in whitening.whiten(line).collect()} == {1}
    assert whitening.whiten(line.where("vec_id = 3")).isEmpty() and whitening.whiten(line.where("false")).isEmpty()
