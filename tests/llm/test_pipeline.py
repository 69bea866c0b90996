"""Every stage of the corpus pipeline on invented documents with nulls, repeated ids and a clashing column."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.conftest import prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, row string"
PASSAGE = prose(50, 30)
TEXTS = [(1, prose(1, 90)), (2, prose(2, 90)), (2, prose(3, 90)), (4, prose(1, 90)), (None, prose(5, 90)), (6, None), (7, ""),
         (8, "Too short."), (9, f"{prose(9, 60)}\n{PASSAGE}\n{prose(10, 60)}")]
# Made up for the test: a mild insult in every fourth document.
LETTERS = [(100 + i, prose(100 + i, 40) + (" you idiot there." if i % 4 == 0 else "")) for i in range(200)]
STAGES = dict(corpus_pipeline.STAGES)


def documents(spark, texts: list[tuple]):
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "own") for i, t in texts], DOCUMENTS)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Labels and benchmark items, as the stages read them from a data folder."""
    path = str(tmp_path_factory.mktemp("tables"))
    labels = [(i, int("idiot" in t)) for i, t in LETTERS] + [(None, 1), (1, None)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("name, texts, kept", [
    ("quality_rules", TEXTS, [1, 2, 2, 4, None, 9]),
    ("toxicity", LETTERS + TEXTS, [i for i, t in LETTERS if "idiot" not in t] + [i for i, _ in TEXTS]),
    ("near_duplicates", TEXTS + TEXTS[:1], [1, 2, 2, None, 6, 8, 9]),
    ("benchmark_leaks", TEXTS, [1, 2, 2, 4, None, 6, 7, 8]),
])
def test_stage_keeps_clean_documents_whole(spark, folder, name, texts, kept):
    docs = documents(spark, texts)
    found = STAGES[name](spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert Counter(r.doc_id for r in rows) == Counter(kept)
    assert {(r.doc_id, r.text, r.row) for r in rows} <= {(i, t, "own") for i, t in texts}


def test_last_stage_encodes_every_document(spark, folder):
    rows = STAGES["byte_pairs"](spark, documents(spark, TEXTS), folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in TEXTS)
    assert all(r.round_trip and (r.n_tokens > 0) == (r.doc_id not in (6, 7)) for r in rows)


@pytest.mark.parametrize("name", STAGES)
def test_stages_accept_an_empty_table(spark, folder, name):
    assert STAGES[name](spark, documents(spark, []), folder).collect() == []
