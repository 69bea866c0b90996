"""Invented documents for the tests, with rows that real tables only have by accident."""

from __future__ import annotations

import random

import pytest

SYLLABLES = {"en": "the ing er on th st and re".split(), "de": "sch ung ein ich keit ver zu über".split()}
SCHEMA = ("doc_id long, text string, lang string, score string, kept int, leaked string, content string, "
          "text_a string, root long, doc string, n_words string, shard string")


def prose(seed: int, words: int, lang: str = "en") -> str:
    """Made-up prose of one language, in lines that end with a full stop."""
    rng = random.Random(seed)
    made = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words)]
    return "".join(w + (".\n" if i % 12 == 11 else " ") for i, w in enumerate(made)).strip() + "."


def rows_of(texts: list[tuple]) -> list[tuple]:
    return [(doc, text, lang, "x", 7, "y", "z", "a", 3, "d", "n", "s") for doc, text, lang in texts]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null key, null, empty and blank texts, a very long text, a repeated row, columns with clashing names."""
    texts = [(None, prose(1, 60), "en"), (1, None, "en"), (2, "", None), (3, " \n\t ", "de"), (4, prose(4, 60_000), "en"),
             (5, prose(5, 80, "de"), "de"), (5, prose(5, 80, "de"), "de"), (6, "123 !? 456", "en"), (7, prose(7, 90), "en")]
    return spark.createDataFrame(rows_of(texts), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
