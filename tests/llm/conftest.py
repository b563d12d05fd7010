"""Small tables that the tests build."""

from __future__ import annotations

import random

import pytest

SCHEMA = "source string, doc_id long, text string, `text_hash` string, part int"


@pytest.fixture
def table(spark):
    """Documents from (doc_id, text) pairs, with columns whose names the operators use themselves."""

    def build(rows):
        return spark.createDataFrame([("s", doc_id, text, "x", 1) for doc_id, text in rows], SCHEMA)

    return build


@pytest.fixture
def odd_rows() -> list[tuple[int | None, str | None]]:
    """Null and empty texts, a null id, exact copies, repetition, and a very long text; all made up."""
    pick = random.Random(5)
    words = ["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta", "eta", "théta", "iota."]
    long = " ".join(pick.choice(words) for _ in range(200_000))
    short = " ".join(pick.choice(words) for _ in range(60))
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, short), (6, short), (7, "ha " * 70), (8, long), (None, "null id"), (9, long[:900])]
