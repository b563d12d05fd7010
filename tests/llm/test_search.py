"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tickline.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def expected(docs, queries, best=10) -> list[tuple]:
    held = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    held = [(doc_id, terms) for doc_id, terms in held if terms]
    n_docs, n_words = len(held), sum(terms.total() for _, terms in held)
    found = []
    for item_id, text in set(queries):
        scores = []
        terms = set(TERM.findall((text or "").translate(LOWER)))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in d for _, d in held) + 1))) for t in terms}
        for doc_id, d in held:
            length = 10 + 90 * d.total() * n_docs // n_words
            score = sum(weight[t] * (10**9 * d[t] // (1000 * d[t] + 8 * length)) for t in terms)
            scores += [(-score, doc_id is not None, doc_id or 0, doc_id)] * (score > 0)
        found += [(item_id, i + 1, doc_id, -score) for i, (score, _, _, doc_id) in enumerate(sorted(scores)[:best])]
    return sorted(found, key=repr)


def searched(table, spark, docs, queries, best=10) -> list[tuple]:
    asked = spark.createDataFrame(queries, "item_id long, text string")
    found = search.search(search.index_documents(table(docs).repartition(3)), asked, best)
    return sorted(map(tuple, found.collect()), key=repr)


@pytest.fixture(scope="module")
def rows():
    """Documents with common and rare words, copies that tie, and queries; all made up."""
    pick = random.Random(7)
    words = [f"w{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.choice([1, 20, 200, 900])))) for i in range(300)]
    docs += [(1000 + i, docs[3][1]) for i in range(30)]
    return docs, [(i, " ".join(pick.choices(words, weights, k=12)).upper()) for i in range(20)]


def test_matches_scoring_everything(table, spark, rows):
    docs, queries = rows
    assert searched(table, spark, docs, queries) == expected(docs, queries)


def test_queries_in_blocks_and_small_groups(table, spark, rows, monkeypatch):
    docs, queries = rows
    monkeypatch.setattr(search, "BLOCK_TERMS", 60)
    monkeypatch.setattr(search, "GROUP_DOCUMENTS", 5)
    assert searched(table, spark, docs, queries, best=3) == expected(docs, queries, best=3)


def test_odd_rows(table, spark, odd_rows):
    queries = [(1, None), (2, ""), (3, "one Alpha théta"), (3, "one Alpha théta"), (None, "null id"), (4, "nowhere")]
    found = searched(table, spark, odd_rows, queries)
    assert found == expected(odd_rows, queries) and {row[0] for row in found} == {3, None}


@pytest.mark.parametrize("docs,queries", [([], [(1, "a")]), ([(1, "a b"), (2, "b")], [])])
def test_empty_tables(table, spark, docs, queries):
    assert searched(table, spark, docs, queries) == []
