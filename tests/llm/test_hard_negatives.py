"""Hard negatives against comparing all rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label string, anchor long"


def expected(rows, positives, negatives) -> set[tuple]:
    sound = [(i, np.floor(256 * np.array(v)).astype(int), label) for i, v, label, _ in rows]
    found = set()
    for anchor, a, own in sound:
        if anchor % 10:
            continue
        scored = sorted((-int(a @ v), i, label) for i, v, label in sound if i != anchor and len(v) == len(a))
        for positive, near, _ in [row for row in scored if row[2] == own][:positives]:
            within = [r for r in scored if r[2] != own and 30 * -positive <= 100 * -r[0] <= 90 * -positive][:negatives]
            found |= {(anchor, near, rank + 1, r[1], -positive, -r[0]) for rank, r in enumerate(within)}
    return found


def mined(spark, rows, positives=5, negatives=10) -> list[tuple]:
    table = spark.createDataFrame(rows, SCHEMA)
    return sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, positives, negatives).collect()))


@pytest.fixture(scope="module")
def rows():
    """Clusters with mixed labels, many equal vectors, and two lengths of vector."""
    random = np.random.default_rng(2)
    centres = random.standard_normal((5, 18))
    rows = [(i, (centres[i % 5] + random.standard_normal(18)).tolist(), "abc"[i % 3], 1) for i in range(300)]
    rows += [(300 + i, rows[7][1], "ab"[i % 2], 1) for i in range(60)]
    return rows + [(400 + i, random.standard_normal(3).tolist(), "a" if i < 9 else "b", 1) for i in range(20)]


def test_matches_comparing_everything(spark, rows):
    found = mined(spark, rows)
    assert set(found) == expected(rows, 5, 10) and len(found) == len(set(found))


def test_small_blocks(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    monkeypatch.setattr(hard_negatives, "AT_ONCE", 2)
    assert set(mined(spark, rows, 2, 3)) == expected(rows, 2, 3)


def test_rows_that_take_no_part(spark, rows):
    odd = [(600, None, "a", 1), (610, [], "a", 1), (620, [None, 1.0], "a", 1), (630, [float("nan")] * 18, "a", 1),
           (640, [float("inf")] * 18, "b", 1), (650, rows[0][1], None, 1), (None, rows[0][1], "a", 1)]
    assert set(mined(spark, rows[:60] + odd)) == expected(rows[:60], 5, 10)


@pytest.mark.parametrize("few", [0, 1, 2])
def test_few_rows(spark, rows, few):
    assert set(mined(spark, rows[:few])) == expected(rows[:few], 5, 10)
