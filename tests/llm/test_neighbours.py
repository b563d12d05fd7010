"""Embedding links against all pairs of a small table."""

from __future__ import annotations

import numpy as np
import pytest

from tickline.llm import neighbours


def test_links_match_all_pairs(spark):
    random = np.random.default_rng(3)
    centres = random.standard_normal((4, 16))
    near = [c + 0.03 * random.standard_normal(16) for c in centres for _ in range(30)]  # more than a list holds
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate([*near, *random.standard_normal((80, 16))])]
    rows += [(500, rows[0][1], 0), (501, rows[0][1], 1), (502, rows[0][1], None)]
    odd = [(600, None, 0), (601, [0.0] * 16, 0), (602, [float("nan")] * 16, 0), (603, [None, 1.0], 0), (604, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    degree, component = {row[0]: 0 for row in rows + odd}, {row[0]: row[0] for row in rows + odd}
    units = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in rows}
    links = [(a, b) for a, _, x in rows for b, _, y in rows if a != b and x is not None and x == y and units[a] @ units[b] >= 0.98]
    for a, _ in links:
        degree[a] += 1
    for _ in range(10):
        for a, b in links:
            component[a] = min(component[a], component[b])
    found = {row.vec_id: (row.n_links, row.component_id) for row in neighbours.link_neighbours(table).collect()}
    assert found == {i: (degree[i], component[i]) for i in degree}


def test_dense_regions_that_link(spark):
    """Two sets whose members are nearer to each other than to the other set, yet link with all of it."""
    random = np.random.default_rng(4)
    first, across = np.eye(32)[:2]
    second = 0.985 * first + np.sqrt(1 - 0.985**2) * across
    near = [centre + 0.0005 * random.standard_normal(32) for centre in (first, second) for _ in range(20)]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(near)], "vec_id long, embedding array<double>, label int")
    assert {tuple(row)[1:] for row in neighbours.link_neighbours(table).collect()} == {(39, 0, True), (39, 0, False)}


def test_one_label_much_larger_than_the_others(spark):
    """Every pair is found in a label whose size the average of all labels does not show."""
    random = np.random.default_rng(5)
    base = random.standard_normal((6000, 24))
    base[3000:3300] = base[:300] + 0.15 * random.standard_normal((300, 24))
    units = base / np.linalg.norm(base, axis=1, keepdims=True)
    near = units @ units.T >= 0.98
    rows = [(i, v.tolist(), 0) for i, v in enumerate(base)] + [(10_000 + i, [1.0] * 24, 1 + i) for i in range(6000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(8)
    found = neighbours.link_neighbours(table, recall=0.9999).where("n_links > 0").collect()
    assert {row.vec_id: row.n_links for row in found} == {i: n - 1 for i, n in enumerate(near.sum(0).tolist()) if n > 1}


def test_known_share_shows_lost_pairs_beside_a_large_group(spark):
    """Links of a dense region are known by the region; those of pairs must be listed."""
    group, pairs = range(60), [(100 + i, 200 + i) for i in range(10)]
    lists = spark.createDataFrame([(i, j, 1.0) for i in group for j in [*group][:40] if i != j], "node long, other long, cosine double")
    components = spark.createDataFrame([(i, 0) for i in group], "node long, component long")
    links = [(i, (i + 1) % 60) for i in group] + pairs
    new = spark.createDataFrame(links, "a long, b long")
    assert neighbours._known(new, lists, components, 0.98) == 0
    assert neighbours._known(new.where("a < 100"), lists, components, 0.98) == 1
    assert neighbours._known(new.limit(0), lists, components, 0.98) == 1


def test_rare_pairs(spark):
    random = np.random.default_rng(8)
    base = random.standard_normal((10_000, 16))
    base[:5] = base[5000:5005] * 1.5 + 0.01
    near = base / np.linalg.norm(base, axis=1, keepdims=True)
    truth = {(i, 1) for a, b in zip(*np.nonzero(np.triu(near @ near.T >= 0.98, 1))) for i in (int(a), int(b))}
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(base)], "vec_id long, embedding array<double>, label int")
    found = neighbours.link_neighbours(table).where("n_links > 0").collect()
    assert len(truth) >= 10 and {(row.vec_id, row.n_links) for row in found} == truth


def test_large_group_is_counted(spark, monkeypatch):
    """Near-copies around one centre, some at the rim that link with only part of the group, and copies of rows."""
    monkeypatch.setattr(neighbours, "BLOCK", 64)
    random = np.random.default_rng(9)
    centre = random.standard_normal(24)
    rim = 0.045 * np.linalg.norm(centre) * random.standard_normal((60, 24)) / np.sqrt(1.5)
    base = np.concatenate([centre + 0.01 * random.standard_normal((900, 24)), centre + rim])
    base = np.concatenate([base, base[:40]])
    near = base / np.linalg.norm(base, axis=1, keepdims=True)
    degree = (near @ near.T >= 0.98).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(base)], "vec_id long, embedding array<double>, label int")
    found = neighbours.link_neighbours(table).collect()
    assert {row.vec_id: row.n_links for row in found} == dict(enumerate(degree.tolist()))
    assert len(set(degree.tolist())) > 5


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], 0)]])
def test_few_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    assert [tuple(row) for row in neighbours.link_neighbours(table).collect()] == [(1, 0, 1, True)] * len(rows)
