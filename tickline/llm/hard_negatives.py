"""Mining hard negatives: rows of another label that score close to an anchor's positives.

The score of two vectors is their inner product in whole numbers.  It is
bounded without multiplying the vectors out: cut into segments, the inner
product of each pair of segments is the product of their means times their
length, give or take the product of their deviations.  Vectors that cannot be
among an anchor's best are passed over by the bounds of a few long segments,
then by those of more and shorter ones; only the rest are scored exactly.

Anchors and vectors meet in blocks, dealt by a hash of their ids, so that no
task depends on how large a label or a group of equal vectors is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickline.llm.tables import staged

SEGMENTS = (4, 16)  # of a vector, from coarse to fine
ANCHOR_BLOCK = 16_384
VECTOR_BLOCK = 16_384
LEAST_BLOCKS = 64
AT_ONCE = 64  # anchors whose bounds are held at the same time


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """The ``negatives`` best rows of another label for each anchor and each of its ``positives``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; components are
    multiplied by ``scale`` and rounded down.  An anchor's positives are the
    best other rows of its label.  A negative's score lies within the
    percentages ``band`` of the positive's.  Equal scores go by ``vec_id``,
    and where there are fewer rows, all are returned.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows whose id, label or vector
    is null, or whose vector is empty or holds a null or non-finite component,
    take no part; vectors of different lengths are not compared.  Scores are
    exact below 2^53.
    """
    given = vectors.select(
        vectors["vec_id"].cast("long").alias("node"), vectors["label"],
        vectors["embedding"].cast("array<double>").alias("vector"), is_anchor.alias("is_anchor"),
    )
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = finite & (F.size("vector") > 0) & F.col("label").isNotNull() & F.col("node").isNotNull()
    scaled = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    points = staged(given.where(usable).withColumn("vector", scaled))
    anchors = points.where("is_anchor").select(F.col("node").alias("anchor"), "label", "vector")
    everything = anchors.withColumn("least", F.lit(-(2**62))).withColumn("most", F.lit(2**62))
    near = staged(_best(everything.withColumn("positive", F.lit(0).cast("long")), points, positives, same_label=True))
    # Whole numbers within the band, rounded up from below and down from above; a negative score has none.
    low, high = band
    bands = near.where("score >= 0").select(
        "anchor", F.col("other").alias("positive"), F.col("score").alias("positive_score"),
        F.expr(f"({low} * score + 99) div 100").alias("least"), F.expr(f"{high} * score div 100").alias("most"),
    )
    found = _best(bands.drop("positive_score").join(anchors, "anchor"), points, negatives, same_label=False)
    return found.join(bands.select("anchor", "positive", "positive_score"), ["anchor", "positive"]).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )


def _best(asked: DataFrame, points: DataFrame, best: int, same_label: bool) -> DataFrame:
    """The ``best`` other points for each row of ``asked``, of its own label or of other labels.

    ``asked`` has ``anchor``, ``positive``, ``label``, ``vector`` and the
    ``least`` and ``most`` score.  Returns ``anchor``, ``positive``, ``rank``,
    ``other`` and ``score``.
    """
    asked = staged(asked)
    n_asked, n_points = asked.count(), points.count()
    rows, columns = -(-n_asked // ANCHOR_BLOCK) or 1, max(LEAST_BLOCKS, -(-n_points // VECTOR_BLOCK))

    def dealt(df: DataFrame, key: str, own: str, parts: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other)
        return df.select("*", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(own), every)

    def compared(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(_compared(left, right, best, same_label)) if len(left) and len(right) else []
        parts = zip(*found, strict=True) if found else [[np.empty(0, np.int64)]] * 4
        return pa.table([np.concatenate(list(part)) for part in parts], ["anchor", "positive", "other", "score"])

    block = ["row", "column"]
    left = dealt(asked, "anchor", "row", rows, "column", columns).groupBy(*block)
    right = dealt(points.select("node", "label", "vector"), "node", "column", columns, "row", rows).groupBy(*block)
    found = left.cogroup(right).applyInArrow(compared, "anchor long, positive long, other long, score long")
    order = W.partitionBy("anchor", "positive").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def _compared(asked: pa.Table, points: pa.Table, best: int, same_label: bool) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchors, positives, others and scores of the best pairs in a block."""
    labels = {label: i for i, label in enumerate(set(asked["label"].to_pylist()) | set(points["label"].to_pylist()))}
    numbered = [np.array([labels[label] for label in table["label"].to_pylist()]) for table in (asked, points)]
    lengths = [table["vector"].combine_chunks().value_lengths().to_numpy() for table in (asked, points)]
    for length in np.intersect1d(*lengths):
        rows, columns = (np.flatnonzero(each == length) for each in lengths)
        left, right = (_matrix(table.take(at)) for table, at in ((asked, rows), (points, columns)))
        bounds = [(_summaries(left, n), _summaries(right, n)) for n in SEGMENTS]
        anchor, positive, least, most = (asked[name].to_numpy()[rows] for name in ("anchor", "positive", "least", "most"))
        node = points["node"].to_numpy()[columns]
        for start in range(0, len(rows), AT_ONCE):
            some = slice(start, start + AT_ONCE)
            alike = numbered[0][rows[some], None] == numbered[1][columns]
            open_ = (alike == same_label) & (anchor[some, None] != node)
            for first, second in bounds:
                open_ = _still_open(open_, [part[some] for part in first], second, least[some], most[some], best)
            at, other = np.nonzero(open_)
            score = np.einsum("ij,ij->i", left[some][at], right[other]).astype(np.int64)
            inside = (score >= least[some][at]) & (score <= most[some][at])
            at, other, score = at[inside], other[inside], score[inside]
            order = np.lexsort((node[other], -score, at))
            at, other, score = at[order], other[order], score[order]
            kept = np.arange(len(at)) - np.searchsorted(at, at) < best
            yield anchor[some][at[kept]], positive[some][at[kept]], node[other[kept]], score[kept]


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the deviation of each segment, both times the root of its length."""
    starts = np.unique(np.linspace(0, vectors.shape[1], segments, endpoint=False).astype(int))
    lengths = np.diff([*starts, vectors.shape[1]])
    means = np.add.reduceat(vectors, starts, axis=1) / lengths
    rest = vectors - np.repeat(means, lengths, axis=1)
    return means * np.sqrt(lengths), np.sqrt(np.add.reduceat(rest * rest, starts, axis=1))


def _still_open(
    open_: np.ndarray, asked: list[np.ndarray], points: tuple[np.ndarray, np.ndarray], least: np.ndarray, most: np.ndarray, best: int
) -> np.ndarray:
    """Which of the ``open_`` pairs can still be among the ``best`` of their row with a score from ``least`` to ``most``."""
    columns = np.flatnonzero(open_.any(axis=0))
    middle, spread = (a @ b[columns].T for a, b in zip(asked, points, strict=True))
    spread += 1e-9 * (np.abs(middle) + spread) + 1e-3  # more than rounding can change
    low, high = middle - spread, middle + spread
    left = open_[:, columns] & (high >= least[:, None]) & (low <= most[:, None])
    if len(columns) > best:
        sure = np.where(left & (low >= least[:, None]) & (high <= most[:, None]), low, -np.inf)
        left &= high >= np.partition(sure, -best, axis=1)[:, -best, None]
    out = np.zeros_like(open_)
    out[:, columns] = left
    return out
