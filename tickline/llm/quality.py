"""Scoring text quality with learned subword embeddings.

Each word is the average of the vectors of its hashed parts: the word itself
and its runs of three and four characters.  A document is the average of its
words, plus vectors for how often a word returns one to four words later,
and a softmax layer turns it into the probability of good quality.  The
vectors and the layer are trained together by stochastic gradient descent.

The layer is linear, so each word adds a fixed amount to a document's score.
Scoring therefore looks up one number for each word.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.tables import batched, documents, id_and_text, original_id, rows
from tickline.llm.words import pieces, spaced
from tickline.sources.tables import read_table

BUCKETS = 1 << 16
GRAM_SIZES = (3, 4)
LAGS = (1, 2, 3, 4)
CACHED_WORDS = 300_000


@dataclass(frozen=True)
class QualityModel:
    """What each hashed part and each repetition adds to the log-odds of good quality, and the odds without words."""

    parts: np.ndarray
    repeats: np.ndarray
    bias: float


def train(docs: DataFrame, labels: DataFrame, max_documents: int = 3000, dim: int = 8, epochs: int = 8) -> QualityModel:
    """Learn from the documents that ``labels`` (``doc_id``, ``quality`` 0 or 1) marks.

    At most ``max_documents`` labelled documents are used, chosen by a hash
    of their id.  Null labels and ids are skipped.  Without any labelled
    document every score is one half.
    """
    usable = labels.select(labels["doc_id"], labels["quality"]).where("doc_id IS NOT NULL AND quality IN (0, 1)")
    chosen = usable.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    texts = id_and_text(docs).join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    features = texts.mapInArrow(_features, "doc_id long, quality int, parts binary, weights binary")
    examples = {
        (doc_id, parts, weights): (np.frombuffer(parts, np.int32), np.frombuffer(weights, np.float32), quality)
        for doc_id, quality, parts, weights in features.collect()
    }
    return _fit([examples[key] for key in sorted(examples)], dim, epochs)


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score``, the probability of good quality, of every row; texts without words get the base rate."""
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        known = _WordScores(model)
        for doc_id, text in rows(batches):
            yield doc_id, known.probability(text)

    return (
        id_and_text(docs)
        .mapInArrow(lambda batches: batched(scores(batches), schema), "doc_id long, score double")
        .withColumn("doc_id", original_id())
    )


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``least``, with all their columns."""
    text = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _WordScores(model)
        for batch in batches:
            texts = (value.as_py() or "" for value in batch.column(text))
            yield batch.filter(pa.array([known.probability(t.encode()) >= least for t in texts], pa.bool_()))

    return docs.mapInArrow(good, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training to judge the classifier: a fifth of all, by the CRC-32 of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def trained_on(docs: DataFrame, root: str) -> QualityModel:
    """A model learned from ``docs`` and the ``labels`` table under ``root``, without the held-out documents."""
    labels = read_table(docs.sparkSession, root, "labels")
    return train(docs, labels.where(~held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality score, and whether it was held out from training."""
    docs = documents(spark, root)
    return score(docs, trained_on(docs, root)).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )


def _parts(word: bytes) -> list[int]:
    """Buckets of a word and its character runs; angle brackets mark the ends."""
    whole = b"<" + word + b">"
    runs = [whole[i : i + n] for n in GRAM_SIZES for i in range(len(whole) - n + 1)]
    return [zlib.crc32(run) % BUCKETS for run in (whole, *runs)]


def _returning(words: list[bytes]) -> list[int]:
    """For each lag how many words stand again so many words later."""
    return [sum(map(eq, words, words[lag:])) for lag in LAGS]


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's parts with their weight in its average; the last buckets are the repetitions."""

    def weigh(doc_id: int, quality: int, text: bytes) -> tuple:
        total, n = np.zeros(BUCKETS + len(LAGS), np.float32), 0
        for piece in pieces(text):
            words = spaced(piece)
            n += len(words)
            parts = list(map(_parts, words))
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            flat = np.fromiter(chain.from_iterable(parts), np.int64, sizes.sum())
            total[:BUCKETS] += np.bincount(flat, np.repeat(1 / sizes, sizes), BUCKETS)
            total[BUCKETS:] += _returning(words)
        used = np.flatnonzero(total)
        return doc_id, quality, used.astype(np.int32).tobytes(), (total[used] / max(n, 1)).astype(np.float32).tobytes()

    schema = pa.schema(
        [("doc_id", pa.int64()), ("quality", pa.int32()), ("parts", pa.binary()), ("weights", pa.binary())]
    )
    return batched((weigh(*row) for row in rows(batches)), schema, size=100)


def _fit(examples: list[tuple[np.ndarray, np.ndarray, int]], dim: int, epochs: int, rate: float = 2.0) -> QualityModel:
    random = np.random.default_rng(0)
    vectors = random.uniform(-1 / dim, 1 / dim, (BUCKETS + len(LAGS), dim)).astype(np.float32)
    layer, bias = np.zeros((2, dim), np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(examples)):
            parts, weights, label = examples[i]
            mean = weights @ vectors[parts]
            logits = layer @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            change = layer.T @ error
            layer -= step * np.outer(error, mean)
            bias -= 0.1 * step * error
            vectors[parts] -= step * np.outer(weights, change)
    added = vectors @ (layer[1] - layer[0])
    return QualityModel(added[:BUCKETS], added[BUCKETS:], float(bias[1] - bias[0]))


class _WordScores(dict):
    """What each word adds to a document's log-odds, computed when first seen."""

    def __init__(self, model: QualityModel) -> None:
        super().__init__()
        self.model = model
        self.added = model.parts.tolist()

    def __missing__(self, word: bytes) -> float:
        parts = _parts(word)
        value = self[word] = sum(map(self.added.__getitem__, parts)) / len(parts)
        return value

    def probability(self, text: bytes) -> float:
        if len(self) > CACHED_WORDS:
            self.clear()
        total, n = 0.0, 0
        for piece in pieces(text):
            words = spaced(piece)
            n += len(words)
            total += sum(map(self.__getitem__, words)) + float(self.model.repeats @ _returning(words))
        return float(1 / (1 + np.exp(-(self.model.bias + total / max(n, 1)))))
