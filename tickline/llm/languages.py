"""Naming the languages of a text by mixture inference.

Each language is a distribution over runs of three bytes, learned from texts
whose language is known.  A document is taken as a mixture of languages: for
each of its runs, expectation-maximisation weighs the languages by how likely
they are to have written it, and the shares follow from these weights.  More
languages always fit a text better, so each one counts only if it raises the
likelihood by more than a penalty.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.tables import batched, documents, id_and_text, original_id, rows
from tickline.llm.words import pieces

UNKNOWN = "und"
BUCKETS = 1 << 16  # hashed runs of three bytes
SMOOTHING = 0.5
ROUNDS = 12  # of expectation-maximisation
LEAST_SHARE = 0.03  # a language with less of a text is not tried
# What each further language has to add to the mean log-likelihood of a run, so that a better fit by chance is not enough.
LEAST_GAIN = 0.02

_LATIN = re.compile(rb"[A-Za-z]")
# A-Z in lower case, all other ASCII characters than letters as spaces.
_FOLDED = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """The learned languages and the probability of each hashed run in each of them, one row a language."""

    languages: list[str]
    runs: np.ndarray


def learn_languages(docs: DataFrame, lang: str = "lang") -> LanguageModel:
    """The run probabilities of each language that column ``lang`` names, from all rows where it isn't null.

    Every task counts the runs of its rows by language and Spark sums the
    counts, so that the driver gets one number for each language and bucket,
    however large the table is.
    """
    schema = pa.schema([("lang", pa.string()), ("bucket", pa.int32()), ("n", pa.int64())])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        found: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for language, text in rows(batches):
            for piece in pieces(text):
                found[language] += np.bincount(_runs(piece), minlength=BUCKETS)
        for language, total in found.items():
            used = np.flatnonzero(total)
            yield from zip([language] * len(used), used.tolist(), total[used].tolist(), strict=True)

    known = docs.where(docs[lang].isNotNull()).select(
        docs[lang].cast("string").alias("lang"), F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary")
    )
    counted = known.mapInArrow(
        lambda batches: batched(counts(batches), schema, size=BUCKETS), "lang string, bucket int, n long"
    )
    table = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages, which = np.unique(np.array(table["lang"].to_pylist(), dtype=object).astype(str), return_inverse=True)
    total = np.full((len(languages), BUCKETS), SMOOTHING)
    total[which, table["bucket"].to_numpy()] += table["n"].to_numpy()
    return LanguageModel(languages.tolist(), total / total.sum(axis=1, keepdims=True))


def name_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id`` and ``languages`` of every row: names with their share of the text, largest first.

    Null texts, texts without a letter, and all texts if no language was
    learned have no language.  Rows that share a ``doc_id`` stay apart.
    """
    kind = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("languages", kind)])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for doc_id, text in rows(batches):
            shares = _shares(text, model.runs) if model.languages and _has_letter(text) else {}
            yield doc_id, [{"lang": model.languages[i], "share": share} for i, share in shares.items()]

    return (
        id_and_text(docs)
        .mapInArrow(
            lambda batches: batched(found(batches), schema), "doc_id long, languages array<struct<lang:string,share:double>>"
        )
        .withColumn("doc_id", original_id())
    )


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning to judge the model: a quarter of all, by the CRC-32 of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document and its share of the text, and whether the document was held out."""
    docs = documents(spark, root)
    named = name_languages(docs, learn_languages(docs.where(~held_out(F.col("doc_id")))))
    main = F.get("languages", F.lit(0))
    return named.select(
        "doc_id",
        F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        F.coalesce(main["lang"], F.lit(UNKNOWN)).alias("lang_pred"),
        F.coalesce(main["share"], F.lit(0.0)).alias("score"),
        F.transform("languages", lambda found: found["lang"]).alias("languages"),
    )


def _has_letter(text: bytes) -> bool:
    return bool(_LATIN.search(text)) or (not text.isascii() and any(map(str.isalpha, text.decode())))


def _runs(text: bytes) -> np.ndarray:
    """The bucket of each run of three bytes that lies in one word or touches its ends."""
    folded = np.frombuffer(b" " + text.translate(_FOLDED) + b" ", np.uint8)
    space = folded == 32
    inside = ~(space[:-2] & space[1:-1] | space[1:-1] & space[2:])
    a, b, c = (folded[i : len(folded) - 2 + i][inside].astype(np.uint32) for i in range(3))
    return ((a << np.uint32(16) | b << np.uint32(8) | c) * np.uint32(0x9E3779B1) >> np.uint32(16)).astype(np.int64)


def _shares(text: bytes, runs: np.ndarray) -> dict[int, float]:
    """Languages of ``text`` by number, with their shares, largest first."""
    found = [_runs(piece) for piece in pieces(text)]
    if sum(map(len, found)) > BUCKETS:
        counts = sum(np.bincount(piece, minlength=BUCKETS) for piece in found)
        used = np.flatnonzero(counts)
        likely, weights = runs[:, used], counts[used] / counts.sum()
    else:
        likely = runs.take(np.concatenate(found), axis=1)
        weights = np.full(likely.shape[1], 1 / likely.shape[1])
    shares = _mixture(likely, weights)
    order = np.argsort(-shares, kind="stable")
    tried = order[shares[order] >= min(LEAST_SHARE, shares.max())]
    alone = np.log(likely[tried]) @ weights
    chosen, best = np.array([tried[alone.argmax()]]), alone.max()
    shares = np.ones(1)
    for language in tried:
        if language in chosen:
            continue
        wider = np.append(chosen, language)
        parts = _mixture(likely[wider], weights)
        reached = weights @ np.log(parts @ likely[wider])
        if reached - best > LEAST_GAIN:
            chosen, best, shares = wider, reached, parts
    return {int(chosen[i]): float(shares[i]) for i in np.argsort(-shares, kind="stable")}


def _mixture(likely: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Shares of the languages (rows) that make the runs (columns, counted by ``weights``) most likely."""
    shares = np.full(len(likely), 1 / len(likely))
    for _ in range(ROUNDS):
        shares = shares * (likely @ (weights / (shares @ likely)))
    return shares
