"""Ranking documents for queries with bit-sliced Bloom signatures.

``index_documents`` packs documents of similar length into groups.  In a
group's signature each slice is one bit of a Bloom filter for all documents
of the group, so that a few slices show at once which documents may hold a
term.  A term that stands several times in a document is entered again for
each of the ``LEVELS`` that its occurrences reach.  The slices can show a term too many, never
one too few, so weighted sums of slices are upper bounds of the scores.

``search`` takes the documents of each group in the order of these bounds and
scores them exactly, until no other can reach the best ones found so far.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickline.llm.tables import batched, documents, id_and_text, original_id, rows, staged
from tickline.llm.words import pieces, plain
from tickline.sources.tables import read_table

GROUP_DOCUMENTS = 1024
GROUP_TERMS = 1 << 18
BITS_A_TERM = 16
LEVELS = (1, 2, 3, 4, 6, 9, 14)  # occurrences for which a term is entered
BLOCK_TERMS = 1 << 18  # query terms sent to the tasks at once
INDEX = "doc_ids binary, lengths binary, sizes binary, terms binary, counts binary, width int, slices binary"


def index_documents(docs: DataFrame) -> DataFrame:
    """The search index of ``docs``: one row for each group of documents, to be written once and searched often.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with
    A-Z in lower case, kept as 64-bit hashes.  Documents without a term are
    left out.  A group ends with ``GROUP_DOCUMENTS`` documents or
    ``GROUP_TERMS`` terms, so a task holds little however long its input is.
    """
    names = [field.split()[0] for field in INDEX.split(", ")]
    schema = pa.schema([(name, pa.int32() if name == "width" else pa.binary()) for name in names])

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        alike: dict[int, list[tuple]] = {}
        for doc_id, text in rows(batches):
            found = Counter(word for piece in pieces(text) for word in plain(piece))
            if not found:
                continue
            terms = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
            counts = np.fromiter(found.values(), np.uint32, len(found))
            group = alike.setdefault(len(found).bit_length(), [])
            group.append((doc_id, terms, counts))
            if len(group) == GROUP_DOCUMENTS or len(group) << len(found).bit_length() > GROUP_TERMS:
                yield _packed(alike.pop(len(found).bit_length()))
        yield from map(_packed, alike.values())

    return id_and_text(docs).mapInArrow(lambda batches: batched(groups(batches), schema, size=1), INDEX)


def search(index: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` highest-scoring documents of an index for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank``, ``doc_id`` and ``score``; equal scores are
    ranked by ``doc_id``, with null first.  Only scores above 0 count, so a
    null or empty query finds nothing.  Equal queries with the same id are
    one.  Scores are a BM25 in whole numbers: each term adds its weight,
    ``floor(1000 ln((2N+2)/(2df+1)))``, times a share that grows with its
    occurrences and falls with the length of the document.

    Queries reach the tasks in blocks of about ``BLOCK_TERMS`` terms, each of
    which reads the index twice: to count the documents of its terms, and to rank.
    """
    asked = staged(_query_terms(queries))
    blocks = max(1, math.ceil((asked.agg(F.sum(F.size("terms"))).first()[0] or 0) / BLOCK_TERMS))
    found = [
        _best_of_tasks(index, asked.where(F.pmod("query", F.lit(blocks)) == block).collect(), best) for block in range(blocks)
    ]
    order = W.partitionBy("item_id", "query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    item_id = F.col("item_id").cast(queries.schema["item_id"].dataType).alias("item_id")
    return ranked.select(item_id, "rank", original_id(), "score")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(staged(index_documents(documents(spark, root))), read_table(spark, root, "benchmark"))


def _query_terms(queries: DataFrame) -> DataFrame:
    """Each different query that has a term: ``item_id`` as a string, ``query`` (a hash of its text) and its distinct ``terms``."""
    schema = pa.schema([("item_id", pa.string()), ("query", pa.int64()), ("terms", pa.list_(pa.int64()))])

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for item_id, query, text in rows(batches):
            if words := set(plain(text)):
                hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
                yield item_id, query, hashes.view(np.int64)

    text = F.coalesce(queries["text"].cast("string"), F.lit(""))
    different = queries.select(queries["item_id"].cast("string").alias("item_id"), text.alias("text")).distinct()
    return different.select("item_id", F.xxhash64("text").alias("query"), F.col("text").cast("binary")).mapInArrow(
        lambda batches: batched(terms(batches), schema), "item_id string, query long, terms array<long>"
    )


@dataclass(frozen=True)
class _Block:
    """Some queries with what scoring needs: distinct terms, their weights, and each query's terms by number."""

    terms: np.ndarray
    weights: np.ndarray
    queries: list[np.ndarray]
    documents: int
    words: int

    def lengths(self, n: np.ndarray) -> np.ndarray:
        """The part of each document's length in its scores."""
        return 8 * (10 + 90 * n * self.documents // self.words)


def _best_of_tasks(index: DataFrame, asked: list[Row], best: int) -> DataFrame:
    """``item_id``, ``query``, ``doc_id`` and ``score``: the best documents of each task for the queries ``asked``."""
    hashes = [np.array(row["terms"], np.int64).view(np.uint64) for row in asked]
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *hashes]))
    documents, words, holding = _statistics(index, terms)
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding], np.int64)
    queries = [np.sort(np.searchsorted(terms, each)) for each in hashes]
    names = [(row["item_id"], row["query"]) for row in asked]
    sent = index.sparkSession.sparkContext.broadcast((_Block(terms, weights, queries, documents, words), names))
    schema = pa.schema([("item_id", pa.string()), ("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())])

    def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        block, names = sent.value
        leaders: list[list[tuple[int, int]]] = [[] for _ in names]
        for row in rows(batches):
            _rank_group(_Group(*row), block, leaders, best)
        for name, found in zip(names, leaders, strict=True):
            yield from ((*name, doc_id, -score) for score, doc_id in found)

    return index.mapInArrow(
        lambda batches: batched(ranked(batches), schema), "item_id string, query long, doc_id long, score long"
    )


def _statistics(index: DataFrame, terms: np.ndarray) -> tuple[int, int, list[int]]:
    """How many documents and words the index holds, and how many documents hold each of ``terms``."""
    sent = index.sparkSession.sparkContext.broadcast(terms)
    schema = pa.schema([("term", pa.int32()), ("n", pa.int64())])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        documents, words, holding = 0, 0, np.zeros(len(sent.value) + 1, np.int64)
        for lengths, held in rows(batches):
            n = np.frombuffer(lengths, np.int64)
            documents, words = documents + len(n), words + int(n.sum())
            holding += np.bincount(_numbers(sent.value, np.frombuffer(held, np.uint64)), minlength=len(holding))
        yield -2, documents
        yield -1, words
        yield from enumerate(holding[:-1].tolist())

    found = index.select("lengths", "terms").mapInArrow(lambda batches: batched(counted(batches), schema), "term int, n long")
    total = {row["term"]: row["n"] for row in found.groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return total.get(-2, 0), total.get(-1, 0), [total.get(i, 0) for i in range(len(terms))]


def _numbers(terms: np.ndarray, found: np.ndarray) -> np.ndarray:
    """The place of each of ``found`` in the sorted ``terms``, or their length where it isn't among them."""
    if not len(terms):
        return np.zeros(len(found), np.int64)
    at = np.minimum(np.searchsorted(terms, found), len(terms) - 1)
    return np.where(terms[at] == found, at, len(terms))


def _places(terms: np.ndarray, level: int, width: int) -> list[np.ndarray]:
    """The slices that show each term at a level."""
    mixed = (terms + np.uint64(level)) * np.uint64(0x9E3779B97F4A7C15)
    return [(mixed >> np.uint64(shift)) % np.uint64(width) for shift in (8, 24, 40)]


def _packed(group: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple:
    """An index row of the documents in ``group``: ids, word counts, terms with their counts, and the signature."""
    ids, terms, counts = zip(*group, strict=True)
    sizes = np.fromiter(map(len, terms), np.int64, len(terms))
    owner = np.repeat(np.arange(len(group)), sizes)
    all_terms, all_counts = np.concatenate(terms), np.concatenate(counts)
    width = int(BITS_A_TERM * sizes.max())
    bits = np.zeros((width, len(group)), bool)
    for level in LEVELS:
        often = all_counts >= level
        for place in _places(all_terms[often], level, width):
            bits[place, owner[often]] = True
    lengths = np.array([int(each.sum()) for each in counts], np.int64)
    columns = (np.array(ids, np.int64), lengths, sizes, all_terms, all_counts)
    return *(column.tobytes() for column in columns), width, np.packbits(bits, axis=1).tobytes()


class _Group:
    """An index row as arrays."""

    def __init__(self, ids: bytes, lengths: bytes, sizes: bytes, terms: bytes, counts: bytes, width: int, slices: bytes) -> None:
        self.ids, self.lengths = np.frombuffer(ids, np.int64), np.frombuffer(lengths, np.int64)
        self.ends = np.cumsum(np.frombuffer(sizes, np.int64))
        self.terms, self.counts = np.frombuffer(terms, np.uint64), np.frombuffer(counts, np.uint32)
        self.width, self.slices = width, np.frombuffer(slices, np.uint8).reshape(width, -1)

    def may_hold(self, terms: np.ndarray, level: int) -> np.ndarray:
        """For each term, which documents may hold it at a level."""
        shown = reduce(np.bitwise_and, (self.slices[place] for place in _places(terms, level, self.width)))
        return np.unpackbits(shown, axis=1, count=len(self.ids))

    def occurrences(self, doc: int, terms: np.ndarray) -> np.ndarray:
        """How often each of the sorted ``terms`` stands in a document."""
        held = slice(self.ends[doc - 1] if doc else 0, self.ends[doc])
        found = np.zeros(len(terms) + 1, np.int64)
        found[_numbers(terms, self.terms[held])] = self.counts[held]
        return found[:-1]


def _rank_group(group: _Group, block: _Block, leaders: list[list[tuple[int, int]]], best: int) -> None:
    """Enter the documents of a group among the ``leaders`` of each query, as (negative score, id) in order."""
    length = block.lengths(group.lengths)
    # A term adds most just below the next level, and less than 1e6 however often it stands.
    most = [np.zeros(len(length)), *(1e9 * (n - 1) / (1000 * (n - 1) + length) for n in LEVELS[1:]), np.full(len(length), 1e6)]
    steps = np.diff(most, axis=0)
    shown = [group.may_hold(block.terms, level) for level in LEVELS]
    for query, leading in zip(block.queries, leaders, strict=True):
        weights = block.weights[query]
        light = weights.astype(np.float32)  # for faster sums
        bound = sum((light @ each[query].astype(np.float32)) * step for each, step in zip(shown, steps, strict=True))
        bound = bound * (1 + 1e-5)  # for what rounding may have taken
        for doc in np.argsort(-bound, kind="stable").tolist():
            if bound[doc] < (-leading[-1][0] if len(leading) == best else 1):
                break
            times = group.occurrences(doc, block.terms[query])
            score = int(weights @ (1_000_000_000 * times // (1000 * times + length[doc])))
            if score > 0:
                leading.append((-score, int(group.ids[doc])))
                leading.sort()
                del leading[best:]
