"""Packing token sequences of documents into training rows of fixed length.

Documents are cut only where they are longer than a row.  Pieces above a
third of a row's capacity fit at most two to a row, so they are matched
greedily: the longest with the longest that still fits beside it.  Shorter
pieces then go, longest first, to the row with the tightest gap that holds
them.

A piece is known to the packing by its length alone, and there are only as
many lengths as a row has places.  So the driver packs the counts of each
length, many equal rows at a time, and Spark deals the pieces of each length
to the places planned for that length.
"""

from __future__ import annotations

import base64
import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickline.llm.tables import batched, documents, id_and_text, original_id, rows, staged

# How byte-level vocabularies split text before merging: contractions, words, numbers, signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_GROUP = 400  # pieces of one length numbered in one task


def token_pieces(
    docs: DataFrame, ranks_file: str, capacity: int = 2048, end_id: int = 0, tokenizer_file: str | None = None
) -> DataFrame:
    """The token ids of every document, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document
    before it), ``length`` and ``ids`` (little-endian unsigned 32-bit
    numbers).  ``ranks_file`` holds a byte-level vocabulary, one base64 token
    and its id a line.  ``end_id`` closes each document, so null and empty
    texts have one id.  The first piece of a long document takes the odd
    length; the others are full.

    tiktoken stops at a run of white space of about a million characters.
    Such texts are encoded with tokenizers, far slower, from the same
    vocabulary in ``tokenizer_file``; without that file they are an error.
    """
    with open(ranks_file, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    tokenizer = None
    if tokenizer_file is not None:
        with open(tokenizer_file, encoding="utf-8") as file:
            tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encoding = _encoding(ranks.value)
        for doc_id, text in rows(batches):
            try:
                found = encoding.encode_to_numpy(text.decode(), disallowed_special=())
            except ValueError:
                if tokenizer is None:
                    raise
                found = _encoded_slowly(text.decode(), tokenizer)
            ids = np.append(found, end_id).astype("<u4")
            ends = range(len(ids) - (len(ids) - 1) // capacity * capacity, len(ids) + 1, capacity)
            for piece, end in enumerate(ends):
                start = max(0, end - capacity) if piece else 0
                yield doc_id, piece, start, end - start, ids[start:end].tobytes()

    schema = pa.schema(
        [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
    )
    return (
        id_and_text(docs)
        .mapInArrow(
            lambda batches: batched(cut(batches), schema, size=500),
            "doc_id long, piece int, start long, length long, ids binary",
        )
        .withColumn("doc_id", original_id())
    )


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` of the row each is put in.

    Needs the columns ``doc_id``, ``piece`` and ``length`` (1 to
    ``capacity``) and keeps all others.  Every row is filled without gaps
    from offset 0.  Repeated pieces are packed each for itself.  ``pieces``
    is read twice, so it should be a written table.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = pieces.sparkSession.sparkContext.broadcast(_places(_plan(counts, capacity)))
    numbered = _numbered(pieces, counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, table = places.value
        for batch in batches:
            length, nth = (batch.column(name).to_numpy() for name in ("length", "nth"))
            found = table[np.searchsorted(keys, _key(length, nth), side="right") - 1]
            step = nth - found[:, 0]
            sequence, offset = found[:, 1] + step // found[:, 2], found[:, 3] + step % found[:, 2] * length
            kept = batch.drop_columns(["nth"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(sequence), pa.array(offset)], names=[*kept.schema.names, "sequence_id", "offset"]
            )

    schema = pieces.schema.add("sequence_id", "long").add("offset", "long")
    return numbered.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The training rows themselves: ``sequence_id`` and the joined ``ids`` of its pieces in order."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts["ids"], F.lit(b""), lambda whole, part: F.concat(whole, part))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document goes in training rows of 2048 tokens, with a checksum of its ids."""
    return pack_table(documents(spark, root), os.environ["TOKENIZER_DIR"])


def pack_table(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """Pack ``docs`` into rows of 2048 tokens, giving a checksum in place of each piece's ids."""
    ranks_file, tokenizer_file = (os.path.join(tokenizer_dir, f"byte_bpe_50k.{kind}") for kind in ("tiktoken", "json"))
    pieces = token_pieces(docs, ranks_file, tokenizer_file=tokenizer_file)
    return pack(staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def _encoded_slowly(text: str, definition: Broadcast[str]) -> list[int]:
    tokenizer = Tokenizer.from_str(definition.value)
    tokenizer.encode_special_tokens = True  # markers in a text are ordinary text, as for tiktoken above
    return tokenizer.encode(text, add_special_tokens=False).ids


def _plan(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Groups of equal rows: how many, and the (length, repeats) of their pieces in order."""
    left = dict(counts)
    large = sorted(length for length in left if 3 * length > capacity)
    gaps: list[int] = []  # sorted
    by_gap: dict[int, list[tuple[int, list[tuple[int, int]]]]] = {}

    def put(gap: int, rows_: int, content: list[tuple[int, int]]) -> None:
        if gap not in by_gap:
            insort(gaps, gap)
        by_gap.setdefault(gap, []).append((rows_, content))

    while large:
        first = large[-1]
        i = bisect_left(large, capacity - first + 1) - 1
        if i == len(large) - 1 and left[first] == 1:
            i -= 1  # the last of its length can't pair with itself
        if i < 0:
            put(capacity - first, left[first], [(first, 1)])
            left[first] = 0
        else:
            second = large[i]
            same = second == first
            n = left[first] // 2 if same else min(left[first], left[second])
            put(capacity - first - second, n, [(first, 2)] if same else [(first, 1), (second, 1)])
            left[first] -= n
            left[second] -= n
        large = [length for length in large if left[length]]
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        while left[length]:
            i = bisect_left(gaps, length)
            if i == len(gaps):
                put(capacity, -(-left[length] // (capacity // length)), [])
                continue
            gap = gaps[i]
            rows_, content = by_gap[gap].pop()
            fit = gap // length
            full = min(rows_, left[length] // fit)
            used = full or 1
            repeats = fit if full else left[length]
            put(gap - repeats * length, used, [*content, (length, repeats)])
            left[length] -= used * repeats
            if rows_ > used:
                by_gap[gap].append((rows_ - used, content))
            if not by_gap[gap]:
                del by_gap[gap], gaps[bisect_left(gaps, gap)]
    return [group for groups in by_gap.values() for group in groups if group[1]]


def _key(length: np.ndarray, nth: np.ndarray) -> np.ndarray:
    return (length << 48) | nth


def _places(plan: list[tuple[int, list[tuple[int, int]]]]) -> tuple[np.ndarray, np.ndarray]:
    """By length and number of a piece: the first number of its group, first row, pieces a row, and first offset."""
    given: dict[int, int] = {}
    keys, table, sequence = [], [], 0
    for rows_, content in plan:
        offset = 0
        for length, repeats in content:
            first = given.get(length, 0)
            keys.append((length << 48) | first)
            table.append((first, sequence, repeats, offset))
            given[length] = first + rows_ * repeats
            offset += repeats * length
        sequence += rows_
    order = np.argsort(np.array(keys, np.int64))
    return np.array(keys, np.int64)[order], np.array(table, np.int64).reshape(-1, 4)[order]


def _numbered(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """``pieces`` with ``nth``, which numbers those of one length from 0.

    Pieces of a common length are spread over many groups; a group's numbers
    start where the groups before it end.
    """
    groups = max(1, -(-max(counts.values(), default=0) // RANK_GROUP))
    dealt = pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    sizes = dealt.groupBy("length", "deal").count()
    before = W.partitionBy("length").orderBy("deal").rowsBetween(W.unboundedPreceding, -1)
    firsts = sizes.select("length", "deal", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = W.partitionBy("length", "deal").orderBy("doc_id", "piece")
    return (
        dealt.withColumn("nth", F.row_number().over(within) - 1)
        .join(firsts, ["length", "deal"])
        .select(*pieces.columns, (F.col("nth") + F.col("first")).alias("nth"))
    )
