"""Removing passages that already occur earlier in the corpus.

A window is a run of ``window`` consecutive words of one document.  Each word
covered by a window whose words also start at an earlier place (a smaller
``doc_id``, or an earlier start in the same document) is removed.

Nearly all windows of a corpus occur once, so they are kept out of the
shuffle by a count-min sketch:

1. Each window is represented by its anchor, the run of ``ANCHOR_WORDS``
   words in it with the smallest hash.  Equal windows have equal anchors, so
   an anchor occurs at least as often as each of its windows.  Every
   partition counts its anchors in its own sketch, sent as lists of used
   cells, and Spark adds the partition sketches up block by block.
2. A second pass over the text keeps the windows whose anchor was counted at
   least twice in every row of the sketch.  The sketch only overestimates,
   so no repeated window is lost.  These windows are then grouped exactly,
   by a 96-bit hash of their words.

The sketch has eight cells for each expected anchor in each of its two rows,
up to ``max_sketch_bytes``.  Beyond that it lets more single windows through
to the exact grouping, which costs time and never changes a result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickline.llm.tables import batched, documents, id_and_text, original_id, rows
from tickline.llm.words import pieces, run_hashes, sliding, spaced, word_hashes

ANCHOR_WORDS = 8
SKETCH_ROWS = 2
CELLS_PER_ANCHOR = 8
BLOCK_CELLS = 32768  # cells of one bitmap of bitmap_construct_agg
BYTES_PER_ANCHOR = 40  # of text, for sizing the sketch
FLUSH_ROWS = 2_000_000


def remove_repeats(docs: DataFrame, window: int = 20, max_sketch_bytes: int = 128 << 20) -> DataFrame:
    """Documents without the passages that occur earlier.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the kept
    words joined by one space.  A document with fewer than ``window`` words
    keeps them all.  Null and empty texts have no words.  ``doc_id`` orders
    the documents, null first; rows that share it are taken as copies of one
    document: none is earlier than the other, and passages removed from one
    are removed from all.
    """
    if window < ANCHOR_WORDS:
        raise ValueError(f"a window needs at least {ANCHOR_WORDS} words")
    texts = id_and_text(docs)
    width = _sketch_width(texts, max_sketch_bytes)
    sketch = docs.sparkSession.sparkContext.broadcast(_repeated_cells(texts, window, width))
    found = texts.mapInArrow(_candidates(window, width, sketch), "key long, doc_id long, place long, run int")
    order = W.partitionBy("key", F.col("place").bitwiseAND(0xFFFFFFFF)).orderBy("doc_id", "place")
    later = found.withColumn("nth", F.rank().over(order)).where("nth > 1 OR run > 0")
    cuts = later.groupBy("doc_id").agg(
        F.collect_list(F.struct(F.shiftright("place", 32).cast("int").alias("start"), "run")).alias("cuts")
    )
    kept = texts.join(cuts, "doc_id", "left").mapInArrow(
        _without(window), "doc_id long, n_words long, n_removed long, text string"
    )
    return kept.withColumn("doc_id", original_id())


def repeated_passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its words, the words removed as repeats, and the SHA-256 of what is left."""
    kept = remove_repeats(documents(spark, root))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _sketch_width(texts: DataFrame, max_bytes: int) -> int:
    """Cells in each row of the sketch."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    wanted = CELLS_PER_ANCHOR * size // BYTES_PER_ANCHOR
    return max(BLOCK_CELLS, min(wanted, max_bytes * 8 // SKETCH_ROWS))


def _repeated_cells(texts: DataFrame, window: int, width: int) -> np.ndarray:
    """The merged sketch as a bitmap: a bit is set where a cell was counted twice or more."""
    counted = texts.mapInArrow(_partition_sketch(window, width), "block int, cells array<int>").repartition("block")
    repeated = counted.select("block", F.explode("cells").alias("cell")).groupBy("block", "cell").count()
    blocks = (
        repeated.where("count > 1").groupBy("block").agg(F.bitmap_construct_agg(F.col("cell").cast("long")).alias("bits"))
    )
    bitmap = np.zeros((SKETCH_ROWS * width // BLOCK_CELLS + 1, BLOCK_CELLS // 8), np.uint8)
    for block, bits in blocks.toLocalIterator():
        bitmap[block] = np.frombuffer(bits, np.uint8)
    return bitmap.reshape(-1)


def _anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window the hash of its anchor; and the hashes of all places that are an anchor of some window."""
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    grams = run_hashes(words, ANCHOR_WORDS)
    reach = window - ANCHOR_WORDS + 1
    lowest = sliding(np.minimum, grams, reach)
    edge = np.zeros(reach - 1, np.uint64)
    return lowest, grams[sliding(np.maximum, np.concatenate((edge, lowest, edge)), reach) == grams]


def _cells(anchors: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """The cell of each anchor in each row of the sketch."""
    for row in range(SKETCH_ROWS):
        yield (anchors % np.uint64(width)).astype(np.int64) + row * width
        anchors = (anchors ^ (anchors >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93)


def _partition_sketch(window: int, width: int) -> Callable:
    def sketch(anchors: list[np.ndarray]) -> pa.RecordBatch:
        cells, counts = np.unique(np.concatenate(list(_cells(np.concatenate(anchors), width))), return_counts=True)
        cells = np.repeat(cells, np.minimum(counts, 2))  # counts above one are all alike here
        blocks, starts = np.unique(cells // BLOCK_CELLS, return_index=True)
        lists = pa.ListArray.from_arrays(
            pa.array(np.append(starts, len(cells)), pa.int32()), pa.array(cells % BLOCK_CELLS, pa.int32())
        )
        return pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), lists], names=["block", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, text in rows(batches):
            held.append(_anchors(word_hashes(text, spaced), window)[1])
            size += len(held[-1])
            if size > FLUSH_ROWS:
                yield sketch(held)
                held, size = [], 0
        if size:
            yield sketch(held)

    return run


def _candidates(window: int, width: int, sketch) -> Callable:
    """Windows that may occur more than once, each distinct one once for a batch of documents.

    Of equal windows within the batch only the earliest is left to compare
    (``run`` 0, ``key`` and the low half of ``place`` hash the words).  The
    others are repeats for certain and come as runs of ``run`` starts under
    a key of their own, so that a passage in very many documents makes few
    rows.
    """

    def repeated(anchors: np.ndarray) -> np.ndarray:
        bitmap, hit = sketch.value, np.ones(len(anchors), bool)
        for cells in _cells(anchors, width):
            hit &= (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1
        return hit

    def settled(held: list[tuple]) -> pa.RecordBatch:
        key, check, doc, start = (np.concatenate(parts) for parts in zip(*held, strict=True))
        order = np.lexsort((start, doc, check, key))
        key, check, doc, start = key[order], check[order], doc[order], start[order]
        same = np.zeros(len(key), bool)
        same[1:] = (key[1:] == key[:-1]) & (check[1:] == check[:-1])
        first = np.flatnonzero(~same)
        leader = first[np.cumsum(~same) - 1]
        again = np.flatnonzero((doc != doc[leader]) | (start != start[leader]))
        again = again[np.lexsort((start[again], doc[again]))]
        new = np.ones(len(again), bool)
        new[1:] = (doc[again][1:] != doc[again][:-1]) | (start[again][1:] != start[again][:-1] + 1)
        heads = np.flatnonzero(new)
        runs = np.diff(np.append(heads, len(again)))
        again = again[heads]
        place = np.concatenate(((start[first] << 32) | check[first], (start[again] << 32) | 0xFFFFFFFF))
        return pa.RecordBatch.from_arrays(
            [
                pa.array(np.concatenate((key[first].view(np.int64), doc[again] * 1_000_003 + start[again]))),
                pa.array(np.concatenate((doc[first], doc[again]))),
                pa.array(place),
                pa.array(np.concatenate((np.zeros(len(first), np.int32), runs.astype(np.int32)))),
            ],
            names=["key", "doc_id", "place", "run"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for doc_id, text in rows(batches):
            words = word_hashes(text, spaced)
            start = np.flatnonzero(repeated(_anchors(words, window)[0]))
            if not len(start):
                continue
            check = (run_hashes(words, window, seed=1)[start] >> np.uint64(33)).astype(np.int64)  # 31 bits
            held.append((run_hashes(words, window)[start], check, np.full(len(start), doc_id), start))
            size += len(start)
            if size > FLUSH_ROWS:
                yield settled(held)
                held, size = [], 0
        if held:
            yield settled(held)

    return run


def _without(window: int) -> Callable:
    """Each document without the words that the windows in ``cuts`` cover."""

    def keep(doc_id: int, text: bytes, cuts: list[dict] | None) -> tuple:
        if not cuts:
            parts = [spaced(piece) for piece in pieces(text)]
            return doc_id, sum(map(len, parts)), 0, b" ".join(b" ".join(part) for part in parts if part)
        words = spaced(text)
        edges = np.zeros(len(words) + 1, np.int64)
        starts = np.minimum([cut["start"] for cut in cuts], len(words))
        ends = np.minimum([cut["start"] + max(cut["run"], 1) - 1 + window for cut in cuts], len(words))
        np.add.at(edges, starts, 1)
        np.add.at(edges, ends, -1)
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        return doc_id, len(words), len(words) - len(kept), b" ".join([words[i] for i in kept])

    schema = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
    return lambda batches: batched((keep(*row) for row in rows(batches)), schema, size=200)
