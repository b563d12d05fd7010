"""Finding licence notices in text by diagonal voting.

Every run of two words of every document is looked up among the runs of the
known notices.  A hit at document word ``at`` and notice word ``position``
votes for the diagonal ``at - position``: an undisturbed copy of the notice
puts all its votes on one diagonal.  Inserted or dropped words move the rest
of a copy to a neighbouring diagonal, so neighbours are merged before the
votes are counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickline.llm.tables import documents, id_and_text, original_id, rows
from tickline.llm.words import plain, run_hashes, word_hashes

GRAM = 2
BATCH_WORDS = 200_000
# Phrases that must stand in the text word for word.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
# Notices of which most words must stand in the text, in about the same order.
NOTICES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-notice": "this work is licensed under a creative commons attribution international license",
    "gnu-notice": "this work is licensed under the gnu general public license version 3",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
}


def find_notices(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
    slack: int = 3, coverage: float = 0.8,
) -> DataFrame:
    """The licence phrases and notices in every document.

    Returns ``doc_id``, ``n_words`` and ``spans``: an array of ``label``,
    ``start`` and ``end`` (words, from 0, end exclusive) and ``score``, the
    share of the notice's word pairs found, 1 for phrases.  Neighbouring
    diagonals are merged when at most ``slack`` words apart, and a notice
    counts from a score of ``coverage``.  A-Z count as lower case.  Null and
    empty texts have no words.  Rows alike in ``doc_id`` and ``text`` are one
    document and give one row.
    """
    if set(phrases) & set(notices):
        raise ValueError("a label names either a phrase or a notice")
    known = F.broadcast(_template_grams(docs.sparkSession, phrases, notices))  # one row a word of the templates
    key = ["doc_id", "text_hash", "n_words"]
    grams = id_and_text(docs).mapInArrow(_grams, "doc_id long, text_hash long, n_words long, grams array<long>")
    hits = (
        grams.select(*key, F.posexplode("grams").alias("at", "gram"))
        .join(known, "gram", "left")
        .where("at = 0 OR label IS NOT NULL")  # the first entry stands for the document itself
        .withColumn("diagonal", F.col("at") - 1 - F.col("position"))
    )
    votes = hits.groupBy(*key, "label", "exact", "size", "diagonal").agg(F.collect_set("position").alias("positions"))
    in_order = W.partitionBy(*key, "label").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(in_order) > slack)
    merged = (
        votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("copy", F.sum("apart").over(in_order))
        .groupBy(*key, "label", "exact", "size", "copy")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("positions")))).alias("found"),
            F.min(F.col("diagonal") + F.array_min("positions")).alias("start"),
            (F.max(F.col("diagonal") + F.array_max("positions")) + GRAM).alias("end"),
        )
        .withColumn("score", F.col("found") / F.col("size"))
    )
    # Chance pairs spread over the text don't make a copy: the span may not be much longer than the notice.
    compact = F.col("end") - F.col("start") <= (F.col("size") + GRAM - 1) / coverage + slack
    verified = F.when(F.col("exact"), F.col("score") == 1).otherwise((F.col("score") >= coverage) & compact)
    span = F.when(verified, F.struct("label", "start", "end", "score"))
    return merged.groupBy(*key).agg(F.sort_array(F.collect_list(span)).alias("spans")).select(original_id(), "n_words", "spans")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its licence labels, and the number and ends of its exact phrases."""
    base = F.filter("spans", lambda span: span["label"].isin(*PHRASES))
    return find_notices(documents(spark, root)).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"),
        F.array_max(base["start"]).cast("long").alias("last_word"),
        _joined(base["label"]).alias("base_labels"), _joined(F.col("spans.label")).alias("labels"),
        F.coalesce(F.array_max("spans.score"), F.lit(0.0)).alias("score"),
    )


def _joined(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")


def _template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    found = []
    for exact, templates in ((True, phrases), (False, notices)):
        for label, text in templates.items():
            grams = run_hashes(word_hashes(text.encode(), plain), GRAM).view(np.int64).tolist()
            if not grams:
                raise ValueError(f"{label} needs at least {GRAM} words")
            found += [(gram, label, exact, len(grams), position) for position, gram in enumerate(grams)]
    return spark.createDataFrame(found, "gram long, label string, exact boolean, size int, position int")


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes of every document's word pairs, after one entry that stands for the document."""

    def joined(held: list[tuple]) -> pa.RecordBatch:
        doc_ids, hashes, n_words, grams = zip(*held, strict=True)
        ends = np.cumsum([0, *map(len, grams)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(grams)))
        columns = [pa.array(doc_ids), pa.array(hashes, pa.int64()), pa.array(n_words), lists]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "n_words", "grams"])

    held, size = [], 0
    for doc_id, text in rows(batches):
        text_hash = xxhash.xxh3_64_intdigest(text) - 2**63
        words = word_hashes(text, plain)
        held.append((doc_id, text_hash, len(words), np.append(text_hash, run_hashes(words, GRAM).view(np.int64))))
        size += len(words)
        if size > BATCH_WORDS:
            yield joined(held)
            held, size = [], 0
    if held:
        yield joined(held)
