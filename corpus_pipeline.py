"""From raw documents to packed training rows.

Each stage takes the documents that the one before it kept and returns them
with the same columns; the last one returns where their tokens go.  The first
stage also gives each row a number, ``row_id``, by which later stages reject
rows, since a ``doc_id`` can be null or repeat.  ``run`` applies all stages,
writing each result to the session's shared work folder before the next stage
reads it.  The numbers hold only in what is written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.contamination import contamination
from tickline.llm.credentials import known_credentials, learn_format, redact
from tickline.llm.packing import pack_table
from tickline.llm.quality import keep_good, trained_on
from tickline.llm.simhash import near_copies
from tickline.llm.tables import documents, staged
from tickline.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts, with their ``row_id``."""
    return keep_good(docs, trained_on(docs, sf_dir)).withColumn("row_id", F.monotonically_increasing_id())


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near-copies: of those with the smallest id (null before all others) the first."""
    found = near_copies(_by_row(docs), words=4, radius=4).select(F.col("doc_id").alias("row_id"), "component_id")
    groups = staged(found.join(docs.select("row_id", "doc_id"), "row_id"))
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_id"))["row_id"].alias("row_id"))
    return _without(docs, groups.join(first.select("row_id"), "row_id", "left_anti"))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    found = contamination(_by_row(docs), read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.where("contaminated").select(F.col("doc_id").alias("row_id")))


def free_of_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with the credentials in their text replaced."""
    clean = redact(docs, learn_format(known_credentials(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in training rows of 2048."""
    return pack_table(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", good_quality),
    ("near_copies", one_of_near_copies),
    ("benchmarks", free_of_benchmarks),
    ("credentials", free_of_credentials),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table under ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs


def _by_row(docs: DataFrame) -> DataFrame:
    """``docs`` with the number of each row as its id."""
    return docs.withColumn("doc_id", F.col("row_id"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows in ``rejected``, written first so that Spark knows its size when it plans the join."""
    return docs.join(staged(rejected.select("row_id")), "row_id", "left_anti").select(docs.columns)
