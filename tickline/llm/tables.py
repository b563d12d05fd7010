"""Reading text tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.session import run_folder
from tickline.sources.tables import read_table

# Stands for a null document id, so that ids can be compared, sorted and joined as numbers.
NULL_ID = -(2**63)


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table under ``root``."""
    return read_table(spark, root, "documents")


def id_and_text(docs: DataFrame) -> DataFrame:
    """``doc_id`` as a number (null: ``NULL_ID``) and ``text`` as UTF-8 bytes (null: empty)."""
    return docs.select(
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NULL_ID)).alias("doc_id"),
        F.coalesce(docs["text"].cast("string"), F.lit("")).cast("binary").alias("text"),
    )


def original_id() -> F.Column:
    """``doc_id`` with ``NULL_ID`` turned back into null."""
    return F.nullif(F.col("doc_id"), F.lit(NULL_ID)).alias("doc_id")


def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches as tuples, converted one at a time to keep long texts few in memory."""
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            yield tuple(value.as_py() for value in row)


def batched(records: Iterator[tuple], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    """Arrow batches of ``size`` records at most."""
    held: list[tuple] = []
    for record in records:
        held.append(record)
        if len(held) >= size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(held: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*held, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(values, kind) for values, kind in zip(columns, schema.types, strict=True)], schema=schema
    )


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in the session's shared work folder and read back.

    The written copy outlives a lost executor and is scanned, with column
    pruning, by every later step that needs it.
    """
    path = run_folder(df.sparkSession, "llm")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
