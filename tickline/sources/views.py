"""Spark SQL over named stage results.

A stage's DataFrame can be queried in SQL text: frames are passed by name and
referenced as ``{name}``, and values are bound to ``:name`` parameter markers,
so no value is ever spliced into the SQL text.  Catalyst plans the text like
the DataFrame API, so filters still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, text: str, args: Mapping[str, Any] | None = None, **frames: DataFrame) -> DataFrame:
    """Run ``text`` with ``{name}`` bound to ``frames[name]`` and ``:name`` to ``args[name]``."""
    return spark.sql(text, args=dict(args or {}), **frames)
