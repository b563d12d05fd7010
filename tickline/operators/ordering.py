"""Global ordering with consecutive ranks, without gathering rows in one task.

A window ``row_number() OVER (ORDER BY ...)`` with no partition moves every
row into a single task.  Instead the rows are range-partitioned and sorted in
parallel, the sorted result is checkpointed (a reliable copy in the shared
checkpoint folder, which also pins each row's partition and position), and
each partition's first rank comes from a running sum over the per-partition
row counts: a table with one row per partition, broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.session import ensure_checkpoint_dir

# monotonically_increasing_id() puts the partition index above bit 33.
_PARTITION_SHIFT = 33


def global_rank(df: DataFrame, order: Sequence[str], name: str = "rank") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ascending ``order``.

    NULLs sort last.  Rows equal in every ``order`` column take consecutive
    ranks in an unspecified order among themselves.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Cache the sort so the checkpoint writes it without sorting a second time.
    sorted_rows = df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).persist()
    ordered = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    part = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(part.cast("bigint"), _PARTITION_SHIFT)
    indexed = ordered.select("*", part.alias("__part"), local.alias("__local"))
    counts = indexed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    # One row per partition: a bounded table, safe to order in one task and broadcast.
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    ranked = indexed.join(F.broadcast(offsets), "__part")
    return ranked.select(
        *df.columns, (F.col("__offset") + F.col("__local") + 1).cast("bigint").alias(name)
    )
