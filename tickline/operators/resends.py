"""Finding chunks of lines that one submitted file repeats from another.

Files are compared at their *edges*: the places where a line differs from the
one before.  Every chunk with two different lines holds an edge, and an edge
knows how far its equal lines reach on both sides.  So a match of two edges
tells by itself whether the chunk goes on beyond them, and only the first and
last match of a chunk are shuffled, however long it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickline.operators.timeseries import with_adjacent

FILE = ["feed", "file_name"]
# Lines of one file that a task looks at together.
LINES_PER_BIN = 50_000


def line_edges(lines: DataFrame, lines_per_bin: int = LINES_PER_BIN) -> DataFrame:
    """The places of each file where the text changes from one line to the next.

    ``at`` is the number of the line after the edge, ``above`` and ``below``
    are the digests of the lines around it (NULL where there is none).
    ``up`` and ``down`` are the edges next to it, or NULL.
    """
    digest = F.unhex(F.sha2("line", 256))
    here = lines.select(*FILE, F.col("line_no").alias("at"), digest.alias("below"))
    after = lines.select(*FILE, (F.col("line_no") + 1).alias("at"), digest.alias("above"))
    around = here.unionByName(after, allowMissingColumns=True).groupBy(*FILE, "at").agg(F.max("above").alias("above"), F.max("below").alias("below"))
    edges = around.where(~F.col("above").eqNullSafe(F.col("below"))).withColumn("__b", F.floor(F.col("at") / lines_per_bin))
    return with_adjacent(edges, FILE, "at", ["above", "below"], before="up", after="down").drop("__b")


def resent_chunks(lines: DataFrame, lines_per_bin: int = LINES_PER_BIN) -> DataFrame:
    """Every longest stretch of lines that two files of a feed have in common.

    ``lines`` have ``feed``, ``file_name``, ``line_no`` and ``line``; a row
    may be there more than once.  One row per stretch and pair of places:
    ``file_a`` (first in code-point order), ``start_a``, ``file_b``,
    ``start_b`` and ``lines``.  Stretches of one repeated text are left out.
    """
    edges = line_edges(lines, lines_per_bin).where(F.col("above").isNotNull() & F.col("below").isNotNull())
    texts = ["feed", "above", "below"]
    # Files are paired first, so that an edge that is frequent in one file only meets no other edge.
    files = edges.select(*texts, "file_name").distinct()
    a, b = (files.withColumnRenamed("file_name", f"file_{side}") for side in "ab")
    pairs = a.join(b, texts).where(F.col("file_a") < F.col("file_b"))

    def side(name: str) -> DataFrame:
        place = F.struct("at", "up", "down").alias(f"in_{name}")
        return edges.select(*texts, F.col("file_name").alias(f"file_{name}"), place)

    met = pairs.join(side("a"), [*texts, "file_a"]).join(side("b"), [*texts, "file_b"])
    at_a, at_b = F.col("in_a.at"), F.col("in_b.at")
    above = [F.col(f"in_{s}.at") - F.col(f"in_{s}.up.at") for s in "ab"]
    below = [F.col(f"in_{s}.down.at") - F.col(f"in_{s}.at") for s in "ab"]
    goes_up = (above[0] == above[1]) & (F.col("in_a.up.above") == F.col("in_b.up.above"))
    goes_down = (below[0] == below[1]) & (F.col("in_a.down.below") == F.col("in_b.down.below"))
    ends = met.select(
        "feed", "file_a", "file_b", (at_b - at_a).alias("offset"), at_a.alias("at"),
        F.when(~F.coalesce(goes_up, F.lit(False)), at_a - F.least(*above)).alias("first"),
        F.when(~F.coalesce(goes_down, F.lit(False)), at_a + F.least(*below)).alias("end"),
    ).where(F.col("first").isNotNull() | F.col("end").isNotNull())
    # Along one offset the ends alternate: where a chunk begins, the next row is where it ends.
    along = Window.partitionBy("feed", "file_a", "file_b", "offset").orderBy("at")
    whole = ends.withColumn("end", F.coalesce("end", F.lead("end").over(along))).where(F.col("first").isNotNull())
    return whole.select(
        "feed", "file_a", F.col("first").alias("start_a"), "file_b", (F.col("first") + F.col("offset")).alias("start_b"),
        (F.col("end") - F.col("first")).alias("lines"),
    )
