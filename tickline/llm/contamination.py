"""Finding passages of benchmark items in training text.

An item is cut into windows of ``window`` consecutive words (an item with
fewer words, but not none, is one window).  A document's text is cut into
blocks of half a window, so every occurrence of a window holds one block
whole.  The hash of each block is looked up in the set of all such parts of
windows.  The matches, few beside the text, then go back to their documents,
where the whole window is compared word by word.  All of it is done with
Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.tables import documents, staged
from tickline.sources.tables import read_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_BROADCAST_PARTS = 1_000_000


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: float = 0.05) -> DataFrame:
    """How much of each document stands in benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence
    of a window), ``items`` (the sorted ids, as strings, of the items with an
    occurrence) and ``contaminated`` (some word is hit, and at least
    ``share`` of all).  A-Z count as lower case.  Null and empty texts have
    no words.  Items without an id count for ``n_hit`` only.  Rows alike in
    ``doc_id`` and ``text`` are one document and give one row; rows that
    share only the id stay apart.
    """
    parts = _window_parts(benchmark, window)
    sizes = sorted(row[0] for row in parts.select("size").distinct().collect())  # at most half a window
    if parts.count() <= MAX_BROADCAST_PARTS:
        parts = F.broadcast(parts)
    texts = docs.select(docs["doc_id"], docs["text"], F.xxhash64(docs["text"]).alias("text_hash"))
    claims = staged(_claims(texts, parts, sizes))
    same = texts["doc_id"].eqNullSafe(claims["claimed_id"]) & (texts["text_hash"] == claims["claimed_hash"])
    read = texts.join(claims, same, "left").select("doc_id", "text_hash", _words(F.col("text")).alias("words"), "claims")
    confirmed = F.filter("claims", lambda claim: F.slice("words", claim["start"] + 1, F.size(claim["run"])) == claim["run"])
    hits = read.select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.coalesce(confirmed, F.array().cast(claims.schema["claims"].dataType)).alias("hits"),
    )
    spans = F.transform("hits", lambda hit: F.struct(hit["start"].alias("start"), (hit["start"] + F.size(hit["run"])).alias("end")))
    items = F.flatten(F.transform("hits", lambda hit: hit["item_ids"]))
    found = hits.select(
        "doc_id", "text_hash", "n_words", _covered(F.sort_array(spans)).alias("n_hit"), F.sort_array(F.array_distinct(items)).alias("items")
    ).distinct()
    bad = (F.col("n_hit") > 0) & (F.col("n_hit") >= share * F.col("n_words"))
    return found.select("doc_id", "n_words", "n_hit", "items", bad.alias("contaminated"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the benchmark passages it holds: 13-word windows, contaminated from a twentieth of its words."""
    found = contamination(documents(spark, root), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def _claims(texts: DataFrame, parts: DataFrame, sizes: list[int]) -> DataFrame:
    """For each text with a block that is part of a window: the windows that may stand there, and where.

    Only the hashes of blocks and their places meet the windows, not the words.
    """
    blocks = F.concat(F.array().cast("array<bigint>"), *[_block_hashes("words", size) for size in sizes])
    split = texts.select("doc_id", "text_hash", _words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    looked_up = split.select("doc_id", "text_hash", "n_words", F.posexplode(blocks).alias("at", "hash"))
    before, start = F.lit(0), F.lit(-1)
    for size in sizes:
        start = F.when(F.col("size") == size, (F.col("at") - before) * size - F.col("skipped")).otherwise(start)
        before = before + F.floor(F.col("n_words") / size).cast("int")
    placed = looked_up.join(parts, "hash").select("doc_id", "text_hash", start.alias("start"), "run", "item_ids")
    return (
        placed.where(F.col("start") >= 0)
        .groupBy(F.col("doc_id").alias("claimed_id"), F.col("text_hash").alias("claimed_hash"))
        .agg(F.collect_set(F.struct("start", "run", "item_ids")).alias("claims"))
    )


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text.cast("string"), F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(WORD), F.lit(0))


def _block_hashes(words: str, size: int) -> Column:
    """A hash for each whole block of ``size`` words."""
    n = F.floor(F.size(words) / size).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.xxhash64(F.slice(words, i * size + 1, size)))
    return F.when(n > 0, blocks).otherwise(F.array().cast("array<bigint>"))


def _window_parts(benchmark: DataFrame, window: int) -> DataFrame:
    """Each part of a window that can fall on a block of a document.

    ``hash`` and ``size`` are of the part, ``skipped`` counts the words of
    the window before it, and ``run`` and ``item_ids`` are the window.
    """
    items = benchmark.select(benchmark["item_id"].cast("string").alias("item_id"), _words(benchmark["text"]).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("words") - length + 1))
    runs = items.where(F.size("words") > 0).select("item_id", "words", length.alias("length"), starts.alias("i"))
    windows = runs.groupBy(F.slice("words", F.col("i"), F.col("length")).alias("run")).agg(
        F.collect_set("item_id").alias("item_ids")
    )
    sized = windows.withColumn("size", F.floor((F.size("run") + 1) / 2).cast("int"))
    return sized.withColumn("skipped", F.explode(F.sequence(F.lit(0), F.size("run") - F.col("size")))).withColumn(
        "hash", F.xxhash64(F.slice("run", F.col("skipped") + 1, F.col("size")))
    )


def _covered(spans: Column) -> Column:
    """Number of words inside any of the sorted ``spans``."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(seen: Column, span: Column) -> Column:
        new = F.greatest(span["end"] - F.greatest(span["start"], seen["end"]), F.lit(0))
        return F.struct(F.greatest(seen["end"], span["end"]).alias("end"), (seen["n"] + new).alias("n"))

    return F.aggregate(spans, start, add, lambda seen: seen["n"])
