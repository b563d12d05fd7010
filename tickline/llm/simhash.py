"""Grouping near-copies of documents by the distance of their SimHash fingerprints.

A fingerprint has 64 bits; each is set where more than half of the hashes of
the document's word shingles have it set.  Documents link when their
fingerprints differ in at most ``radius`` bits, and linked documents form one
component.

Linked fingerprints agree in some choice of bit blocks, because ``radius``
differing bits touch at most ``radius`` blocks.  Each distinct fingerprint is
therefore dealt once for every such choice to the shard of fingerprints that
agree with it there.  A shard holds its fingerprints in a BK-tree, whose
children hang on edges labelled with their distance to the parent, and a
search follows only the edges whose label is within the radius of the
distance to the node it stands on.

The blocks get smaller, and the agreeing bits more, as the corpus grows, so
that chance neighbours stay few in a shard.  A shard that is large all the
same (many near-copies of one text) is cut into parts, and a task compares
one part's tree with one other part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickline.llm.graph import connected_components
from tickline.llm.tables import batched, documents, id_and_text, original_id, rows, staged
from tickline.llm.words import pieces, spaced

SEED = 42
SHARD_LOAD = 64  # chance members of a shard to allow for
MAX_SHARD = 1000  # fingerprints in one tree


def fingerprints(docs: DataFrame, words: int = 4) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a 64-bit number) of every document.

    A-Z count as lower case.  A shingle is ``words`` consecutive words joined
    by a space, repeats included; a shorter document is one shingle, and one
    without words has the fingerprint zero.
    """

    def shingles(text: bytes) -> Iterator[np.ndarray]:
        before: list[bytes] = []
        short = True
        for piece in pieces(text.lower()):
            found = before + spaced(piece)
            joined = [b" ".join(found[i : i + words]) for i in range(len(found) - words + 1)]
            yield np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in joined), np.uint64, len(joined))
            before = found[len(joined) :]
            short = short and not joined
        if short and before:
            yield np.array([xxhash.xxh64_intdigest(b" ".join(before), SEED)], np.uint64)

    def fingerprint(doc_id: int, text: bytes) -> tuple[int, int]:
        ones, n = np.zeros(64, np.int64), 0
        for hashes in shingles(text):
            n += len(hashes)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        return doc_id, int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])

    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])
    return id_and_text(docs).mapInArrow(
        lambda batches: batched((fingerprint(*row) for row in rows(batches)), schema), "doc_id long, fingerprint long"
    )


def near_copies(docs: DataFrame, words: int = 4, radius: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (the smallest linked ``doc_id``) of every document.

    Repeated rows and exact copies share a fingerprint and so a component;
    documents without words form one component.  A null ``doc_id`` counts as
    the smallest, and its component is null.
    """
    prints = staged(fingerprints(docs, words))
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    components = connected_components(_links(distinct, radius))
    groups = distinct.join(components, distinct["first_id"] == components["node"], "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component")
    )
    return prints.join(groups, "fingerprint").select(
        original_id(), "fingerprint", F.nullif("component", F.lit(-(2**63))).alias("component_id")
    )


def near_copy_components(spark: SparkSession, root: str) -> DataFrame:
    """The near-copy component of every document, by 4-word shingles and at most 4 differing bits."""
    found = near_copies(documents(spark, root), words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def _agreeing_bits(size: int, radius: int) -> list[int]:
    """Masks of which linked fingerprints agree in at least one, so many bits wide that chance matches are few."""
    blocks = radius + 1
    while size / 2 ** (64 * (blocks - radius) / blocks) > SHARD_LOAD and blocks < 2 * radius + 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:], strict=False)]
    masks = [sum(chosen) for chosen in combinations(bits, blocks - radius)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]


def _links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a``-``b`` between documents that join all fingerprints within the radius, without listing every pair."""
    masks = _agreeing_bits(distinct.count(), radius)
    choices = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).alias("mask")) for i, m in enumerate(masks)])
    shards = distinct.select("fingerprint", "first_id", F.inline(choices)).select(
        "choice", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("agreed"), "fingerprint", "first_id"
    )
    shard = ["choice", "agreed"]
    large = shards.groupBy(shard).count().where(f"count > {MAX_SHARD}")
    dealt = (
        shards.join(large, shard, "left")
        .withColumn("parts", F.coalesce(F.ceil(F.col("count") / MAX_SHARD), F.lit(1)).cast("int"))
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), "parts").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            *shard, F.least("part", "other").alias("tree"), F.greatest("part", "other").alias("asks"), "part",
            F.col("fingerprint"), F.col("first_id"),
        )
    )
    task = [*shard, "tree", "asks"]
    return dealt.repartition(*task).sortWithinPartitions(*task, "part").mapInArrow(_search(radius), "a long, b long")


class BKTree:
    """Fingerprints by distance: each child hangs on the edge labelled with its distance to the parent."""

    def __init__(self) -> None:
        self.prints: list[int] = []
        self.edges: list[dict[int, int]] = []

    def add(self, fingerprint: int) -> int:
        """Add a fingerprint and return its number, which counts up from 0."""
        new, node = len(self.prints), 0
        self.prints.append(fingerprint)
        self.edges.append({})
        while node != new:
            node = self.edges[node].setdefault((self.prints[node] ^ fingerprint).bit_count(), new)
        return new

    def within(self, fingerprint: int, radius: int) -> Iterator[int]:
        """Numbers of the fingerprints that differ in at most ``radius`` bits."""
        left = [0] if self.prints else []
        while left:
            node = left.pop()
            distance = (self.prints[node] ^ fingerprint).bit_count()
            if distance <= radius:
                yield node
            edges = self.edges[node]
            if edges:
                left += [child for edge, child in edges.items() if abs(edge - distance) <= radius]


def _search(radius: int) -> Callable:
    """Links within each shard, given row by row in the order of the shards.

    A row of the tree's own part is looked up and added; a row of the other
    part is only looked up.  A link is left out where earlier ones already
    join its ends, so a shard gives fewer links than it has members.
    """

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        current, tree, ids, root = None, BKTree(), [], {}

        def find(x: int) -> int:
            while root.setdefault(x, x) != x:
                root[x] = x = root[root[x]]
            return x

        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view(np.uint64).tolist()
            names = ["choice", "agreed", "tree", "asks", "part", "first_id"]
            columns = [batch.column(name).to_pylist() for name in names]
            for choice, agreed, first, second, part, doc_id, fingerprint in zip(*columns, prints, strict=True):
                if (choice, agreed, first, second) != current:
                    current, tree, ids, root = (choice, agreed, first, second), BKTree(), [], {}
                for node in tree.within(fingerprint, radius):
                    a, b = find(doc_id), find(ids[node])
                    if a != b:
                        root[a] = b
                        yield doc_id, ids[node]
                if part == first:
                    tree.add(fingerprint)
                    ids.append(doc_id)

    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])
    return lambda batches: batched(links(batches), schema)
