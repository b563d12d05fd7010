"""Linking embeddings that nearly coincide, by nearest-neighbour descent.

Each vector keeps a short list of its nearest neighbours so far.  The first
lists come from vectors that fall on the same sides of random planes.  Then,
round by round, every vector introduces the members of its neighbourhood to
each other, so that neighbours of neighbours find their way into the lists,
until the rounds find hardly any new links.

A list whose every entry is a link is too short to show all of them, so it
grows.  Where even the longest lists are full, the vectors lie in a dense
region.  Each group of vectors on the same sides also gives a few links that
join all its members that link, which tells the regions apart.  Members within
half the linking angle of a region's centre all link with each other, so they
are counted; only the others are compared with the members of their region.

Every new set of planes is drawn apart from those before.  So the share of the
links it shows that were known already measures how many had been found,
however rare links are.  New sets follow until that share is high enough, and
until a pair that just links has had a fair chance to fall on the same sides.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tickline.llm.graph import connected_components
from tickline.llm.tables import batched, rows, staged
from tickline.sources.tables import read_table

log = logging.getLogger(__name__)

LIST = 8  # neighbours kept for each vector
LONG_LIST = 32  # of those that link
TABLES = 4  # sets of random planes
SIDE_LOAD = 64  # vectors to expect on the same sides of all planes of a set
BLOCK = 256  # vectors compared with each other at once
MAX_ROUNDS = 4


def link_neighbours(vectors: DataFrame, least: float = 0.98, recall: float = 0.99) -> DataFrame:
    """Which rows of ``vectors`` have a near-duplicate with the same label.

    Returns ``vec_id``, ``n_links`` (other rows with a cosine of at least
    ``least``), ``component_id`` (the smallest ``vec_id`` reachable by
    links) and ``kept`` (whether that is the row itself).  Cosines are
    computed in double precision.  A vector that is null, zero, or holds a
    null or non-finite component links with nothing, and neither does one
    without a label or one of another length.  Equal vectors are compared
    once and all link with each other.  ``vec_id`` must not repeat.

    The search ends once at least ``recall`` of the links are found: both of
    those that the last planes show, and in expectation of those at ``least``.
    """
    given = vectors.select(vectors["vec_id"], vectors["label"], vectors["embedding"].alias("vector"))
    sound = F.forall("vector", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False)))
    usable = F.coalesce(sound & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    points = staged(
        given.where(usable).groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    largest = points.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    lists, components = None, None
    joined = points.select(F.col("node").alias("a"), F.col("node").alias("b")).limit(0)
    for seed in count():
        near = staged(_compared(_same_sides(points, seed), least))
        found = 0.0 if lists is None else _known(_links(near, least), lists, components, least)
        log.info("links of planes %d that were known: %.4f", seed, found)
        joined = joined.union(_links(near, least))
        lists = _descend(points, staged(_nearest(near, lists, least)), least)
        components = staged(connected_components(joined.union(_links(lists, least))))
        if found >= recall and _chance(largest, least, seed + 1) >= recall:
            break
    graph = staged(_degrees(points, lists, components, least))
    known = (
        points.join(graph, "node")
        .join(components, "node", "left")
        .select("label", "vector", (F.col("degree") + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("first"))
    )
    single = given.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = given.where(usable).join(known, ["label", "vector"]).select(
        "vec_id", F.col("n").alias("n_links"), F.col("first").alias("component_id")
    )
    return linked.unionByName(single).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_links(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate links of every vector in the ``embeddings`` table, from a cosine of 0.98."""
    return link_neighbours(read_table(spark, root, "embeddings"))


def _links(found: DataFrame, least: float) -> DataFrame:
    return found.where(F.col("cosine") >= least).select(F.col("node").alias("a"), F.col("other").alias("b"))


def _known(links: DataFrame, lists: DataFrame, components: DataFrame, least: float) -> float:
    """The mean share of a vector's ``links`` that lists or dense regions show; vectors with few and many links apart.

    Without any links it is 1.
    """
    listed = _links(lists, least)
    full = listed.groupBy("a").count().where(F.col("count") >= LONG_LIST).select("a")
    region = components.join(full, components["node"] == full["a"]).select("node", "component")
    both = staged(listed.union(listed.select("b", "a")).distinct().withColumn("listed", F.lit(True)))
    ends = [region.select(F.col("node").alias(end), F.col("component").alias(f"region_{end}")) for end in ("a", "b")]
    judged = links.distinct().join(both, ["a", "b"], "left").join(ends[0], "a", "left").join(ends[1], "b", "left")
    shown = F.coalesce(F.col("listed") | (F.col("region_a") == F.col("region_b")), F.coalesce("listed", F.lit(False)))
    shares = judged.groupBy("a", F.col("region_a").isNotNull().alias("dense")).agg(F.avg(shown.cast("int")).alias("share"))
    return min((row["share"] for row in shares.groupBy("dense").agg(F.avg("share").alias("share")).collect()), default=1.0)


def _planes(vectors: int) -> int:
    """Planes in a set for a label with so many vectors."""
    return max(1, math.ceil(math.log2(vectors / SIDE_LOAD + 1)))


def _chance(vectors: int, least: float, seeds: int) -> float:
    """How likely two vectors with the cosine ``least`` in a label of so many fall on the same sides of any set of planes."""
    missed = 1 - (1 - math.acos(least) / math.pi) ** _planes(vectors)
    return 1 - missed ** (TABLES * seeds)


def _descend(points: DataFrame, lists: DataFrame, least: float) -> DataFrame:
    """Neighbour lists as rows ``node``, ``other``, ``cosine``, refined until links stop turning up."""
    links = staged(_links(lists, least).groupBy("a").count())
    for _ in range(MAX_ROUNDS):
        before = links.withColumnRenamed("count", "before")
        lists = staged(_nearest(_compared(_neighbourhoods(points, lists), least), lists, least))
        links = staged(_links(lists, least).groupBy("a").count())
        gained, open_lists = F.count_if(F.col("count") > F.coalesce("before", F.lit(0))), F.count_if(F.col("count") < LONG_LIST)
        changed, left = links.join(before, "a", "left").agg(gained, open_lists).first()
        if changed <= 0.005 * left:  # full lists say nothing about the others
            break
    return lists


def _same_sides(points: DataFrame, seed: int) -> DataFrame:
    """``group``, ``node``, ``vector``: vectors of one label on the same sides of a set of planes, in groups of ``BLOCK``."""
    fitting = F.greatest(F.lit(1), F.ceil(F.log2(F.count("*") / SIDE_LOAD + 1))).cast("int")  # as _planes counts them
    labels = staged(points.groupBy("label").agg(fitting.alias("planes")))
    most = labels.agg(F.max("planes")).first()[0] or 1

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        normals: dict[int, np.ndarray] = {}
        for node, vector, planes in rows(batches):
            dim = len(vector)
            if dim not in normals:
                normals[dim] = np.random.default_rng((seed, dim)).standard_normal((TABLES, most, dim))
            for table, bits in enumerate(normals[dim][:, :planes] @ np.array(vector, np.float64) > 0):
                yield node, table, int(bits @ (1 << np.arange(planes)))

    schema = pa.schema([("node", pa.int64()), ("table", pa.int32()), ("side", pa.int64())])
    found = points.join(labels, "label").select("node", "vector", "planes").mapInArrow(
        lambda batches: batched(sides(batches), schema), "node long, table int, side long"
    )
    placed = staged(found.join(points.select("node", "label"), "node"))
    side = ["label", "table", "side"]
    sizes = placed.groupBy(side).count()
    part = F.pmod(F.xxhash64("node", F.lit(seed)), F.ceil(F.col("count") / BLOCK))
    grouped = placed.join(sizes, side).select(F.struct(*side, part.alias("part")).alias("group"), "node")
    return grouped.join(points.select("node", "vector"), "node")


def _neighbourhoods(points: DataFrame, lists: DataFrame) -> DataFrame:
    """``group``, ``node``, ``vector``: each vector with the neighbours in its list and the nearest that list it."""
    pairs = lists.select(F.col("other").alias("group"), "node", "cosine")
    nearest = W.partitionBy("group").orderBy(F.desc("cosine"), "node")
    listing = pairs.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= LIST).select("group", "node")
    members = (
        lists.select(F.col("node").alias("group"), F.col("other").alias("node"))
        .union(listing)
        .union(points.select(F.col("node").alias("group"), "node"))
        .distinct()
    )
    return members.join(points.select("node", "vector"), "node")


def _compared(groups: DataFrame, least: float) -> DataFrame:
    """``node``, ``other``, ``cosine``: for each member of a group its nearest others, and links that join all that link."""

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part for (members,) in rows([batch]) for part in _closest(members, least)]
            if found:
                columns = [np.concatenate(column) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["node", "other", "cosine"])

    members = groups.groupBy("group").agg(F.collect_list(F.struct("node", "vector")).alias("members"))
    return members.select("members").where("size(members) > 1").mapInArrow(nearest, "node long, other long, cosine double")


def _closest(members: list[dict], least: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for nodes, units in _by_length(members):
        cosines = units @ units.T
        np.fill_diagonal(cosines, -2)
        near = cosines >= least
        n = min(max(LIST, min(LONG_LIST, int(near.sum(1).max()))), len(nodes) - 1)
        if n:
            others = np.argsort(-cosines, axis=1, kind="stable")[:, :n]
            found = np.take_along_axis(cosines, others, 1)
            at, nth = np.nonzero((found >= least) | (np.arange(n) < LIST))
            yield nodes[at], nodes[others[at, nth]], found[at, nth]
            reached = _reached_from(near)
            new = np.flatnonzero(reached != np.arange(len(nodes)))
            yield nodes[new], nodes[reached[new]], cosines[new, reached[new]]


def _reached_from(near: np.ndarray) -> np.ndarray:
    """For each member one that it links with, or itself, so that these links join all members that ``near`` joins."""
    reached, left = np.arange(len(near)), near.any(1)
    while left.any():
        front = [int(left.argmax())]
        left[front] = False
        while front:
            at = front.pop()
            new = np.flatnonzero(near[at] & left)
            reached[new], left[new] = at, False
            front += new.tolist()
    return reached


def _by_length(members: list[dict]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and unit vectors of the members, apart for each length of vector."""
    for length in {len(member["vector"]) for member in members}:
        same = [member for member in members if len(member["vector"]) == length]
        yield np.array([member["node"] for member in same]), _units([member["vector"] for member in same])


def _units(vectors: list[list[float]]) -> np.ndarray:
    found = np.array(vectors, np.float64)
    found /= np.abs(found).max(1, keepdims=True)  # so that squares neither overflow nor vanish
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _nearest(found: DataFrame, lists: DataFrame | None, least: float) -> DataFrame:
    """The ``LIST`` nearest distinct neighbours of each vector among new and listed ones, and up to ``LONG_LIST`` that link."""
    both = found if lists is None else found.unionByName(lists)
    distinct = both.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    ranked = distinct.withColumn("nth", F.row_number().over(W.partitionBy("node").orderBy(F.desc("cosine"), "other")))
    kept = (F.col("nth") <= LIST) | ((F.col("nth") <= LONG_LIST) & (F.col("cosine") >= least))
    return ranked.where(kept).drop("nth")


def _degrees(points: DataFrame, lists: DataFrame, components: DataFrame, least: float) -> DataFrame:
    """``node`` and ``degree``: how many rows with other vectors each vector links with."""
    links = staged(lists.where(F.col("cosine") >= least).select("node", "other"))
    full = staged(links.groupBy("node").count().where(F.col("count") >= LONG_LIST).select("node"))
    other_full = full.select(F.col("node").alias("other"))
    both = links.union(links.select("other", "node")).distinct()
    inside = both.join(full, "node", "left_semi").join(other_full, "other", "left_semi")
    outside = both.exceptAll(inside.select("node", "other"))
    copies = points.select(F.col("node").alias("other"), "copies")
    listed = outside.join(copies, "other").select("node", F.col("copies").alias("n"))
    regions = staged(components.join(full, "node", "left_semi"))
    counted = listed.union(_within_regions(points, regions, least)).groupBy("node").agg(F.sum("n").alias("n"))
    return points.select("node").join(counted, "node", "left").select("node", F.coalesce("n", F.lit(0)).alias("degree"))


def _within_regions(points: DataFrame, regions: DataFrame, least: float) -> DataFrame:
    """``node`` and ``n``: rows of its region that a member links with, in one or several parts.

    Members within half the linking angle of the centre link with each other.
    The others meet all members of their region, block by block.
    """
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    members = staged(
        regions.join(points, "node")
        .withColumn("unit", F.transform("vector", lambda x: x / norm))
        .select("component", "node", "copies", "vector", "unit", F.size("vector").alias("length"))
    )
    region = ["component", "length"]
    sums = members.select(*region, F.posexplode("unit").alias("at", "x")).groupBy(*region, "at").agg(F.sum("x").alias("x"))
    centres = sums.groupBy(*region).agg(F.sort_array(F.collect_list(F.struct("at", "x")))["x"].alias("centre"))

    def product(a: str, b: str) -> Column:
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)

    to_centre = product("unit", "centre") / F.sqrt(product("centre", "centre"))
    inside = F.coalesce(to_centre >= math.cos(math.acos(least) / 2) + 1e-9, F.lit(False))
    placed = staged(members.join(centres, region).select(*region, "node", "copies", "vector", inside.alias("inside")))
    sizes = placed.groupBy(*region).agg(
        F.coalesce(F.sum(F.when(F.col("inside"), F.col("copies"))), F.lit(0)).alias("inner_rows"),
        F.ceil(F.count_if("inside") / BLOCK).cast("int").alias("inner"), F.ceil(F.count_if(~F.col("inside")) / BLOCK).cast("int").alias("outer"),
    )
    sized = placed.join(sizes, region)
    counted = sized.where("inside").select("node", (F.col("inner_rows") - F.col("copies")).alias("n"))
    # Parts of outer members are numbered first; a part meets all outer parts, and an outer part all parts.
    part = F.when(F.col("inside"), F.col("outer") + F.pmod(F.xxhash64("node"), "inner")).otherwise(F.pmod(F.xxhash64("node"), "outer"))
    partners = F.when(F.col("inside"), F.col("outer")).otherwise(F.col("outer") + F.col("inner"))
    dealt = (
        sized.where("outer > 0")
        .select(*region, "node", "copies", "vector", part.cast("int").alias("part"), F.explode(F.sequence(F.lit(0), partners - 1)).alias("other"))
    )
    pair = [*region, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    blocks = dealt.groupBy(*pair).agg(F.collect_list(F.struct("node", "copies", "vector", "part")).alias("members"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for members, mixed in rows(batches):
            nodes, copies, parts = (np.array([m[name] for m in members]) for name in ("node", "copies", "part"))
            units = _units([m["vector"] for m in members])
            near = units @ units.T >= least
            np.fill_diagonal(near, False)
            if mixed:  # members of one part meet in a group of their own
                near &= parts[:, None] != parts[None, :]
            yield from zip(nodes.tolist(), (near @ copies).tolist(), strict=True)

    schema = pa.schema([("node", pa.int64()), ("n", pa.int64())])
    compared = blocks.select("members", F.col("low") != F.col("high")).mapInArrow(
        lambda batches: batched(links(batches), schema), "node long, n long"
    )
    return counted.union(compared)
