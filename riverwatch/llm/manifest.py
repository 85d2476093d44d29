"""Merkle manifest of a dataset: a digest of every row, one root digest for all, and proofs that rows belong to it.

Rows are the leaves of one tree a group; the groups' roots are the leaves of a last tree. The trees are cut into
segments of a few levels. The manifest stores, under the digest of a segment's top, the digests of everything below it
(equal segments are stored once). A proof descends from the root: the digits of a leaf's rank select one child a level, the
children not selected are collected, and their order is reversed at the end, so that it leads from the leaf to the root.
Leaves of one segment share their way down to it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverwatch.llm.frames import keep

# Children of one node.
FAN_OUT = 2
# Levels of a segment: one row of the manifest holds up to FAN_OUT ** SEGMENT_LEVELS leaves.
SEGMENT_LEVELS = 8
_SEGMENT = FAN_OUT**SEGMENT_LEVELS


class Manifest(NamedTuple):
    leaves: DataFrame  # row, part (number of the group), rank (place in the group), digest
    segments: DataFrame  # digest, levels: digests of the segment from its leaves to its top
    subroots: DataFrame  # part, subroot, rounds: segments on the way from the subroot to a leaf
    groups: int
    root: str | None


def row_digest(*columns: Column) -> Column:
    """Hex SHA-256 of the columns as text: `-` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts)), 256)


def _ranked(rows: DataFrame, group: str, order: list[str], rank: str) -> DataFrame:
    """Place of each row in its group, from 0, and the group's size `n`. A large group is sorted by many tasks."""
    tied = rows.withColumn("tie", F.monotonically_increasing_id())
    placed = keep(tied.orderBy(group, *order, "tie").drop("tie").withColumns(
        {"slice": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    slices = placed.groupBy(F.col(group).alias("own"), F.col("slice").alias("part_nr")).agg(
        F.min("at").alias("first"), F.count(F.lit(1)).alias("rows"))
    every = Window.partitionBy("own")
    before = every.orderBy("part_nr").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumns({"n": F.sum("rows").over(every),
                                 "offset": F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")})
    return (placed.join(slices, (F.col("slice") == F.col("part_nr")) & F.col(group).eqNullSafe(F.col("own")))
            .withColumn(rank, F.col("at") + F.col("offset")).drop("own", "part_nr", "first", "rows", "offset", "slice", "at"))


def _parents(nodes: Column) -> Column:
    """Digest of every run of FAN_OUT consecutive nodes; the last run may be shorter."""
    runs = F.sequence(F.lit(0), F.ceil(F.size(nodes) / FAN_OUT).cast("int") - 1)
    return F.transform(runs, lambda k: F.sha2(F.array_join(F.slice(nodes, k * FAN_OUT + 1, FAN_OUT), ""), 256))


def _levels(leaves: Column, n: Column) -> Column:
    """Nodes of a segment, level by level. In a tree of one segment (n leaves) they end with the first single node."""
    def grow(levels: Column, _: Column) -> Column:
        top = F.element_at(levels, -1)
        return F.when((n <= _SEGMENT) & (F.size(top) == 1), levels).otherwise(F.concat(levels, F.array(_parents(top))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(SEGMENT_LEVELS)), F.array(leaves), grow)


def _trees(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Segments of the trees over `nodes` (part, rank, n, digest), and each tree's top: part, subroot, rounds."""
    most, segments, tops = nodes.agg(F.max("n")).first()[0] or 0, [], []
    while True:
        grown = keep(nodes.groupBy("part", F.expr(f"rank div {_SEGMENT}").alias("rank"), "n").agg(
            F.transform(F.sort_array(F.collect_list(F.struct("rank", "digest"))), lambda x: x["digest"]).alias("nodes"))
            .select("part", "rank", "n", _levels(F.col("nodes"), F.col("n")).alias("levels"))
            .withColumn("digest", F.element_at(F.element_at("levels", -1), 1)))
        segments.append(grown.select("digest", "levels"))
        tops.append(grown.where(F.col("n") <= _SEGMENT).select(
            "part", F.col("digest").alias("subroot"), F.lit(len(segments)).alias("rounds")))
        if most <= _SEGMENT:
            break
        most = -(-most // _SEGMENT)
        nodes = grown.where(F.col("n") > _SEGMENT).select(
            "part", "rank", F.ceil(F.col("n") / _SEGMENT).cast("long").alias("n"), "digest")
    top = tops[0]
    for more in tops[1:]:
        top = top.union(more)
    return segments, top


def build_manifest(rows: DataFrame, digest: str, group: str, order: list[str]) -> Manifest:
    """The manifest of `rows`, whose column `digest` is their leaf.

    Leaves ascend by `order` within a group and groups by `group`, nulls first; rows equal in both ascend by digest.
    A group of one row is its own root, as is a manifest of one group. Without rows the root is null.
    """
    leaves = keep(rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(digest).alias("digest"),
                              *(F.col(c).alias(f"key{k}") for k, c in enumerate(order))))
    groups = _ranked(leaves.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"], "part")
    groups = keep(groups.select(F.col("group").alias("own"), "part"))
    keys = [f"key{k}" for k in range(len(order))]
    placed = _ranked(leaves, "group", [*keys, "digest"], "rank")
    placed = keep(placed.join(groups, F.col("group").eqNullSafe(F.col("own"))).select("row", "part", "rank", "n", "digest"))
    segments, subroots = _trees(placed)
    subroots, n = keep(subroots), groups.count()
    upper, root = _trees(subroots.select(
        F.lit(0).cast("long").alias("part"), F.col("part").alias("rank"), F.lit(n).cast("long").alias("n"),
        F.col("subroot").alias("digest")))
    top = root.first()
    every = segments[0]
    for more in [*segments[1:], *upper]:
        every = every.union(more)
    return Manifest(placed, every, subroots, n, top["subroot"] if top else None)


def _siblings(levels: Column, leaf: Column) -> Column:
    """From a segment's top down to one of its leaves, the digests before and after the selected child."""
    def at(level: Column) -> Column:
        nodes = F.element_at(levels, level)
        place = (leaf / F.power(F.lit(FAN_OUT), level - 1)).cast("int")
        digit = place % FAN_OUT
        return F.struct(F.slice(nodes, place - digit + 1, digit).alias("before"),
                        F.slice(nodes, place + 2, FAN_OUT - 1 - digit).alias("after"))

    none = F.expr("cast(array() as array<struct<before: array<string>, after: array<string>>>)")
    return F.when(F.size(levels) > 1, F.transform(F.sequence(F.size(levels) - 1, F.lit(1)), at)).otherwise(none)


def _folded(leaf: Column, path: Column) -> Column:
    """Root that a leaf and the digests beside its way up lead to."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.concat(F.array_join(step["before"], ""), node, F.array_join(step["after"], "")), 256))


def _descend(manifest: Manifest, nodes: DataFrame, wanted: DataFrame) -> DataFrame:
    """From tops of segments to their leaves: only those whose (part, rank) is in `wanted`, which may be others' tops."""
    below = nodes.join(manifest.segments.dropDuplicates(["digest"]), "digest").select(
        "part", "subroot", "rounds", "path", F.col("rank").alias("above"), "levels", F.posexplode(F.element_at("levels", 1)))
    return (below.select("part", (F.col("above") * _SEGMENT + F.col("pos")).alias("rank"), F.col("col").alias("digest"),
                         "subroot", "rounds", F.concat("path", _siblings(F.col("levels"), F.col("pos"))).alias("path"))
            .join(wanted, ["part", "rank"], "left_semi"))


def prove(manifest: Manifest, claims: DataFrame, claimed: str = "digest") -> DataFrame:
    """Check `claims`, rows of the manifest's leaves with a claimed digest, against the root.

    Returns row, digest, subroot, root, `proof` (digests beside the way from the leaf to the root, left to right in
    each level), folded_root (root that the claimed digest leads to) and verified. Only segments with a claim are read.
    """
    asked = keep(claims.groupBy("part", F.expr(f"rank div {_SEGMENT}").alias("rank")).agg(F.collect_list(F.struct(
        "row", "digest", (F.col("rank") % _SEGMENT).cast("int").alias("leaf"), F.col(claimed).alias("claimed"))).alias("asked")))
    parts = asked.select("part").distinct()
    empty = F.expr("cast(array() as array<struct<before: array<string>, after: array<string>>>)")

    # Through the tree of the groups' roots, then through the groups' own trees.
    nodes = claims.sparkSession.range(1).select(
        F.lit(0).cast("long").alias("part"), F.lit(0).cast("long").alias("rank"), F.lit(manifest.root).alias("digest"),
        F.lit(None).cast("string").alias("subroot"), F.lit(0).alias("rounds"), empty.alias("path"))
    for up in reversed(range(_rounds(manifest.groups))):
        wanted = parts.select(F.lit(0).cast("long").alias("part"), F.expr(f"part div {_SEGMENT**up}").alias("rank")).distinct()
        nodes = _descend(manifest, nodes, wanted)
    nodes = keep(nodes.select(F.col("rank").alias("part"), "path").join(manifest.subroots, "part").select(
        "part", F.lit(0).cast("long").alias("rank"), F.col("subroot").alias("digest"), "subroot", "rounds", "path"))
    for left in range(nodes.agg(F.max("rounds")).first()[0] or 1, 1, -1):
        wanted = asked.select("part", F.expr(f"rank div {_SEGMENT**(left - 2)}").alias("rank")).distinct()
        nodes = nodes.where(F.col("rounds") < left).union(_descend(manifest, nodes.where(F.col("rounds") >= left), wanted))

    found = (nodes.join(manifest.segments.dropDuplicates(["digest"]), "digest").drop("digest").join(asked, ["part", "rank"])
             .select("subroot", "path", "levels", "asked"))
    found = found.select("subroot", F.inline(F.transform("asked", lambda x: F.struct(
        x["row"].alias("row"), x["digest"].alias("digest"), x["claimed"].alias("claimed"),
        F.reverse(F.concat("path", _siblings(F.col("levels"), x["leaf"]))).alias("way")))))
    beside = F.flatten(F.transform("way", lambda step: F.concat(step["before"], step["after"])))
    return (found.select("row", "digest", "subroot", F.lit(manifest.root).alias("root"), beside.alias("proof"),
                         _folded(F.col("claimed"), F.col("way")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def _rounds(n: int) -> int:
    """Segments on the way from the top of a tree with n leaves to a leaf."""
    return 1 if n <= _SEGMENT else 1 + _rounds(-(-n // _SEGMENT))
