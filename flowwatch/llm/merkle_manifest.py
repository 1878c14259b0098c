"""Merkle manifest of a table: one digest per group and one for all, with a proof for every row.

The rows of a group are the leaves of a tree in which every two consecutive nodes, or a last one
alone, are hashed into one, until one is left. Each task builds the tree over one aligned block of
leaves and appends nodes to the block's log when they are complete. Where a node stands in that log
follows from its level and index alone, so proofs look siblings up by position. The tops of the
blocks are the leaves of a further tier, which is built the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.llm.texts import saved
from flowwatch.session import ship_package

# Leaves of an aligned block: a power of two.
BLOCK = 256
# What to hash around a node to get its parent, from the leaf up to the root.
STEPS = "array<struct<before: string, after: string>>"


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 over the fields of a row: `-` for null, else the length in bytes, `:`, and the value."""
    def framed(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf digest and its proof lead to."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(
        F.concat(F.coalesce(s["before"], F.lit("")), node, F.coalesce(s["after"], F.lit(""))), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 over all sibling digests of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.coalesce(s["before"], s["after"], F.lit(""))), ""), 256)


def log_position(level: int, index: int, leaves: int) -> int:
    """Place of a node in the log of a tree over so many leaves, nodes standing in order of completion.

    Before the node's first leaf, all nodes over earlier leaves are complete: twice the number of
    these leaves, less one for each of its set bits. Then comes the node's own subtree, itself last.
    """
    first = index << level
    own = min(1 << level, leaves - first)
    return 2 * first - first.bit_count() + sum(-(-own >> k) for k in range(level + 1)) - 1


def node_log(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes of a tree in order of completion, the one at the top of `levels` levels last."""
    log: list[str] = []
    for index, node in enumerate(leaves):
        log.append(node)
        last, level = index == len(leaves) - 1, 0
        while level < levels and (index & 1 or last):
            left = log[log_position(level, index - 1, len(leaves))] if index & 1 else ""
            node = hashlib.sha256((left + node).encode()).hexdigest()
            log.append(node)
            level, index = level + 1, index >> 1
    return log


def proof(log: Sequence[str], leaf: int, leaves: int, levels: int) -> list[dict[str, str | None]]:
    """The sibling beside each node on the way from a leaf to the top, where there is one."""
    steps = []
    for level in range(levels):
        index = leaf >> level
        there = (index ^ 1) << level < leaves
        sibling = log[log_position(level, index ^ 1, leaves)] if there else None
        steps.append({"before": sibling if index & 1 else None, "after": None if index & 1 else sibling})
    return steps


def _levels(total: int, size: int) -> int:
    """Levels above the leaves of a block of `size`: as many as the tree has if it is one block, else all."""
    return (min(size, total) - 1).bit_length()


def _numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each row's position in its group from 0 (`seq`), and the size of the group (`total`).

    Rows are dealt out by ranges and sorted there, so no group has to fit into one task; the count
    of each range, one row for each range and group, gives the rest.
    """
    placed = saved(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
                   .withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))
    all_of_it = Window.partitionBy(group)
    before = all_of_it.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = placed.groupBy(group, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n")).select(
        group, "_range", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(all_of_it).alias("total"))
    return placed.join(ranges, [group, "_range"]).withColumn("seq", F.col("_at") + F.col("_shift")).drop("_range", "_at", "_shift")


def _proved(leaves: DataFrame, group: str, digest: str) -> DataFrame:
    """Add `steps` up to the root of the group, and that `root`, to leaves with `seq` and `total`."""
    ship_package(leaves.sparkSession)
    size = BLOCK
    leaves = leaves.withColumn("block", F.floor(F.col("seq") / F.lit(size)))

    def build(block: pa.Table) -> pa.Table:
        block = block.sort_by("seq")
        log = node_log(block[digest].to_pylist(), _levels(block["total"][0].as_py(), size))
        return pa.table({group: block[group][:1], "block": block["block"][:1], "log": pa.array([log], pa.list_(pa.string()))})

    blocks = saved(leaves.select(group, "block", "seq", "total", digest).groupBy(group, "block").applyInArrow(
        build, f"{group} string, block long, log array<string>"))
    tops = blocks.select(group, F.col("block").alias("seq"), F.element_at("log", -1).alias("root"))
    if tops.where("seq > 0").isEmpty():
        above = tops.select(group, F.col("seq").alias("block"), F.array().cast(STEPS).alias("above"), "root")
    else:
        totals = tops.groupBy(group).agg(F.count(F.lit(1)).alias("total"))
        above = _proved(tops.withColumnRenamed("root", "top").join(totals, group), group, "top").select(
            group, F.col("seq").alias("block"), F.col("steps").alias("above"), "root")

    def extract(block: pa.Table, log: pa.Table) -> pa.Table:
        nodes, levels, rest = log["log"][0].as_py(), _levels(block["total"][0].as_py(), size), log["above"][0].as_py()
        steps = [proof(nodes, seq % size, block.num_rows, levels) + rest for seq in block["seq"].to_pylist()]
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return (block.append_column("steps", pa.array(steps, kind))
                .append_column("root", pa.array([log["root"][0].as_py()] * block.num_rows, pa.string())))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    return (leaves.groupBy(group, "block").cogroup(blocks.join(above, [group, "block"]).groupBy(group, "block"))
            .applyInArrow(extract, f"{schema}, steps {STEPS}, root string").drop("block"))


def prove_rows(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """Add `subroot`, `root` and `steps` (the proof from the row to the root) to every row.

    `digest` names the column with leaf digests. In each group leaves stand by `order`, equal ones by
    digest; groups stand by name, null first. Repeated rows are leaves of their own. An empty table
    gives an empty result.
    """
    # Null becomes a name of its own that sorts first.
    named = rows.withColumn("_group", F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")))
    inner = saved(_proved(_numbered(named, "_group", [order, digest]), "_group", digest).drop("seq", "total").withColumnRenamed("root", "subroot"))
    subroots = inner.groupBy("_group").agg(F.min("subroot").alias("top")).select(F.lit("").alias("_all"), "_group", "top")
    outer = _proved(_numbered(subroots, "_all", ["_group"]), "_all", "top").select("_group", F.col("steps").alias("_above"), "root")
    return (inner.join(outer, "_group").withColumn("steps", F.concat("steps", "_above"))
            .select(*rows.columns, "subroot", "root", "steps"))
