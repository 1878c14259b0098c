"""Totals of every subtree of a forest, by parallel tree contraction.

Each round rakes all leaves into their parents and splices inner nodes of unary chains out, so that
the number of rounds follows the logarithm of the number of nodes, whatever shape the trees have.
Going back through the rounds, every node that went gets its total from the node below it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.texts import saved


def _added(names: Sequence[str], other: str, prefix: str = "") -> list[Column]:
    """Each named column plus the column of the same name in a struct, null as zero."""
    return [(F.col(prefix + n) + F.coalesce(F.col(f"{other}.{n}"), F.lit(0))).alias(prefix + n) for n in names]


def _contracted(live: DataFrame, values: Sequence[str], round_no: int) -> DataFrame:
    """One round: `raked` marks leaves that went, `below` names the child of a node spliced out.

    `via_` columns hold what was spliced out between a node and its present parent, `rest_` columns
    what a spliced node adds to the total of the node below it.
    """
    leaf, rank = F.col("n_kids") == 0, lambda node: F.xxhash64(F.lit(round_no), node)
    kids = live.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
        F.struct(*[F.sum(F.when(leaf, F.col(v) + F.col(f"via_{v}"))).alias(v) for v in values]).alias("raked_kids"),
        F.count_if(~leaf).alias("n_left"),
        F.max(F.when(~leaf, F.struct("id", *[F.col(f"via_{v}").alias(v) for v in values]))).alias("kid"))
    nodes = live.join(kids, "id", "left").select(
        "id", "up", leaf.alias("raked"), F.coalesce("n_left", F.lit(0)).alias("n_kids"), "kid",
        *_added(values, "raked_kids"), *[f"via_{v}" for v in values])
    # Of neighbours in a chain only the one of least rank goes, so a spliced node's neighbours stay.
    goes = ((F.col("n_kids") == 1) & F.col("up").isNotNull()
            & (rank(F.col("id")) < rank(F.col("kid.id"))) & (rank(F.col("id")) < rank(F.col("up"))))
    nodes = nodes.withColumn("below", F.when(goes, F.col("kid.id")))
    spliced = nodes.where("below IS NOT NULL").select(
        F.col("below").alias("id"), F.col("up").alias("next_up"),
        F.struct(*[(F.col(v) + F.col(f"via_{v}")).alias(v) for v in values]).alias("spliced"))
    return nodes.join(spliced, "id", "left").select(
        "id", F.coalesce("next_up", "up").alias("up"), "raked", "below", "n_kids", *values,
        *_added(values, "spliced", "via_"), *[(F.col(v) + F.col(f"kid.{v}")).alias(f"rest_{v}") for v in values])


def subtree_totals(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """(id, values) with each value summed over the node and all nodes below it.

    `tree` has one row per node: `id`, `up` (its parent's id, null for a root) and whole-number
    values without nulls. Ids may be structs. An empty table gives an empty result.
    """
    n_kids = tree.groupBy(F.col("up").alias("id")).agg(F.count(F.lit(1)).alias("n_kids"))
    live = saved(tree.join(n_kids, "id", "left").select(
        "id", "up", F.coalesce("n_kids", F.lit(0)).alias("n_kids"), *[F.col(v).cast("long").alias(v) for v in values],
        *[F.lit(0).cast("long").alias(f"via_{v}") for v in values]))
    rounds = []
    while not live.isEmpty():
        rounds.append(saved(_contracted(live, values, len(rounds))))
        live = rounds[-1].where("NOT raked AND below IS NULL")
    totals = live.select("id", *values)
    for gone in reversed(rounds):
        below = totals.select(F.col("id").alias("below"), F.struct(*values).alias("total"))
        spliced = gone.where("below IS NOT NULL").join(below, "below")
        totals = saved(totals.unionByName(gone.where("raked").select("id", *values)).unionByName(
            spliced.select("id", *[(F.col(f"rest_{v}") + F.col(f"total.{v}")).alias(v) for v in values])))
    return totals
