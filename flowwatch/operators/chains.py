"""Greedy choices as chains of links: where each choice alone fixes the next one.

Such a walk needs no order of work. Every row gets a link to the row that would follow if it were
chosen; the chosen rows are those that the links reach from a key's first row. Links are shortened
inside blocks first, so that pointer jumping only has to cover the few rows at which blocks are
entered, and its rounds grow with the logarithm of the number of blocks.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.operators.ordering import CHUNK, chunked, number_rows, running_sums
from flowwatch.session import checkpoint_dir, ship_package

POSITION, NEXT = "pos", "next"
BLOCK_ROWS = 200_000


def first_at_least(rows: DataFrame, key: str, targets: dict[str, tuple[Column, Column, float]]) -> DataFrame:
    """For each row and each `name: (value, target, width)`, the key's first position whose value is
    at least the row's target: (key, pos, names). Past the last row it is one more than that row's.

    Values and targets are whole numbers that never fall with the position. Targets are sorted in
    among the values: a target's place there, less the targets before it, counts the values below.
    `width` is the span of values that one task sorts.
    """
    events = F.explode(F.array(*[F.struct(F.lit(name).alias("_name"), number.cast("long").alias("_v"), F.lit(is_target).alias("_target"),
                                          F.floor(number / F.lit(width)).alias("_span"))
                                 for name, (value, target, width) in targets.items() for number, is_target in ((value, False), (target, True))]))
    placed = number_rows(rows.select(key, POSITION, events.alias("_e")).select(key, POSITION, "_e.*"), [key, "_name"],
                         [F.col("_v"), F.col("_target").desc(), F.col(POSITION)], F.col("_span"), seq_col="_at")
    found = F.col("_at") - F.col(POSITION) + 1
    return placed.where("_target").groupBy(key, POSITION).agg(*[F.max(F.when(F.col("_name") == n, found)).alias(n) for n in targets])


def _exits(block: pd.DataFrame) -> pd.DataFrame:
    """For each row of a block, the first row outside that its links lead to."""
    block = block.sort_values(POSITION, ignore_index=True)
    first, links = int(block[POSITION].iloc[0]), block[NEXT].tolist()
    for i in range(len(links) - 1, -1, -1):
        if links[i] - first < len(links):
            links[i] = links[links[i] - first]
    return block[[block.columns[0], POSITION]].assign(**{NEXT: links})


def _members(block: pd.DataFrame) -> pd.DataFrame:
    """The rows of a block that its links reach from the row where the chain enters it."""
    block = block.sort_values(POSITION, ignore_index=True)
    first, links, entries, chosen = int(block[POSITION].iloc[0]), block[NEXT].tolist(), block["_entry"].tolist(), []
    at = entries.index(True) if True in entries else len(links)
    while at < len(links):
        chosen.append(at)
        at = links[at] - first
    return block.iloc[chosen][[block.columns[0], CHUNK, POSITION]]


def chain_members(links: DataFrame, key: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(key, pos, number) of the rows on each key's chain from position 1, numbered along it.

    `links` holds each key's positions from 1 without gaps, and `next`, a greater position or, at the
    end of the chain, anything past the last row.
    """
    spark = links.sparkSession
    checkpoint_dir(spark)
    ship_package(spark)
    kind = links.schema[key].dataType.simpleString()
    blocks = chunked(links.select(key, POSITION, NEXT), key, block_rows, POSITION)
    exits = blocks.groupBy(key, CHUNK).applyInPandas(_exits, f"{key} {kind}, {POSITION} long, {NEXT} long").checkpoint()
    starts = exits.where(F.col(POSITION) == 1).select(key, POSITION)
    entered = exits.select(key, F.col(NEXT).alias(POSITION)).unionByName(starts).distinct()
    jumps = exits.join(entered, [key, POSITION]).checkpoint()
    there = jumps.select(key, POSITION)
    reached = starts
    while True:
        further = jumps.join(reached, [key, POSITION]).select(key, F.col(NEXT).alias(POSITION)).join(there, [key, POSITION]).checkpoint()
        if further.isEmpty():
            break
        # Jumps of twice the length reach as many rows again.
        reached = reached.unionByName(further).checkpoint()
        onward = jumps.select(key, F.col(POSITION).alias(NEXT), F.col(NEXT).alias("_onward"))
        jumps = jumps.join(onward, [key, NEXT]).select(key, POSITION, F.col("_onward").alias(NEXT)).checkpoint()
    entries = reached.withColumn("_entry", F.lit(True))
    marked = blocks.join(entries, [key, POSITION], "left").withColumn("_entry", F.coalesce("_entry", F.lit(False)))
    members = marked.groupBy(key, CHUNK).applyInPandas(_members, f"{key} {kind}, {CHUNK} long, {POSITION} long")
    return running_sums(members, key, {"number": F.lit(1).cast("long")}, POSITION).select(key, POSITION, "number")
