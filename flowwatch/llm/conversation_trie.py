"""Prefix trie of conversations: which openings they share, and what serving each only once saves.

A node stands for a distinct sequence of first turns. Sequences are told apart by 128 bits: the
exclusive or of one hash per turn, made from its place, role and text. The hash of a shorter opening
follows from that of a longer one, so parents are found without walking through a conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowwatch.llm.texts import saved
from flowwatch.llm.tree_contraction import subtree_totals
from flowwatch.operators.ordering import number_rows

# Turns of one conversation that a task orders and hashes together.
BLOCK_TURNS = 1 << 16
# Numbers joined into one piece of text before the pieces of a list meet.
PIECE = 256


def turn_digests(conversations: DataFrame) -> DataFrame:
    """(conv_id, seq, hash_a, hash_b, size) of every turn, numbered from 1 in each conversation.

    `size` counts code points. Turns are ordered by `turn`, null first; equal turns by role and
    text. A null role or text counts as an empty one, a repeated row as a turn of its own, and rows
    without a conversation id are left out.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    block = F.coalesce(F.floor(F.col("turn") / F.lit(BLOCK_TURNS)), F.lit(-1 << 60))
    return number_rows(turns, "conv_id", [F.col("turn").asc_nulls_first(), "role", "text"], block).select(
        "conv_id", F.col("seq").cast("long").alias("seq"), F.xxhash64(F.lit(1), "role", "text").alias("hash_a"),
        F.xxhash64(F.lit(2), "role", "text").alias("hash_b"), F.length("text").cast("long").alias("size"))


def _openings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, up_a, up_b, size): the hash of the first `depth` turns and of one turn less."""
    placed = turns.select("conv_id", F.col("seq").alias("depth"), F.floor((F.col("seq") - 1) / F.lit(BLOCK_TURNS)).alias("block"), "size",
                          F.xxhash64("seq", "hash_a").alias("own_a"), F.xxhash64("seq", "hash_b").alias("own_b"))
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("conv_id", "block").agg(F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
               .select("conv_id", "block", F.bit_xor("a").over(before).alias("past_a"), F.bit_xor("b").over(before).alias("past_b"))
               .where("block > 0"))
    hashed = placed.withColumns({x: F.bit_xor(f"own_{x}").over(upto) for x in "ab"}).join(carried, ["conv_id", "block"], "left")
    whole = {x: F.col(x).bitwiseXOR(F.coalesce(f"past_{x}", F.lit(0))) for x in "ab"}
    return hashed.select("conv_id", "depth", *[whole[x].alias(x) for x in "ab"],
                         *[whole[x].bitwiseXOR(F.col(f"own_{x}")).alias(f"up_{x}") for x in "ab"], "size")


def list_digests(rows: DataFrame, keys: Sequence[str], item: str) -> DataFrame:
    """(keys, sha256): the SHA-256 of each key's whole numbers in rising order, joined by commas.

    Rows are dealt out by key and number, so a key with very many is spread over tasks that join
    stretches of them; only these short pieces are then read one after another.
    """
    n, kinds = len(keys), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.select(*keys).schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_pylist() for c in batch.columns]
            places, pieces = [], []
            for i, key in enumerate(zip(*columns[:n])):
                if not places or key != last or len(pieces[-1]) == PIECE:
                    places.append(i)
                    pieces.append([])
                    last = key
                pieces[-1].append(str(columns[n][i]))
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(places, pa.int64())).columns, pa.array([",".join(p) for p in pieces], pa.string())],
                                             names=[*keys, "first", "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, running = None, None
        for batch in batches:
            done = []
            for *key, piece in zip(*[batch.column(i).to_pylist() for i in [*range(n), n + 1]]):
                if key == last:
                    running.update(b",")
                else:
                    if running:
                        done.append([*last, running.hexdigest()])
                    last, running = key, hashlib.sha256()
                running.update(piece.encode())
            yield _rows(done, batch)
        if running:
            yield _rows([[*last, running.hexdigest()]], batch)

    def _rows(done: list[list], like: pa.RecordBatch) -> pa.RecordBatch:
        types = [*like.schema.types[:n], pa.string()]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], t) for i, t in enumerate(types)], names=[*keys, "sha256"])

    ordered = rows.select(*keys, F.col(item).cast("long").alias("first")).repartitionByRange(*keys, "first").sortWithinPartitions(*keys, "first")
    pieces = ordered.mapInArrow(join, f"{kinds}, first long, piece string")
    return pieces.repartition(*keys).sortWithinPartitions(*keys, "first").mapInArrow(digest, f"{kinds}, sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie over `turns`, as turn_digests gives them (numbered without gaps).

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs (members: conversations that
    start this way), n_children, n_leaves (childless nodes in the subtree), saved_tokens (over the
    subtree, (n_convs - 1) times the size of a node's last turn) and ends_sha256 (digest of the
    members that end here). The root has depth 0 and no parent. `conversations` names all
    conversation ids where some have no turns. Without any conversation there are no nodes.
    """
    ids = (turns if conversations is None else conversations).where("conv_id IS NOT NULL").select("conv_id").distinct()
    zero = F.lit(0).cast("long")
    starts = ids.select("conv_id", *[zero.alias(c) for c in ("depth", "a", "b", "up_a", "up_b", "size")])
    openings = saved(_openings(turns).unionByName(starts))
    ends = openings.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("end")).select("end.*", "conv_id")

    found = openings.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("size").alias("size"),
        F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"))
    found = saved(found.join(list_digests(ends, ["depth", "a", "b"], "conv_id"), ["depth", "a", "b"], "left"))
    parents = found.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"),
                           F.col("conv_id").alias("parent_conv_id"))
    nodes = saved(found.join(parents, ["depth", "up_a", "up_b"], "left").select(
        F.struct("conv_id", "depth").alias("id"), F.when(F.col("depth") > 0, F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))).alias("up"),
        "n_convs", "size", "sha256"))

    children = nodes.where("up IS NOT NULL").groupBy(F.col("up").alias("id")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("n_single"))
    nodes = nodes.join(children, "id", "left").withColumn("n_children", F.coalesce("n_children", zero))
    # Below an opening with one member lies one path, with one leaf and nothing to save.
    shared = nodes.where("n_convs > 1").select(
        "id", "up", F.when(F.col("n_children") == 0, 1).otherwise(F.col("n_single")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"))
    return nodes.join(subtree_totals(shared, ["n_leaves", "saved_tokens"]), "id", "left").select(
        "id.conv_id", "id.depth", F.col("up.conv_id").alias("parent_conv_id"), "n_convs", "n_children",
        F.coalesce("n_leaves", F.lit(1)).cast("long").alias("n_leaves"), F.coalesce("saved_tokens", zero).alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
