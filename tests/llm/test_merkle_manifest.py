"""The Merkle manifest against a plain tree."""

import hashlib
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from flowwatch.llm import merkle_manifest as mm


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes):
    """Root, and for each leaf the siblings on its way up, by building level after level."""
    proofs, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, leaves in enumerate(under):
            for leaf in leaves:
                proofs[leaf] += nodes[i ^ 1:(i ^ 1) + 1]
        under = [sum(under[i:i + 2], []) for i in range(0, len(under), 2)]
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("leaves", range(1, 40))
def test_positions_follow_the_order_of_completion(leaves):
    levels = (leaves - 1).bit_length()
    names = [_hash(str(i)) for i in range(leaves)]
    log = mm.node_log(names, levels)
    assert log[-1] == _tree(names)[0]
    places = [mm.log_position(k, i, leaves) for k in range(levels + 1) for i in range(-(-leaves >> k))]
    assert sorted(places) == list(range(len(log)))
    for i, siblings in enumerate(_tree(names)[1]):
        assert [s["before"] or s["after"] for s in mm.proof(log, i, leaves, levels) if s["before"] or s["after"]] == siblings


@pytest.mark.parametrize("block", [2, 4, 256])
def test_manifest_matches_a_plain_tree(spark, docs, rows, monkeypatch, block):
    """Null, empty and repeated fields and rows, one large group, several tiers of small blocks."""
    monkeypatch.setattr(mm, "BLOCK", block)
    rows = rows + [(i, None, None if i < 205 else "é" if i < 206 else "fr", "s", i, "x", "y", 7, "z", None) for i in range(200, 219)]
    framed = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = sorted(((r[2] is not None, (r[2] or "").encode()), (r[0] is not None, r[0]), _hash(*map(framed, (r[0], r[1], r[2])))) for r in rows)
    trees = [(lang, _tree([x[2] for x in group]), group) for lang, group in ((k, list(g)) for k, g in groupby(leaves, lambda x: x[0]))]
    root, tops = _tree([t[0] for _, t, _ in trees])
    want = sorted((leaf[2], tree[0], root, _hash(*siblings, *top)) for (_, tree, group), top in zip(trees, tops)
                  for leaf, siblings in zip(group, tree[1]))
    table = spark.createDataFrame(rows, docs.schema).repartition(5).withColumn("leaf", mm.leaf_digest(["doc_id", "text", "lang"]))
    got = mm.prove_rows(table, "leaf", "lang", "doc_id")
    assert got.columns == [*table.columns, "subroot", "root", "steps"]
    assert sorted(map(tuple, got.select("leaf", "subroot", "root", mm.proof_digest(F.col("steps"))).collect())) == want
    other = mm.folded(F.sha2(F.lit("altered"), 256), F.col("steps"))
    assert got.where((mm.folded(F.col("leaf"), F.col("steps")) != F.col("root")) | (other == F.col("root"))).isEmpty()


def test_no_rows_and_one_row(spark, no_docs):
    leaf = mm.leaf_digest(["doc_id"])
    assert mm.prove_rows(no_docs.withColumn("leaf", leaf), "leaf", "lang", "doc_id").count() == 0
    (one,) = mm.prove_rows(spark.createDataFrame([(1, None)], "doc_id long, lang string").withColumn("leaf", leaf), "leaf", "lang", "doc_id").collect()
    assert one["leaf"] == one["subroot"] == one["root"] == _hash("1:1") and one["steps"] == []
