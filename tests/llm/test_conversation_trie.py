"""The prefix trie and tree contraction against plain Python."""

import hashlib
import random

import pytest

from flowwatch.llm import conversation_trie
from flowwatch.llm.conversation_trie import list_digests, prefix_trie, turn_digests
from flowwatch.llm.tree_contraction import subtree_totals

SCHEMA = "conv_id long, turn long, role string, text string, size string, depth int"


def _nodes(conversations):
    """Every node by walking through each conversation, totals by recursion over plain dicts."""
    members, ends = {}, {}
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(c)
        ends.setdefault(turns, []).append(c)
    rows = []
    for key, own in members.items():
        below = [k for k in members if k[:len(key)] == key]
        kids = lambda k: sum(len(o) == len(k) + 1 and o[:len(k)] == k for o in members)
        rows.append((own[0], len(key), members[key[:-1]][0] if key else None, len(own), kids(key), sum(kids(k) == 0 for k in below),
                     sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k),
                     hashlib.sha256(",".join(map(str, ends.get(key, []))).encode()).hexdigest()))
    return sorted(rows)


@pytest.mark.parametrize("block", [1 << 16, 2])
def test_trie_matches_plain_python(spark, monkeypatch, block):
    """Made-up turns with null and repeated places, roles and texts, copies, and one turn that most share."""
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", block)
    monkeypatch.setattr(conversation_trie, "PIECE", 3)
    rng = random.Random(5)
    rows = []
    for c in range(60):
        opening = rng.choice(["", "ab", "abc"])
        texts = [*opening, *rng.choices(["a", "bé日", None, "", "long " * 9], k=rng.randrange(4))] if c % 3 else list("abcde")
        rows += [(c, None if i == 0 and c % 7 == 0 else i - i % 2 * (c % 5 == 0), rng.choice(["user", None]) if t is None else "user", t, "x", 1)
                 for i, t in enumerate(texts)]
    rows += [(None, 0, "user", "a", "x", 1), (60, 9, "user", "a", "x", 1), (60, 9, "user", "a", "x", 1)]
    plain = {c: [] for c in range(62)}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[0] is None, r[0], -1 if r[1] is None else r[1], r[2] or "", r[3] or "")):
        if c is not None:
            plain[c].append((role or "", text or ""))
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = prefix_trie(turn_digests(table), spark.range(62).withColumnRenamed("id", "conv_id")).collect()
    order = lambda rows: sorted(rows, key=lambda r: tuple(-1 if x is None else x for x in r))
    assert order(map(tuple, got)) == order(_nodes(plain))


def test_no_conversations(spark):
    assert prefix_trie(turn_digests(spark.createDataFrame([], SCHEMA))).count() == 0


@pytest.mark.parametrize("shape", ["path", "star", "caterpillar", "random", "binary"])
def test_totals_of_any_tree(spark, shape):
    n, rng = 70, random.Random(shape)
    up = {"path": lambda i: i - 1, "star": lambda i: 0, "caterpillar": lambda i: i - 1 - (i % 2 == 0),
          "random": lambda i: rng.randrange(i), "binary": lambda i: (i - 1) // 2}[shape]
    nodes = [(i, up(i) if i else None, i % 5, 1) for i in range(n)] + [(100, None, 7, 1)]
    want = {i: [v, one] for i, _, v, one in nodes}
    for i, parent, *_ in sorted(nodes, reverse=True):
        if parent is not None:
            want[parent] = [a + b for a, b in zip(want[parent], want[i])]
    got = subtree_totals(spark.createDataFrame(nodes, "id long, up long, value int, one int"), ["value", "one"])
    assert {r["id"]: [r["value"], r["one"]] for r in got.collect()} == want


def test_digest_of_long_lists(spark):
    rows = [(k, i) for k in (1, None) for i in range(-500, 1500)] + [(2, 5)]
    got = {r["k"]: r["sha256"] for r in list_digests(spark.createDataFrame(rows, "k int, i long").repartition(7), ["k"], "i").collect()}
    many = hashlib.sha256(",".join(map(str, range(-500, 1500))).encode()).hexdigest()
    assert got == {1: many, None: many, 2: hashlib.sha256(b"5").hexdigest()}
