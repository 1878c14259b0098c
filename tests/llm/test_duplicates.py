"""Near-duplicate groups, repeated passages and boilerplate lines against plain Python."""

import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from flowwatch.llm import line_dedup, near_duplicates, repeated_passages
from flowwatch.llm.components import connected_components
from flowwatch.llm.suffix_array import suffix_array
from tests.llm.conftest import NOTE


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, max_bits):
    """Smallest member reachable over links, by comparing all pairs."""
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_groups_match_all_pairs(docs, rows):
    got = sorted((r["doc_id"] is None, r["doc_id"], r["fingerprint"] % 2 ** 64, r["component_id"])
                 for r in near_duplicates.duplicate_groups(docs).collect())
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    prints = [_fingerprint(r[1]) for r in order]
    roots = _groups(prints, 3)
    assert got == sorted((r[0] is None, r[0], p, order[k][0]) for r, p, k in zip(order, prints, roots))


def test_one_document_of_each_group_stays(docs, rows):
    kept = near_duplicates.remove_near_duplicates(docs)
    assert kept.columns == docs.columns
    got = [r["doc_id"] for r in kept.collect()]
    assert 1 in got and 2 not in got and None not in got
    assert Counter(got)[13] == 1 and max(Counter(got).values()) <= 2


@pytest.mark.parametrize("steps", [1, 32])
def test_dense_bucket_is_connected_like_all_pairs(monkeypatch, steps):
    monkeypatch.setattr(near_duplicates, "NEAR_STEPS", steps)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2 ** 64, 6, dtype=np.uint64)
    prints = np.unique(np.concatenate([c ^ (rng.integers(0, 2 ** 12, 25).astype(np.uint64) << np.uint64(9)) for c in centres]))
    links = near_duplicates.bucket_links(np.zeros(len(prints), np.int64), prints, 3)
    root = list(range(len(prints)))
    for _ in links:
        for i, j in links:
            root[i] = root[j] = min(root[i], root[j])
    assert all((int(prints[i]) ^ int(prints[j])).bit_count() <= 3 for i, j in links)
    assert root == _groups([int(p) for p in prints], 3)
    assert len(links) < len(prints)


@pytest.mark.parametrize("compared,pairs", [(4096, 1 << 22), (50, 999)])
def test_links_of_a_crowded_bucket(monkeypatch, compared, pairs):
    """Unrelated fingerprints, and a large group of close ones, fall into the same groups as by all pairs."""
    monkeypatch.setattr(near_duplicates, "COMPARED", compared)
    monkeypatch.setattr(near_duplicates, "BLOCK_PAIRS", pairs)
    rng = np.random.default_rng(6)
    far = rng.integers(0, 1 << 30, 1500, dtype=np.uint64)
    close = np.full(1500, far[0])
    for _ in range(6):
        close ^= np.uint64(1) << rng.integers(0, 30, len(close), dtype=np.uint64)
    prints = np.unique(np.concatenate([far, close]))
    got, want = near_duplicates._Groups(len(prints)), near_duplicates._Groups(len(prints))
    links = near_duplicates.bucket_links(np.zeros(len(prints), np.int64), prints, 3)
    got.join(*np.array(links).T)
    want.join(*np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3))
    every = np.arange(len(prints))
    assert len(links) == len(prints) - len(np.unique(want.roots(every)))
    assert (got.roots(every) == want.roots(every)).all()


@pytest.mark.parametrize("crowded", [5, 10 ** 6])
def test_crowded_buckets_lose_no_link(spark, monkeypatch, crowded):
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    rng = np.random.default_rng(4)
    flips = np.array([sum(1 << int(b) for b in rng.choice(64, 4, replace=False)) for _ in range(150)], np.uint64)
    prints = np.unique(np.concatenate([flips ^ np.uint64(2 ** 63 + 77), rng.integers(0, 2 ** 64, 30, dtype=np.uint64)]))
    prints = np.unique(np.concatenate([prints, prints[::2] ^ np.uint64(0b111 << 30), prints[::3] ^ np.uint64(1 << 63 | 1)]))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = near_duplicates.similar_fingerprints(table, 3).collect()
    place = {int(p): i for i, p in enumerate(prints.view(np.int64))}
    root = list(range(len(prints)))
    for _ in links:
        before = list(root)
        for a, b in links:
            i, j = place[a], place[b]
            root[i] = root[j] = min(root[i], root[j])
        if before == root:
            break
    assert root == _groups([int(p) for p in prints], 3)


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_suffix_array_matches_sorting():
    rng = np.random.default_rng(1)
    for n in range(1, 200):
        text = np.append(np.tile(rng.integers(1, 4, rng.integers(1, 9)), n % 7 + 1), 0).astype(np.uint16)
        assert suffix_array(text, 1000).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def _without_repeats(texts, length=100):
    """Removed bytes and remaining text, string by string in order of the documents."""
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if text[i:i + length] in seen:
                gone[i:i + length] = b"\1" * length
            seen.add(text[i:i + length])
        out.append((len(text), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(text, gone) if not g)))
    return out


@pytest.mark.parametrize("piece", [1 << 20, 512])
def test_repeated_passages_match_string_by_string(docs, rows, monkeypatch, piece):
    # Repeated rows are one document, rows without an id stay whole, and 12 is told apart by checksum.
    monkeypatch.setattr(repeated_passages, "CHUNK", piece)
    plain = sorted((r[0], (r[1] or "").encode()) for r in rows if r[0] not in (None, 12))
    want = dict(zip([i for i, _ in plain], _without_repeats([t for _, t in plain])))
    some = docs.where("doc_id IS NULL OR doc_id <> 12")
    got = repeated_passages.remove_repeated_passages(some).collect()
    assert len(got) == some.count()
    for r in got:
        if r["doc_id"] is None:
            assert r["n_removed"] == 0
        else:
            assert (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]]


def test_repeated_rows_keep_their_text(spark):
    """Passages go only where they repeat another place, also in stretches that differ around them."""
    rng = np.random.default_rng(6)
    letters = lambda n: bytes(rng.integers(97, 123, n).astype(np.uint8)).decode()
    alone, shared = letters(700), letters(400)
    texts = {1: alone, 2: letters(90) + shared + letters(90), 3: letters(50) + shared[60:330] + letters(70), 4: shared[:250]}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items() for _ in range(3)], "doc_id long, text string").repartition(4)
    want = dict(zip(texts, _without_repeats([t.encode() for t in texts.values()])))
    got = repeated_passages.remove_repeated_passages(docs).collect()
    assert sorted(r["doc_id"] for r in got) == sorted([*texts] * 3)
    assert all((r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) == want[r["doc_id"]] for r in got)


def test_boilerplate_stays_in_one_place(docs, rows):
    cleaned = line_dedup.remove_boilerplate(docs, min_sites=10)
    assert cleaned.columns == docs.columns and cleaned.count() == len(rows)
    got = {(r["doc_id"], r["text"]) for r in cleaned.collect()}
    want = {(r[0], r[1] if r[0] is None or r[0] < 100 else f"line {r[0] - 100}\nend {r[0] - 100}") for r in rows}
    assert got == want
    assert sum(NOTE in (t or "") for _, t in got) == 1


def test_line_threshold_is_exact(spark):
    """A line on nine sites stays, one on ten goes, however often a site repeats it."""
    rows = [(i, "nine" if i % 2 else "ten", f"s{i // 2 % (9 if i % 2 else 10)}") for i in range(80)] + [(99, "ten", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = Counter(r["text"] for r in line_dedup.remove_boilerplate(docs, min_sites=10).collect())
    assert left == {"nine": 40, "ten": 1, "": 40}


def test_empty_tables(no_docs):
    assert near_duplicates.duplicate_groups(no_docs).count() == 0
    assert near_duplicates.remove_near_duplicates(no_docs).count() == 0
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0
    assert line_dedup.remove_boilerplate(no_docs).count() == 0


