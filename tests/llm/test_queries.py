"""Every column that the corpus jobs return for a small odd table, against plain Python."""

import hashlib
import os
import struct

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from flowwatch.llm import queries
from flowwatch.session import matching_paths
from tests.llm.test_matching import ITEMS, _want, _words


@pytest.fixture(scope="module")
def folder(docs, spark, tmp_path_factory):
    """The odd documents and benchmark items as stored tables."""
    path = str(tmp_path_factory.mktemp("odd"))
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i % 3 > 0), int(i % 4 == 0)) for i in range(1, 124)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def _sha(data):
    return hashlib.sha256(data).hexdigest()


def test_token_digests(spark, rows, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = []
    for doc_id, text, *_ in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, len(ids), _sha(struct.pack(f"<{len(ids)}I", *ids)),
                     _sha(tokenizer.decode(ids, skip_special_tokens=False).encode())))
    assert _rows(queries.token_digests(spark, folder), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == sorted(want, key=repr)


def test_benchmark_contamination(spark, rows, folder):
    want = []
    for doc_id, text, *_ in rows:
        n_words, hit, items = _want(text)
        want.append((doc_id, n_words, len(hit), len(items), _sha(",".join(items).encode()), bool(hit)))
    assert _rows(queries.benchmark_contamination(spark, folder), "doc_id", "n_words", "n_hit", "n_items", "items_sha256",
                 "contaminated") == sorted(want, key=repr)


def test_license_labels(spark, rows, folder):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    want = []
    for doc_id, text, *_ in rows:
        words = _words(text)
        found = [(i, label) for i in range(len(words)) for p, label in phrases.items() if tuple(words[i:i + len(p)]) == p]
        at = [i for i, _ in found]
        want.append((doc_id, len(words), len(found), min(at, default=None), max(at, default=None),
                     ",".join(sorted({label for _, label in found}))))
    got = queries.license_labels(spark, folder)
    assert _rows(got, "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels") == sorted(want, key=repr)
    for r in got.collect():
        assert set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_near_duplicate_groups(spark, rows, folder):
    def fingerprint(text):
        words = (text or "").encode().lower().split()
        grams = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:  # the smallest place spreads over links
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    want = []
    for (doc_id, *_), p, g in zip(rows, prints, group):
        ids = [r[0] for r, other in zip(rows, group) if other == g and r[0] is not None]
        want.append((doc_id, f"{p:016x}", min(ids, default=None)))
    assert _rows(queries.near_duplicate_groups(spark, folder), "doc_id", "fingerprint", "component_id") == sorted(want, key=repr)


def test_pipeline_keeps_only_its_last_stored_table(spark, folder):
    before = set(matching_paths(spark, f"{spark.sparkContext.getCheckpointDir()}/corpus-*"))
    tokens = corpus_pipeline.run(spark, folder)
    mine, = set(matching_paths(spark, f"{spark.sparkContext.getCheckpointDir()}/corpus-*")) - before
    assert [p.rsplit("/", 1)[1] for p in matching_paths(spark, f"{mine}/*")] == ["decontamination"]
    kept = spark.read.parquet(f"{mine}/decontamination")
    assert _rows(tokens, "doc_id", "decoded") == sorted(((r["doc_id"], r["text"] or "") for r in kept.collect()), key=repr)
