"""BPE against the public tokenizers library, shards, exact search, and the whole pipeline."""

import os
import zlib
from array import array

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from flowwatch.llm import bpe, queries, sharding, top_k


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*"ab 'stred\n\t\r\x1c\x85\xa0é日²½ʼ!?.,0129🙂\0", "<|endoftext|>", "  ", "the", " and"])).map("".join) | st.text())
def test_ids_and_text_match_the_library(library, text):
    codec = bpe.codec(bpe.vocabulary())
    ids = codec.encode(text)
    assert list(array("I", ids)) == library.encode(text, add_special_tokens=False).ids
    assert codec.decode(ids) == text


def test_every_row_is_encoded(docs, rows, library):
    got = sorted((str(r["doc_id"]), r["n_tokens"], r["decoded"]) for r in bpe.encode_documents(docs).collect())
    assert got == sorted((str(r[0]), len(library.encode(r[1] or "", add_special_tokens=False).ids), r[1] or "") for r in rows)


def test_shards_are_gapless_and_stable(docs, rows, no_docs):
    placed = sharding.shard_documents(docs, 4).collect()
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in placed) == sorted(
        (str(r[0]), len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows)
    for shard in range(4):
        slots = sorted(r["slot"] for r in placed if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in placed)
    assert sharding.shard_documents(no_docs).count() == 0


def test_shards_follow_their_weights(spark):
    counts = dict(spark.range(40_000).groupBy(sharding.rendezvous_shard(F.col("id"), [1, 2, 5])).count().collect())
    assert [counts[s] / 40_000 for s in range(3)] == pytest.approx([1 / 8, 2 / 8, 5 / 8], abs=0.01)


@pytest.mark.parametrize("bins, block", [(1024, 8192), (3, 2)])
def test_search_matches_a_full_sort(spark, monkeypatch, bins, block):
    """Few bins and small blocks force many rounds; most vectors are equal, so that ties abound."""
    monkeypatch.setattr(top_k, "BINS", bins)
    monkeypatch.setattr(top_k, "BLOCK_QUERIES", block)
    rng = np.random.default_rng(6)
    vectors = [(i, [0.5, -0.25, 1.0] if i % 3 else rng.normal(size=3).tolist()) for i in range(60)]
    odd = [(100, None), (110, [1.0, None, 2.0]), (120, [float("nan")] * 3), (130, [float("inf"), 0.0, 0.0]), (140, [1.0, 2.0])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = sorted(map(tuple, top_k.exact_top_k(table, F.col("vec_id") % 10 == 0, k=4).collect()))
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    want = []
    for q in range(0, 60, 10):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:4]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == want


def test_search_with_few_partners(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "vec_id long, embedding array<float>")
    assert list(map(tuple, top_k.exact_top_k(table, F.col("vec_id") == 0).collect())) == [(0, 1, 1, 256 * 512)]
    assert top_k.exact_top_k(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf01, docs):
    for table in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, table, sf01)
            assert [f.name for f in out.schema] == table.columns, name
            assert out.count() <= table.count()
    assert corpus_pipeline.run(spark, sf01).count() > 0


def test_jobs_give_one_row_per_document(spark, sf01):
    n = spark.read.parquet(f"{sf01}/documents.parquet").count()
    for job in (queries.quality_scores, queries.near_duplicate_groups, queries.toxicity_scores, queries.repeated_passage_removal,
                queries.benchmark_contamination, queries.license_labels, queries.boilerplate_removal, queries.token_digests,
                queries.training_shards):
        assert job(spark, sf01).select("doc_id").distinct().count() == n, job.__name__
