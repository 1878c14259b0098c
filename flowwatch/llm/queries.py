"""The corpus jobs: each takes (spark, data_dir) and runs one operator over its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm import bpe, decontamination, license_scan, line_dedup, near_duplicates, quality, repeated_passages, sharding, top_k, toxicity, url_filter
from flowwatch.llm.texts import fold, saved
from flowwatch.sources.tables import read_table

DOCUMENTS, EMBEDDINGS, BENCHMARK, LABELS, PAGES = "documents", "embeddings", "benchmark", "labels", "pages"

# Rules for the pages to train on; the URL filter learns from what they decide.
URL_RULES = [url_filter.Rule("allow", "com/"), url_filter.Rule("block", "example.com/en/"), url_filter.Rule("allow", "www.example.com/en/"),
             url_filter.Rule("block", "net/es/"), url_filter.Rule("block", "net/fr/")]


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and which items those are from."""
    found = decontamination.benchmark_matches(read_table(spark, data_dir, DOCUMENTS), read_table(spark, data_dir, BENCHMARK))
    n_hit = F.aggregate("stretches", F.lit(0).cast("long"), lambda n, s: n + s["words"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or is put under."""
    found = license_scan.scan_licenses(read_table(spark, data_dir, DOCUMENTS))
    named, places = F.transform("phrases", lambda p: p["label"]), F.transform("phrases", lambda p: p["first_word"])
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    cover = F.coalesce(F.array_max(F.transform("notices", lambda s: s["cover"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
                        labels(named).alias("base_labels"),
                        labels(F.concat(named, F.transform("notices", lambda s: s["label"]))).alias("labels"),
                        F.when(F.size("phrases") > 0, 1.0).otherwise(cover).alias("score"))


def boilerplate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return line_dedup.remove_boilerplate(read_table(spark, data_dir, DOCUMENTS))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document, and digests of its token ids and of the text decoded from them."""
    tokens = bpe.encode_documents(read_table(spark, data_dir, DOCUMENTS))
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                         F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of each document among 16 training shards, placed by its id alone."""
    placed = sharding.shard_documents(read_table(spark, data_dir, DOCUMENTS), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners of every fiftieth embedding by inner product."""
    return top_k.exact_top_k(read_table(spark, data_dir, EMBEDDINGS), F.col("vec_id") % 50 == 0, k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = near_duplicates.duplicate_groups(read_table(spark, data_dir, DOCUMENTS), shingle_words=3, max_bits=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, and whether it passes the bar for training."""
    stats = saved(quality.document_statistics(read_table(spark, data_dir, DOCUMENTS)))
    scores = quality.score_quality(stats, quality.fit_quality(stats, read_table(spark, data_dir, LABELS)))
    return scores.withColumn("predicted", (F.col("score") >= quality.THRESHOLD).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, with the terms that say so."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    scores = toxicity.score_toxicity(docs, toxicity.learn_lexicon(docs, read_table(spark, data_dir, LABELS)))
    held_out = fold("doc_id", toxicity.FOLDS) == toxicity.HELD_OUT
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"), "terms")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier passages, and a digest of what is left of it."""
    cut = repeated_passages.remove_repeated_passages(read_table(spark, data_dir, DOCUMENTS))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or, where none fits, by what the rules taught."""
    pages = url_filter.apply_rules(read_table(spark, data_dir, PAGES).select("page_id", "url"), URL_RULES)
    return url_filter.judge_urls(pages, url_filter.learn_urls(pages)).select("page_id", "host", "path", "rule", "verdict", "score")
