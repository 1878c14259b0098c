"""From raw documents to token ids for training, as stages over the whole corpus.

Toxic documents go, lines that many sites share stay in one place only, one document of each group
of near-duplicates stays, documents with benchmark passages go, and what is left is encoded.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowwatch.llm import bpe, decontamination, line_dedup, near_duplicates, toxicity
from flowwatch.session import checkpoint_dir
from flowwatch.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score, learned from the labelled ones among them, doesn't reject."""
    return toxicity.remove_toxic(docs, toxicity.learn_lexicon(docs, read_table(spark, sf_dir, "labels")))


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with boilerplate lines taken out of their texts and the length corrected."""
    length = F.coalesce(F.length("text").cast("long"), F.col("n_chars"))
    return line_dedup.remove_boilerplate(docs).withColumn("n_chars", length)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints over three words differ in at most three bits."""
    return near_duplicates.remove_near_duplicates(docs, shingle_words=3, max_bits=3)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of any benchmark item."""
    return decontamination.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them."""
    return bpe.encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark),
    ("tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read by the next.

    A stored result is removed once the next one is complete; the last stays, as the returned rows
    are computed from it.
    """
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    before = None
    for name, stage in STAGES[:-1]:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{before}")
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        before = name
    return STAGES[-1][1](spark, docs, sf_dir)
