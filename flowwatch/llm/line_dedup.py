"""Removes boilerplate lines: lines that very many sites have in common.

How many sites a line is on comes from a HyperLogLog sketch per line hash, merged by aggregation.
Only for lines whose estimate is too close to the threshold are the sites counted exactly. Every
boilerplate line stays in one place, the first, so nothing vanishes from the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.texts import saved, text_key

# log2 of the sketch size; the relative standard error of an estimate is 1.04 / sqrt(2 ** SKETCH_BITS).
SKETCH_BITS = 10
# Estimates within so many standard errors of the threshold are replaced by exact counts.
DOUBTFUL_ERRORS = 5


def _places(docs: DataFrame, id_col: str, site_col: str, text_col: str) -> DataFrame:
    """One row per line that isn't blank: where it stands and the hash of its trimmed text."""
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda line: F.btrim(line, F.lit(" \t\r")))
    hashes = F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))
    return (docs.select(F.col(id_col).alias("doc_id"), text_key(text_col).alias("text_key"),
                        F.col(site_col).cast("string").alias("site"), F.posexplode(hashes).alias("line_no", "line"))
            .where("line IS NOT NULL"))


def boilerplate_lines(places: DataFrame, min_sites: int) -> DataFrame:
    """Hash and first place of every line that stands on at least `min_sites` different sites."""
    margin = DOUBTFUL_ERRORS * 1.04 / 2 ** (SKETCH_BITS / 2)
    common = saved(
        places.groupBy("line")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
             F.min(F.struct("doc_id", "text_key", "line_no")).alias("first"))
        .where(F.col("sites") >= F.floor(F.lit(min_sites * (1 - margin)))))
    doubtful = F.col("sites") <= F.ceil(F.lit(min_sites * (1 + margin)))
    # Each site once per line, so that a line on every page of a site is no heavier than others.
    exact = (places.select("line", "site").distinct().join(common.where(doubtful).select("line"), "line", "left_semi")
             .groupBy("line").agg(F.count_distinct("site").alias("sites")).where(F.col("sites") >= min_sites))
    return (common.where(~doubtful).select("line", "first")
            .unionByName(common.join(exact.select("line"), "line", "left_semi").select("line", "first")))


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id",
                       site_col: str = "source", text_col: str = "text") -> DataFrame:
    """The same table with boilerplate lines taken out of the text column.

    Lines are compared without white space at their ends; blank lines are never boilerplate. All
    rows and columns stay: a text that consisted of boilerplate becomes empty, a null text stays
    null. Unknown (null) sites don't count as sites. The place that keeps a line is the one with
    the smallest id; rows that repeat both id and text are treated alike.
    """
    places = _places(docs, id_col, site_col, text_col)
    spare = (places.join(boilerplate_lines(places, min_sites), "line")
             .where(~F.struct("doc_id", "text_key", "line_no").eqNullSafe(F.col("first")))
             .groupBy("doc_id", "text_key").agg(F.collect_list("line_no").alias("line_nos")))
    at = lambda name: F.col(f"d.`{name}`")
    joined = docs.alias("d").join(
        spare.alias("spare"),
        at(id_col).eqNullSafe(F.col("spare.doc_id")) & (text_key(f"d.`{text_col}`") == F.col("spare.text_key")), "left")
    # The lines are a column of their own, so that they are split once per text and not per line.
    split = joined.select(F.struct("d.*").alias("row"), F.col("spare.line_nos").alias("line_nos"),
                          F.when(F.col("spare.line_nos").isNotNull(), F.split(at(text_col), "\n")).alias("lines"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("line_nos"))
    text = F.when(F.col("line_nos").isNull(), F.col(f"row.`{text_col}`")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n"))
    return split.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`").alias(c) for c in docs.columns])
