"""URL filter: hand-kept rules decide where they fit, boosted trees over the URL's own text elsewhere.

The trees see how a URL is written (length, depth, digits, entropy, parameters) and how often URLs
with the same host ending, host beginning, first folder or file ending are blocked. They learn from
URLs whose verdict is known, such as those that the rules decide.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.llm.texts import saved

ALLOW, BLOCK = "allow", "block"
# Known URLs the filter is learned from, at most; half of them for the statistics, half for the trees.
MOST_LABELLED, PARTITIONS = 40_000, 8
TREES, DEPTH, SEED = 12, 5, 7
# A statistic counts so many URLs of average standing besides those seen.
SMOOTHING = 5.0


class Rule(NamedTuple):
    """A verdict for a host, its subdomains and all paths that start alike: `example.com/en/`."""

    verdict: str
    place: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z lower-cased, and path without query or fragment; both empty without `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise(F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: Sequence[Rule], url_col: str = "url") -> DataFrame:
    """Add host, path, and the longest rule that fits with its verdict (null where none fits).

    Of equal rules, one that blocks wins.
    """
    host, path = host_and_path(F.col(url_col))
    fitting = []
    for verdict, place in rules:
        name, _, folder = place.partition("/")
        fits = ((F.col("host") == name) | F.endswith("host", F.lit(f".{name}"))) & F.startswith("path", F.lit(f"/{folder}"))
        fitting.append(F.when(fits, F.struct(F.lit(len(place)).alias("length"), F.lit(verdict).alias("verdict"), F.lit(place).alias("rule"))))
    kind = "struct<length: int, verdict: string, rule: string>"
    best = F.array_max(F.array_compact(F.array(*fitting))) if fitting else F.lit(None).cast(kind)
    return (urls.withColumns({"host": host, "path": path}).withColumn("_best", best)
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.col("_best.verdict")}).drop("_best"))


def _writing(url: Column, path: Column) -> list[Column]:
    """Length, depth, digit ratio, entropy of the characters, and number of parameters."""
    n, characters = F.length(url), F.array_distinct(F.split(url, ""))
    share = lambda c: (n - F.length(F.replace(url, c, F.lit("")))) / n
    entropy = F.aggregate(characters, F.lit(0.0), lambda total, c: total - F.when(F.length(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    known = [F.log1p(n), F.size(F.split(path, "/")), F.regexp_count(url, F.lit("[0-9]")) / F.greatest(n, F.lit(1)),
             entropy, F.regexp_count(url, F.lit("[?&][^&#]"))]
    return [F.coalesce(x.cast("double"), F.lit(0.0)) for x in known]


def _endings(host: Column, path: Column) -> list[Column]:
    """What URLs are grouped by for statistics, as hashes: parts of the host and of the path."""
    labels = F.split(host, r"\.")
    parts = [F.element_at(labels, -1), F.substring_index(host, ".", -2), F.element_at(labels, 1), host,
             F.regexp_extract(path, "^/([^/]*)/", 1), F.regexp_extract(path, r"(\.[^./]*|/)$", 1)]
    return [F.xxhash64(F.lit(i), part) for i, part in enumerate(parts)]


class UrlModel(NamedTuple):
    """Share of blocked URLs for each ending seen, the share among all, and the trees."""

    shares: DataFrame
    usual: float
    trees: GBTClassificationModel


def _with_features(urls: DataFrame, shares: DataFrame, usual: float, url_col: str) -> DataFrame:
    """Add the vector of features. The statistics have at most a few rows for each URL learned from."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    endings = _endings(F.col("host"), F.col("path"))
    out, seen = urls, []
    for i, ending in enumerate(endings):
        known = shares.select(F.col("ending").alias(f"_e{i}"), F.col("share").alias(f"_s{i}"))
        out = out.withColumn(f"_e{i}", ending).join(F.broadcast(known), f"_e{i}", "left").drop(f"_e{i}")
        seen.append(F.coalesce(F.col(f"_s{i}"), F.lit(usual)))
    return out.withColumn("_features", array_to_vector(F.array(*_writing(url, F.col("path")), *seen))).drop(*[f"_s{i}" for i in range(len(seen))])


def learn_urls(known: DataFrame, url_col: str = "url") -> UrlModel | None:
    """A model from URLs with host, path and a verdict, as apply_rules gives them.

    Rows without a verdict are left out, and a repeated URL counts once. At most MOST_LABELLED URLs
    are used, the same on every run. Without URLs of both verdicts there is no model.
    """
    order = F.xxhash64(F.lit(SEED), url_col)
    sample = saved(known.where("verdict IS NOT NULL").groupBy(url_col, "host", "path").agg(F.max((F.col("verdict") == BLOCK).cast("double")).alias("label"))
                   .orderBy(order, url_col).limit(MOST_LABELLED).withColumn("half", F.pmod(order, F.lit(2))).repartition(PARTITIONS, url_col))
    halves = {r["half"]: (r["least"], r["most"], r["usual"]) for r in sample.groupBy("half").agg(
        F.min("label").alias("least"), F.max("label").alias("most"), F.avg("label").alias("usual")).collect()}
    if len(halves) < 2 or halves[1][0] == halves[1][1]:
        return None
    usual = halves[0][2]
    endings = F.explode(F.array_distinct(F.array(*_endings(F.col("host"), F.col("path")))))
    shares = saved(sample.where("half = 0").select(endings.alias("ending"), "label").groupBy("ending").agg(
        ((F.sum("label") + SMOOTHING * usual) / (F.count("label") + SMOOTHING)).alias("share")))
    learning = saved(_with_features(sample.where("half = 1"), shares, usual, url_col).select("label", "_features"))
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=TREES, maxDepth=DEPTH, seed=SEED, stepSize=0.3)
    return UrlModel(shares, usual, trees.fit(learning))


def judge_urls(urls: DataFrame, model: UrlModel | None, url_col: str = "url") -> DataFrame:
    """Give every row of apply_rules a verdict: the rule's, else the model's; `score` is its chance to block.

    A null URL is judged as an empty one. Without a model, URLs that no rule fits are allowed.
    """
    if model is None:
        return urls.withColumn("score", F.lit(0.0)).withColumn("verdict", F.coalesce("verdict", F.lit(ALLOW)))
    scored = model.trees.transform(_with_features(urls, model.shares, model.usual, url_col))
    own = F.when(F.col("score") > 0.5, BLOCK).otherwise(ALLOW)
    return (scored.withColumn("score", vector_to_array("probability")[1]).withColumn("verdict", F.coalesce(F.col("verdict"), own))
            .select(*urls.columns, "score"))
