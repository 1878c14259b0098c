"""Passes over wide flow rows: trimmed labels, filled cells and how Spark computes them."""

import math

from pyspark.sql import functions as F

from flowwatch.functions.labels import strip_label
from flowwatch.operators.cleaning import fill_missing
from flowwatch.session import small_methods


def test_labels_lose_the_same_characters_as_by_pattern(spark):
    rows = [(chr(i) + "a b" + chr(i),) for i in range(1, 0xD800)] + [(None,), ("",), (" \n",), ("\t\u2003x \r\n",)]
    by_pattern = F.regexp_replace("label", r"^[\s\p{Z}\x{0B}\x{85}]+|[\s\p{Z}\x{0B}\x{85}]+$", "")
    table = spark.createDataFrame(rows, "label string")
    assert table.filter(~by_pattern.eqNullSafe(strip_label("label"))).collect() == []


def test_labels_are_trimmed_without_a_pattern(spark):
    plan = spark.createDataFrame([(" a ",)], "label string").select(strip_label("label"))._jdf.queryExecution().toString()
    assert "regexp" not in plan


def test_missing_cells_take_the_median(spark):
    cells = [1.5, None, math.nan, math.inf, -math.inf, -0.5]
    table = spark.createDataFrame([(i, c, c) for i, c in enumerate(cells)], "id int, a double, b double")
    found = fill_missing(table, ["a", "b"], {"a": 7.0}).orderBy("id").collect()
    assert [r["a"] for r in found] == [1.5, 7.0, 7.0, 7.0, 7.0, -0.5]
    assert [r["b"] for r in found] == [1.5, None, None, None, None, -0.5]


def test_small_methods_hold_only_inside(spark):
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    with small_methods(spark):
        assert spark.conf.get(setting) == "8000"
    assert spark.conf.get(setting) == before
