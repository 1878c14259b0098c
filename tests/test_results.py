"""Results of jobs that random choice or model scores leave no reference SQL for."""

import os

import numpy as np
import pandas as pd
import pytest

from flowwatch.operators import flows, reports, sampling
from flowwatch.plans import monitoring, preparation
from flowwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def stored(spark, data, tmp_path_factory):
    """Summary and folder of a training set."""
    out = str(tmp_path_factory.mktemp("training"))
    return preparation.prepare_training_set(spark, data, out).toPandas().set_index("split"), out


def test_training_set_holds_every_window_of_each_split(spark, stored):
    summary, out = stored
    windows = spark.read.parquet(f"{out}/windows").toPandas()
    assert sorted(summary.index) == ["test", "train", "validation"]
    for split, part in windows.groupby("split"):
        part = part.sort_values("window_id")
        cells = np.array([[list(step) for step in w] for w in part["window"]])
        assert cells.shape == (summary.loc[split, "rows"] - 9, 10, summary.loc[split, "features"])
        assert (cells[1:, :-1] == cells[:-1, 1:]).all()
        assert (cells.min(), cells.max()) == tuple(summary.loc[split, ["min_value", "max_value"]])
    train = summary.loc["train"]
    assert 0 <= train["min_value"] and train["max_value"] <= 1
    checked = preparation.check_stored_training_set(spark, out).collect()
    assert len(checked) == 3 and all(r["ok"] for r in checked)


def test_cap_keeps_whole_small_groups(spark, data):
    mapped = flows.mapped_flows(read_table(spark, data, "flow_records"))
    keys = ["source_file", "class_id"]
    capped = lambda df: sampling.cap_per_group(df, keys, 7, 42, ["record_id", "source_file", "file_row"])
    sizes = mapped.groupBy(keys).count().toPandas().set_index(keys)["count"]
    kept = capped(mapped).select(*keys, "record_id", "file_row").toPandas()
    assert kept.groupby(keys).size().sort_index().equals(sizes.clip(upper=7).sort_index().rename(None))
    again = capped(mapped.repartition(5)).select("record_id").toPandas()
    assert sorted(again["record_id"]) == sorted(kept["record_id"])


def test_examples_come_from_the_test_windows(spark, data, stored):
    _, out = stored
    test = spark.read.parquet(f"{out}/windows").where("split = 'test'").toPandas()
    pools = preparation.class_pools(spark, data).toPandas()
    last = lambda ids, rows: sorted((int(c), *r) for c, r in zip(ids, rows))
    assert last(pools["class_id"], pools["features"]) == last(test["class_id"], [w[-1] for w in test["window"]])
    table = preparation.balanced_example_table(spark, data).toPandas()
    assert list(table.columns[1:]) == [r["feature"] for r in spark.read.parquet(f"{out}/feature_list").orderBy("position").collect()]
    assert (table.groupby("label").size() == 5).all() and table["label"].nunique() == test["class_id"].nunique()
    assert table.iloc[:, 1:].stack().between(0, 1).all()


def test_every_window_is_in_one_batch_per_epoch(spark):
    windows = spark.range(1300).withColumnRenamed("id", "window_id")
    first, again, second = (sampling.epoch_batches(w, e, 42, 512, "window_id").toPandas().sort_values("window_id")["batch"].tolist()
                            for w, e in ((windows, 1), (windows.repartition(7), 1), (windows, 2)))
    assert np.bincount(first).tolist() == np.bincount(second).tolist() == [512, 512, 276]
    assert first == again != second


def test_approximate_medians_are_near_the_middle_rank(spark, data):
    mapped = flows.mapped_flows(read_table(spark, data, "flow_records")).toPandas()
    for r in preparation.approx_feature_medians(spark, data).collect():
        values = mapped[r["feature"]].replace([np.inf, -np.inf], np.nan).dropna().to_numpy()
        low, high = (values < r["median"]).sum(), (values <= r["median"]).sum()
        assert r["n"] == len(values) and low <= 0.51 * len(values) + 1 and high >= 0.49 * len(values) - 1


def test_prompts_hold_what_the_analyst_needs(spark, data):
    prompts = monitoring.incident_prompt(spark, data)
    gate = monitoring.report_gate(spark, data).where("accepted")
    assert prompts.count() == gate.count() == prompts.select("device_id", "report_no").distinct().count()
    profiles = read_table(spark, data, "threat_profiles").toPandas().set_index("class_name")
    labelled = prompts.join(gate.select("device_id", "report_no", "label"), ["device_id", "report_no"])
    for text, label in labelled.select("prompt", "label").collect():
        profile = profiles.loc[label]
        assert all(part in text for part in (profile["description"], profile["impact"], profile["severity"], *profile["indicators"]))
        assert f"{label} alert" in text and "130 words" in text and text.count("%") >= 4


def test_reports_fall_back_when_the_generator_fails(spark):
    """A made-up generator that writes for DDoS, fails for Botnet, and returns nothing for unsure alerts."""
    def generator(prompt):
        if "Botnet alert" in prompt:
            raise RuntimeError("no answer")
        return "  " if "confidence 91.0%" in prompt else "\n Block the source. \n"

    profiles = spark.createDataFrame([(c, "high", "d", "i", ["x"], ["act"], ["rec"]) for c in ("DDoS", "Botnet")],
                                     "class_name string, severity string, description string, impact string, "
                                     "indicators array<string>, actions array<string>, recommendations array<string>")
    alerts = spark.createDataFrame([(1, 1, 10, "DDoS", 0.95), (1, 2, 11, "Botnet", 0.95), (1, 3, 12, "DDoS", 0.91)],
                                   "device_id long, report_no long, detection_id long, label string, confidence double").selectExpr(
        "*", "0.0D AS prob_normal", "confidence AS prob_ddos", "1 - confidence AS prob_botnet")
    got = {r["report_no"]: (r["source"], r["report"]) for r in reports.generate_reports(alerts, profiles, generator).collect()}
    playbook = {r["report_no"]: r["report"] for r in reports.playbook_reports(alerts.selectExpr("*", "true AS accepted"), profiles).collect()}
    assert got == {1: ("generator", "Block the source."), 2: ("playbook", playbook[2]), 3: ("playbook", playbook[3])}
