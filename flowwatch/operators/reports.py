"""Incident reports for accepted alerts: the canned playbook text from the threat profile of the
alert's class, the analyst prompt for an external generator, and generation with fallback."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowwatch.session import ship_package

DEFAULT_PROFILE = "DDoS"
PROMPT_MAX_WORDS = 130


def _profile_key(label: Column, profile_names: list[str]) -> Column:
    """Threat profile to use for an alert label: its own, or the DDoS profile when unknown."""
    return F.when(label.isin(*profile_names), label).otherwise(F.lit(DEFAULT_PROFILE))


def with_profiles(alerts: DataFrame, profiles: DataFrame, label_col: str = "label") -> DataFrame:
    """Attach the threat profile of each alert's class.

    The profile table has one row per attack class and does not grow with the data, so it is
    broadcast, and its few class names are read to build the fallback key.
    """
    names = [r["class_name"] for r in profiles.select("class_name").collect()]
    prof = profiles.select(F.col("class_name").alias("_profile"), "severity", "description",
                           "impact", "indicators", "actions", "recommendations")
    return (alerts.withColumn("_profile", _profile_key(F.col(label_col), names))
            .join(F.broadcast(prof), "_profile", "left").drop("_profile"))


def playbook_text() -> Column:
    """Report text: assessment, severity, numbered actions and bulleted recommendations."""
    actions = F.transform(F.col("actions"),
                          lambda a, i: F.concat((i + 1).cast("string"), F.lit(". "), a))
    recs = F.transform(F.col("recommendations"), lambda r: F.concat(F.lit("- "), r))
    return F.array_join(F.concat(
        F.array(F.concat(F.lit("Assessment: "), F.col("description")),
                F.concat(F.lit("Severity: "), F.col("severity")), F.lit("Actions:")),
        actions, F.array(F.lit("Recommendations:")), recs), "\n")


def accepted_alerts(gate: DataFrame) -> DataFrame:
    return gate.filter(F.col("accepted"))


def playbook_reports(gate: DataFrame, profiles: DataFrame) -> DataFrame:
    """One canned report per accepted alert (input: ``report_gate`` output)."""
    acc = with_profiles(accepted_alerts(gate), profiles)
    return acc.select("device_id", "report_no", F.col("label").alias("attack_type"), "severity",
                      playbook_text().alias("report"))


def _pct_text(c: Column) -> Column:
    return F.format_string("%.1f%%", F.round(c * 100.0, 1))


def prompt_text() -> Column:
    """Analyst prompt for one alert, with its context, asking for a short four-part report."""
    return F.format_string(
        "You are a network security analyst for an IoT site. The intrusion detector raised a %s "
        "alert with confidence %s (class probabilities: Normal %s, DDoS %s, Botnet %s).\n"
        "Attack context: %s\nTypical indicators: %s\nImpact: %s\nSeverity: %s\n"
        "Write an incident report of at most %d words in four sections: "
        "1. Assessment, 2. Immediate actions, 3. Recommendations, 4. Severity.",
        F.col("label"), _pct_text(F.col("confidence")), _pct_text(F.col("prob_normal")),
        _pct_text(F.col("prob_ddos")), _pct_text(F.col("prob_botnet")), F.col("description"),
        F.array_join(F.col("indicators"), "; "), F.col("impact"), F.col("severity"),
        F.lit(PROMPT_MAX_WORDS))


def incident_prompts(gate: DataFrame, profiles: DataFrame) -> DataFrame:
    """One prompt per accepted alert (input: ``report_gate(..., with_probabilities=True)``)."""
    acc = with_profiles(accepted_alerts(gate), profiles)
    return acc.select("device_id", "report_no", prompt_text().alias("prompt"))


ReportGenerator = Callable[[str], str]


def generate_reports(alerts: DataFrame, profiles: DataFrame,
                     generator: ReportGenerator | None = None) -> DataFrame:
    """Report text per accepted alert from a caller-supplied generator, falling back to the
    playbook text when there is no generator, it raises, or it returns nothing.

    The generator is called once per alert inside executors (``mapInPandas``), never on the
    driver. Output: device_id, report_no, detection_id, attack_type, confidence_pct, report,
    source ('generator' or 'playbook').
    """
    ship_package(alerts.sparkSession)
    staged = with_profiles(alerts, profiles).select(
        "device_id", "report_no", "detection_id", F.col("label").alias("attack_type"),
        F.round(F.col("confidence") * 100.0, 1).alias("confidence_pct"),
        prompt_text().alias("_prompt"), playbook_text().alias("_playbook"))

    def run(batches):
        for pdf in batches:
            texts, sources = [], []
            for prompt, fallback in zip(pdf["_prompt"].tolist(), pdf["_playbook"].tolist()):
                text = None
                if generator is not None:
                    try:
                        out = generator(prompt)
                        text = out.strip() if isinstance(out, str) and out.strip() else None
                    except Exception:
                        text = None
                texts.append(text if text is not None else fallback)
                sources.append("generator" if text is not None else "playbook")
            yield pd.DataFrame({
                "device_id": pdf["device_id"], "report_no": pdf["report_no"],
                "detection_id": pdf["detection_id"], "attack_type": pdf["attack_type"],
                "confidence_pct": pdf["confidence_pct"], "report": texts, "source": sources})

    return staged.mapInPandas(run, "device_id long, report_no long, detection_id long, "
                                   "attack_type string, confidence_pct double, report string, "
                                   "source string")
