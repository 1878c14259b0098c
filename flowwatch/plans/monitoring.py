"""Monitoring jobs over the detection log: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowwatch.operators import fleet, metrics, monitor, reports
from flowwatch.session import output_dir
from flowwatch.sources.tables import DETECTIONS, THREAT_PROFILES, read_table
from flowwatch.streaming.monitor import device_states


def _ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitor.order_detections(read_table(spark, data_dir, DETECTIONS))


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.labelled_detections(read_table(spark, data_dir, DETECTIONS))


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confident attack detections as numbered alerts with percentages."""
    return monitor.threshold_alerts(_ordered(spark, data_dir))


def status_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection tagged alert, restored or routine."""
    return monitor.status_events(_ordered(spark, data_dir))


def attack_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's maximal runs of attack predictions."""
    eps = monitor.attack_episodes(_ordered(spark, data_dir))
    return eps.select(*monitor.EPISODE_COLUMNS)


def health_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health score and band after every detection."""
    return monitor.health_score(_ordered(spark, data_dir))


def report_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which confident alerts open an incident report (cooldown and repeat suppression)."""
    return monitor.report_gate(_ordered(spark, data_dir))


def running_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative per-class counts and shares after every detection."""
    return monitor.running_class_counts(_ordered(spark, data_dir))


def recent_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's 120 latest detections with their log lines."""
    return monitor.recent_predictions(_ordered(spark, data_dir))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's 25 latest alerts."""
    return monitor.recent_alerts(monitor.threshold_alerts(_ordered(spark, data_dir)))


def current_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest detection per device, secure or threat."""
    return monitor.current_status(_ordered(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-device monitoring summary."""
    ordered = _ordered(spark, data_dir)
    return monitor.run_summary(ordered, monitor.health_score(ordered),
                               monitor.attack_episodes(ordered))


def devices_under_attack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which devices are under attack and when: alerted episodes with their health impact."""
    ordered = _ordered(spark, data_dir)
    return monitor.devices_under_attack(monitor.attack_episodes(ordered),
                                        monitor.health_score(ordered))


def attack_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every true attack, whether the detector raised an alert and how long that took."""
    return fleet.attack_detection_delay(_ordered(spark, data_dir))


def alert_threshold_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each alert threshold costs in false alarms and brings in attacks found and speed."""
    return fleet.alert_threshold_tradeoff(_ordered(spark, data_dir))


def fleet_attack_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by hour: devices under attack, new episodes, alerts and reports of the whole fleet."""
    ordered = _ordered(spark, data_dir)
    return fleet.fleet_attack_timeline(ordered, monitor.attack_episodes(ordered), monitor.threshold_alerts(ordered),
                                       monitor.report_gate(ordered))


def playbook_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canned incident report for every alert the report gate accepts."""
    gate = monitor.report_gate(_ordered(spark, data_dir))
    return reports.playbook_reports(gate, read_table(spark, data_dir, THREAT_PROFILES))


def incident_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst prompt for every accepted alert, for an external report generator."""
    gate = monitor.report_gate(_ordered(spark, data_dir), with_probabilities=True)
    return reports.incident_prompts(gate, read_table(spark, data_dir, THREAT_PROFILES))


def detection_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on labelled detections, per device and overall."""
    return metrics.detection_accuracy(_labelled(spark, data_dir))


def per_class_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall and support per true class."""
    return metrics.per_class_accuracy(_labelled(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine (true, predicted) cells with row percentages."""
    return metrics.confusion_matrix(_labelled(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class with accuracy and averages."""
    return metrics.classification_report(metrics.confusion_matrix(_labelled(spark, data_dir)))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC points per class."""
    return metrics.roc_curve(_labelled(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under each class's ROC curve."""
    return metrics.roc_auc(_labelled(spark, data_dir))


def weighted_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted cross-entropy and accuracy (equal weights)."""
    return metrics.weighted_log_loss(_labelled(spark, data_dir))


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and class: detections, share and mean confidence."""
    return metrics.prediction_summary(
        monitor.unique_detections(read_table(spark, data_dir, DETECTIONS)))


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence distribution per predicted class in 30 shared bins."""
    return metrics.confidence_histogram(
        monitor.unique_detections(read_table(spark, data_dir, DETECTIONS)))


def monitor_detections(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Batch monitoring run over the whole detection log.

    Writes the tables of ``run_monitor`` and returns the per-device run summary. A rerun over the
    same input replaces them."""
    out = output_dir(spark, "monitor_detections", out_dir, source=data_dir)
    return run_monitor(read_table(spark, data_dir, DETECTIONS), read_table(spark, data_dir, THREAT_PROFILES), out)


def run_monitor(detections: DataFrame, profiles: DataFrame, out: str) -> DataFrame:
    """Write alerts, status events, health, episodes, report gate, playbook reports and the state of
    each device, from which a live monitor can go on; returns the run summary from what was written."""
    spark = detections.sparkSession
    ordered = monitor.order_detections(detections)
    gate = monitor.report_gate(ordered)

    def write(name: str, df: DataFrame) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.parquet(f"{out}/{name}")

    write("alerts", monitor.threshold_alerts(ordered))
    write("status_events", monitor.status_events(ordered))
    health = write("health", monitor.health_score(ordered))
    episodes = write("episodes", monitor.attack_episodes(ordered).select(*monitor.EPISODE_COLUMNS))
    gate = write("report_gate", gate)
    write("reports", reports.playbook_reports(gate, profiles))
    write("device_states", device_states(ordered, health, episodes, gate))
    return monitor.run_summary(ordered, health, episodes)
