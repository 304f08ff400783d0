"""Whole jobs on a fleet of four ATMs that is made up for the test.  Its raw feeds
are small enough to work out by hand what each job must return.

ATM 1 loses its connection and runs out of cash, with a service start at the back
end.  ATM 2 is slow and short of memory.  ATM 3 sends one late message.  ATM 4 is fine.
"""

import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet
import pytest

from fleetlens.operators import advice as advice_ops, forest
from fleetlens.plans import detect, outliers, reports
from fleetlens.sources.contracts import FEEDS
from helpers import rows_of

T0 = dt.datetime(2026, 3, 1, 8)
ONE, TWO, THREE, FOUR = (f"ATM-XX-000{i}" for i in range(1, 5))
USUAL = {
    "app_log": {"log_level": "INFO", "location_code": "LOC-0001", "event_type": "PIN_OK", "message": "fine", "component": "APP",
                "atm_status": "Online", "app_version": "1"},
    "hardware_log": {"component": "FAN", "event_type": "SPIN", "severity": "INFO", "message": "fine"},
    "service_log": {"log_level": "INFO", "service_name": "host", "service_version": "1", "event_type": "HEALTH", "message": "fine",
                    "environment": "prod"},
    "txn_metrics": {"event_id": "e", "atm_status": "Online", "transaction_rate_tps": "1.0", "response_time_ms": "100",
                    "transaction_volume": "10", "transaction_success_rate": "99", "transaction_failure_reason": "NONE",
                    "failure_count": "0", "window_duration_seconds": "60", "kafka_partition": "0"},
    "service_metrics": {"metric_type": "gauge", "service_name": "host", "pod_name": "pod-1", "container_id": "c"},
    "host_metrics": {"hostname": "h", "cpu_usage_percent": "10", "memory_used_mb": "50", "memory_total_mb": "100",
                     "memory_usage_percent": "50", "disk_free_gb": "1", "network_errors": "0"},
    "cloud_metrics": {"project_id": "p", "resource_type": "pod", "resource_id": "pod-1", "metric_name": "m", "metric_value": "1"},
}
ROWS = {
    "app_log": [
        (0, {"atm_id": ONE, "correlation_id": "c1", "event_type": "NETWORK_DISCONNECT", "error_code": "ERR-0040",
             "error_detail": "link down", "_anomaly": "A1_CASCADE"}),
        (60, {"atm_id": TWO, "location_code": "LOC-0002", "correlation_id": "c2", "_anomaly": " A1_CASCADE "}),
        (120, {"atm_id": THREE, "location_code": "LOC-0003"}),
        (130, {"atm_id": FOUR, "location_code": "LOC-0004"}),
        (600, {"atm_id": ONE, "correlation_id": "c1", "event_type": "ERROR", "message": "no link", "error_code": "ERR-0001"})],
    "hardware_log": [
        (30, {"atm_id": ONE, "correlation_id": "c1", "component": "CASH_DISPENSER", "event_type": "CASSETTE_LOW",
              "severity": "WARNING", "_anomaly": "A2_CASH"}),
        (90, {"atm_id": TWO})],
    "service_log": [
        (40, {"atm_id": ONE, "correlation_id": "c1", "log_level": "ERROR"}),
        (410, {"event_type": "STARTUP", "message": "started"})],
    "txn_metrics": [
        (0, {"atm_id": TWO, "correlation_id": "c2", "kafka_offset": "1", "transaction_rate_tps": "2.0"}),
        (60, {"atm_id": TWO, "correlation_id": "c2", "kafka_offset": "2", "response_time_ms": "4000", "failure_count": "3"}),
        (30, {"atm_id": THREE, "kafka_offset": "3", "transaction_rate_tps": "1.5", "_anomaly": "A7_OUT_OF_ORDER"})],
    "service_metrics": [
        (0, {"metric_name": "jvm_memory_used_bytes", "metric_value": "100"}),
        (0, {"metric_name": "jvm_memory_used_bytes", "metric_value": "300"}),
        (0, {"metric_name": "process_cpu_usage", "metric_value": "0.5"}),
        (60, {"metric_name": "process_cpu_usage", "metric_value": "1.2.3"})],
    "host_metrics": [(100, {"atm_id": TWO, "memory_usage_percent": "95"}), (200, {"atm_id": THREE})],
    "cloud_metrics": [(400, {"restart_count": "2"})],
}
NAMES = {"A1": "Network timeout cascade", "A2": "Cash cassette depletion", "A6": "OS memory pressure",
         "A7": "Out-of-order / malformed Kafka event"}


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    folder = tmp_path_factory.mktemp("fleet")
    for feed in FEEDS:
        rows = [{"timestamp": f"{at(s):%Y-%m-%dT%H:%M:%S}.000Z"} | USUAL[feed.table] | r for s, r in ROWS[feed.table]]
        table = pa.Table.from_pylist(rows, pa.schema([(c, pa.string()) for c in feed.columns]))
        pa.parquet.write_table(table, folder / f"{feed.table}.parquet")
    remedies = [("A1", 0.9, ["Check the link", "Restart"]), ("A2", 0.7, []), ("A4", 0.7, ["Read the log"]), ("A5", 0.6, ["Scale out"])]
    pd.DataFrame([{"anomaly_type": t, "name": f"Remedy {t}", "root_cause": t * 60, "steps": s, "confidence_base": c, "explanation": "why"}
                  for t, c, s in remedies]).to_parquet(folder / "remedy_rules.parquet")
    # One like moves A2 from 0.70 to 0.73, one dislike moves A5 from 0.60 to 0.57.
    pd.DataFrame([{"id": i, "anomaly_type": t, "atm_id": None, "vote": v, "user_role": "ops", "created_at": pd.Timestamp(T0)}
                  for i, (t, v) in enumerate([("A2", "like"), ("A5", "dislike")])]).astype({"atm_id": "string"}).to_parquet(
                      folder / "feedback_votes.parquet", coerce_timestamps="us")
    return str(folder)


def test_a_refresh_replaces_the_stored_tables(spark, fleet):
    assert rows_of(detect.refresh_results(spark, fleet)) == [("detections", 7), ("incidents", 2)]


def test_a_folder_without_feeds_reports_nothing(spark, scratch):
    assert {tuple(r) for r in reports.source_snapshot(spark, scratch).collect()} == {(f.code, "absent", 0) for f in FEEDS}
    assert reports.priority_summary(spark, scratch).count() == 0


def test_classes_keep_the_time_they_were_first_written(spark):
    columns = "anomaly_type string, anomaly_name string, severity string, source string, discovery_method string, description string"
    seed = spark.createDataFrame([("A1", "new name", "CRITICAL", "ATMA", "static", "d")], columns)
    scores = spark.createDataFrame([("GCP", 1, "v1"), ("GCP", 1, "v1"), ("KAFK", 0, "v1")], "source string, is_anomaly int, model_version string")
    first = advice_ops.upsert_taxonomy(None, seed.replace("new name", "old name"), advice_ops.outlier_classes(scores), at(0))
    second = advice_ops.upsert_taxonomy(first, seed, advice_ops.outlier_classes(scores.replace("v1", "v2")), at(60))
    assert rows_of(second.select("anomaly_type", "anomaly_name", "description", "registered_at")) == [
        ("A1", "new name", "d", at(0)), ("ML-GCP", "Outliers in GCP", "2 outliers flagged by model v1", at(0))]
    assert rows_of(advice_ops.taxonomy_list(second)) == [(1, "ML-GCP", "WARNING", "dynamic", 1), (2, "A1", "CRITICAL", "static", 1)]
    assert rows_of(advice_ops.taxonomy_list(second, "static")) == [(1, "A1", "CRITICAL", "static", 1)]


def test_scores_of_a_tree_built_by_hand(spark, scratch):
    """One cut at 5: the left leaf holds one training row, the right one three."""
    nodes = pd.DataFrame([(0, 0, 0, 5.0, 1, 2, 4, 0), (0, 1, -1, 0.0, -1, -1, 1, 1), (0, 2, -1, 0.0, -1, -1, 3, 1)],
                         columns=[c.split()[0] for c in forest.NODE_SCHEMA.split(", ")])
    model = forest.ForestModel(nodes, 4, -0.6, 1, ["x"], 1, 0.05, 42)
    rows = spark.createDataFrame([(1, [5.0]), (2, [5.1])], "id int, features array<double>")
    # Mean path lengths of unsuccessful searches: c(3) = 2 (ln 2 + gamma) - 4/3, c(4) = 2 (ln 3 + gamma) - 3/2.
    c3, c4 = 1.207392357589623, 1.8516559071392852
    expected = [(1, round(0.6 - 2 ** (-1 / c4), 9)), (2, round(0.6 - 2 ** (-(1 + c3) / c4), 9))]
    assert rows_of(forest.decision_scores(rows, model).select("id", "anomaly_score")) == expected
    forest.save(model, spark, os.path.join(scratch, "model"))
    assert rows_of(forest.decision_scores(rows, forest.load(spark, os.path.join(scratch, "model"))).select("id", "anomaly_score")) == expected
