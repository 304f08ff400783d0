"""Rules, clusters and fault patterns on rows made up for the test, with the
expected results written by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlens.operators import correlate, rules
from fleetlens.sources.contracts import contract
from fleetlens.sources.feeds import empty_raw, type_rows

T0 = dt.datetime(2026, 3, 1, 8)


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def typed(spark, code, rows):
    """Typed rows of a feed with the given fields; all others are NULL."""
    schema = type_rows(empty_raw(spark, contract(code)), contract(code)).schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


fine = {"atm_status": "Online", "transaction_rate_tps": 1.0}
CASES = {
    "ATMA": [({"event_type": "NETWORK_DISCONNECT", "error_code": "ERR-0040"}, "A1"),
             ({"event_type": "NETWORK_DISCONNECT", "error_code": "ERR-0041"}, ""),
             ({"event_type": "TIMEOUT", "response_time_ms": 29999}, ""),
             ({"event_type": "TIMEOUT", "response_time_ms": 30000}, "A1"),
             ({"event_type": "TIMEOUT", "response_time_ms": 30001}, "")],
    "ATMH": [({"component": "CASH_DISPENSER", "event_type": "CASSETTE_LOW", "severity": "WARNING"}, "A2"),
             ({"component": "CASH_DISPENSER", "event_type": "CASSETTE_LOW", "severity": "CRITICAL"}, ""),
             ({"component": "CASH_DISPENSER", "event_type": "CASSETTE_EMPTY", "severity": "CRITICAL"}, "A2"),
             ({"component": "CARD_READER", "event_type": "CASSETTE_EMPTY", "severity": "CRITICAL"}, "")],
    "KAFK": [(fine | {"response_time_ms": 3199}, ""), (fine | {"response_time_ms": 3200}, "A5"),
             (fine | {"transaction_success_rate": 0.73}, ""), (fine | {"transaction_success_rate": 0.72}, "A5"),
             (fine | {"failure_count": 7}, ""), (fine | {"failure_count": 8}, "A5"),
             (fine | {"atm_status": "Offline", "transaction_failure_reason": "HOST_UNAVAILABLE"}, "A1"),
             (fine | {"transaction_failure_reason": "HOST_UNAVAILABLE"}, ""),
             (fine | {"atm_status": "Out of Service", "transaction_failure_reason": "CASH_DISPENSE_ERROR"}, "A2"),
             (fine | {"transaction_rate_tps": 0.0, "transaction_success_rate": 0.0}, "A2 A5"),
             ({"atm_status": "Online"}, "A7"), ({"transaction_rate_tps": 1.0}, "A7")],
    "TERM": [({"event_type": "NETWORK_TIMEOUT"}, "A1"), ({"event_type": "STARTUP"}, "A4"),
             ({"log_level": "FATAL", "exception_class": "OutOfMemoryError"}, "A3 A4"),
             ({"log_level": "ERROR", "exception_class": "OutOfMemoryError"}, "")],
    "PROM": [({"metric_name": "jvm_memory_used_bytes", "metric_value": 1e9}, ""),
             ({"metric_name": "jvm_memory_used_bytes", "metric_value": 1e9 + 1}, "A3"),
             ({"metric_name": "jvm_gc_pause_seconds_sum", "metric_value": 10.0}, ""),
             ({"metric_name": "jvm_gc_pause_seconds_sum", "metric_value": 10.1}, "A3"),
             ({"metric_name": "process_cpu_usage", "metric_value": 0.9}, ""),
             ({"metric_name": "process_cpu_usage", "metric_value": 0.91}, "A3")],
    "WINOS": [({"memory_usage_percent": 90.0, "cpu_usage_percent": 90.0, "network_errors": 20}, ""),
              ({"memory_usage_percent": 90.1}, "A6"), ({"cpu_usage_percent": 90.1}, "A6"), ({"network_errors": 21}, "A6")],
    "GCP": [({"restart_count": 0}, ""), ({"restart_count": 1}, "A4"),
            ({"cpu_usage_percent": 90.0}, ""), ({"cpu_usage_percent": 90.1}, "A3")],
}


@pytest.mark.parametrize("code", CASES)
def test_rules_at_and_beside_their_thresholds(spark, code):
    rows = typed(spark, code, [{"timestamp": at(i)} | fields for i, (fields, _) in enumerate(CASES[code])])
    found = rules.source_findings(rows, code, types=tuple(rules.ANOMALY_NAMES)).collect()
    got = {i: " ".join(sorted(r.anomaly_type for r in found if r.timestamp == at(i))) for i in range(len(CASES[code]))}
    assert got == {i: want for i, (_, want) in enumerate(CASES[code])}


def test_time_clusters_are_anchored_at_their_first_detection(spark):
    times = [("joined", "KAFK", 0), ("joined", "WINOS", 300), ("apart", "KAFK", 0), ("apart", "WINOS", 301),
             # 400 is within 300 seconds of 200, but not of the first detection.
             ("chain", "KAFK", 0), ("chain", "WINOS", 200), ("chain", "ATMA", 400)]
    dets = spark.createDataFrame([("A1", s, a, at(t)) for a, s, t in times],
                                 "anomaly_type string, source string, atm_id string, detection_timestamp timestamp")
    none = spark.createDataFrame([], "correlation_id string, members array<string>")
    got = {r.atm_id: (r.anchor_ts, len(r.members)) for r in correlate.correlate_by_time(dets, none, 300).collect()}
    assert got == {"joined": (at(0), 2), "chain": (at(0), 2)}
