"""Reports and correlation steps against their plain SQL statements, run by
DuckDB over the typed tables and the detections table."""

import os

import duckdb
import pytest

from fleetlens.plans import detect, ingest, reports
from helpers import duck_rows, rows_of

TYPED = {
    "app_log": ingest.read_app_log,
    "hardware_log": ingest.read_hardware_log,
    "txn_metrics": ingest.read_txn_metrics,
    "service_log": ingest.read_service_log,
    "host_metrics": ingest.read_host_metrics,
}

CASES = [
    ("hourly_errors", reports.hourly_errors, reports.HOURLY_ERRORS_SQL, ["hour", "events", "errors"]),
    ("hourly_cpu", reports.hourly_cpu, reports.HOURLY_CPU_SQL, ["hour", "avg_cpu", "max_cpu"]),
    ("source_checks", reports.source_checks, reports.SOURCE_CHECK_COUNTS_SQL, ["check", "count"]),
    ("fleet_summary", reports.fleet_summary, reports.FLEET_FIGURES_SQL,
     ["atm_count", "app_errors", "hardware_alerts", "mean_tps"]),
    ("atm_txn_failures", reports.atm_txn_failures, reports.ATM_TXN_FAILURES_SQL,
     ["atm_id", "total_failures", "mean_tps", "reasons"]),
    ("atm_state", reports.atm_state, reports.ATM_STATE_SQL,
     ["atm_id", "location_code", "atm_status", "last_seen", "error_count", "total_error_count"]),
    ("atm_latest_host", reports.atm_latest_host, reports.ATM_LATEST_HOST_SQL,
     ["atm_id", "timestamp", "cpu_usage_percent", "memory_usage_percent", "network_errors"]),
    ("atm_recent_events", reports.atm_recent_events, reports.ATM_RECENT_EVENTS_SQL,
     ["atm_id", "rank", "timestamp", "event_type", "message", "atm_status"]),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def typed_views(request, spark, data_root, tmp_path_factory):
    folder = os.path.join(data_root, request.param)
    out = tmp_path_factory.mktemp("typed")
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name, reader in TYPED.items():
        path = str(out / name)
        reader(spark, folder).write.parquet(path)
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}/*.parquet'")
    dets = str(out / "detections")
    detect.detections(spark, folder).write.parquet(dets)
    con.sql(f"CREATE VIEW detections AS SELECT * FROM '{dets}/*.parquet'")
    return folder, con


@pytest.mark.parametrize("name,job,sql,cols", CASES, ids=[c[0] for c in CASES])
def test_report_matches_sql(spark, typed_views, name, job, sql, cols):
    folder, con = typed_views
    assert rows_of(job(spark, folder).select(*cols)) == duck_rows(con, sql)


def test_hourly_peak_is_earliest_busiest_hour(spark, typed_views):
    folder, _ = typed_views
    rows = sorted(reports.hourly_errors(spark, folder).collect(), key=lambda r: r.hour)
    peaks = [r for r in rows if r.is_peak]
    assert len(peaks) == 1
    top = max(r.errors for r in rows)
    assert peaks[0].hour == min(r.hour for r in rows if r.errors == top)


LINK_CASES = [
    ("detection_links", detect.detection_links, detect.DETECTION_LINKS_SQL,
     ["anomaly_type", "source", "atm_id", "correlation_id"]),
    ("correlate_by_id", detect.correlate_by_id, detect.CORRELATION_GROUPS_SQL,
     ["correlation_id", "members", "n_sources"]),
]


@pytest.mark.parametrize("name,job,sql,cols", LINK_CASES, ids=[c[0] for c in LINK_CASES])
def test_correlation_steps_match_sql(spark, typed_views, name, job, sql, cols):
    folder, con = typed_views
    assert rows_of(job(spark, folder).select(*cols)) == duck_rows(con, sql)
