"""Fleet report jobs over a data folder.

Each job builds one :class:`~fleetlens.plans.context.Fleet` and hands its
typed feeds and derived frames to a report in :mod:`fleetlens.operators.reports`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import daily, reports as R
from fleetlens.plans.advice import fleet_recommendations
from fleetlens.plans.context import Fleet
from fleetlens.session import run_concurrently
from fleetlens.sources import store
from fleetlens.sources.contracts import CODES


def fleet_summary(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """ATMs reporting, app errors, hardware alerts, mean rate and critical detections."""
    f = Fleet(spark, data_dir)
    return R.fleet_summary(f.typed("ATMA"), f.typed("ATMH"), f.typed("KAFK"), f.detections(), day)


def fleet_scale(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Sources present, ATMs, stream date range and mean transaction rate."""
    f = Fleet(spark, data_dir)
    return R.fleet_scale(f.typed_map(CODES), day)


def source_snapshot(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Each feed's state (absent, empty or present) and typed row count."""
    f = Fleet(spark, data_dir)
    return R.source_snapshot(f.typed_map(CODES), {c: f.exists(c) for c in CODES}, day)


def fleet_status(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Every ATM site of the app log with last activity and top detection."""
    f = Fleet(spark, data_dir)
    return R.fleet_status(f.typed("ATMA"), f.detections(), day)


def day_scope(spark: SparkSession, data_dir: str, day: str | None = "2026-03-05") -> DataFrame:
    """Summary, scale, sources, hourly errors, alerts and ATM status of one day."""
    date = R.one_day(day)  # a bad date ends the job before it reads anything
    f = Fleet(spark, data_dir)
    typed = f.typed_map(CODES)
    if date is not None:
        # Several reports read these few rows, and would each type the whole feed for them.
        run_concurrently([lambda c=c: typed.update({c: f.pin(f.typed_on(c, date))}) for c in CODES])
    return R.day_scope(typed, {c: f.exists(c) for c in CODES}, f.detections(), day)


def atm_daily(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The daily fact table per ATM, stored by day.  With ``day`` only that day
    is computed and replaced."""
    f, only = Fleet(spark, data_dir), R.one_day(day)
    facts = daily.atm_daily(*[R.on_day(f.typed(c), only) for c in ("ATMA", "ATMH", "KAFK", "WINOS")])
    if only is None:
        return store.replace(facts, "atm_daily", ("day",))
    return store.replace_partition(facts, "atm_daily", "day", str(only))


def fleet_by_status(spark: SparkSession, data_dir: str, status: str = "critical") -> DataFrame:
    """The fleet status rows of one status, ranks unchanged."""
    return fleet_status(spark, data_dir).filter(F.col("status") == status)


def alerts(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Critical detections and the rest, each ranked newest first."""
    return R.alerts(Fleet(spark, data_dir).detections(), day)


def hourly_errors(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """App events and errors per hour of day, with the peak hour marked."""
    return R.hourly_errors(Fleet(spark, data_dir).typed("ATMA"), day)


def hourly_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak host CPU per hour of day, with the peak hour marked."""
    return R.hourly_cpu(Fleet(spark, data_dir).typed("WINOS"))


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing stream windows, service errors and hot hosts."""
    f = Fleet(spark, data_dir)
    return R.source_checks(f.typed("KAFK"), f.typed("TERM"), f.typed("WINOS"))


def priority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most urgent detection and the critical total."""
    return R.priority_summary(Fleet(spark, data_dir).detections())


def incident_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents, critical first then newest, with the total count."""
    return R.incident_list(Fleet(spark, data_dir).incidents())


def atm_state(spark: SparkSession, data_dir: str, atm_id: str | None = None) -> DataFrame:
    """Each ATM's latest location and status, when seen, and errors in that state."""
    return R.atm_state(Fleet(spark, data_dir).typed("ATMA"), atm_id)


def atm_recent_events(spark: SparkSession, data_dir: str, atm_id: str | None = None,
                      n: int = 6) -> DataFrame:
    """Each ATM's ``n`` latest application events."""
    return R.atm_recent_events(Fleet(spark, data_dir).typed("ATMA"), atm_id, n)


def atm_evidence(spark: SparkSession, data_dir: str, atm_id: str | None = None) -> DataFrame:
    """Each ATM's detections as evidence, critical first, bucketed by feed kind."""
    return R.atm_evidence(Fleet(spark, data_dir).detections(), atm_id)


def atm_txn_failures(spark: SparkSession, data_dir: str, atm_id: str | None = None) -> DataFrame:
    """Each ATM's failing stream windows: total failures, mean rate, reasons."""
    return R.atm_txn_failures(Fleet(spark, data_dir).typed("KAFK"), atm_id)


def atm_latest_host(spark: SparkSession, data_dir: str, atm_id: str | None = None) -> DataFrame:
    """Each ATM's latest host reading."""
    return R.atm_latest_host(Fleet(spark, data_dir).typed("WINOS"), atm_id)


def atm_detail(spark: SparkSession, data_dir: str, atm_id: str | None = None) -> DataFrame:
    """One detail row per app-log ATM: state, failures, host, alerts, top detection."""
    f = Fleet(spark, data_dir)
    return R.atm_detail(f.typed("ATMA"), f.typed("ATMH"), f.typed("KAFK"), f.typed("WINOS"),
                        f.detections(), atm_id)


def master_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """App, hardware and service-log events in one tagged timeline."""
    f = Fleet(spark, data_dir)
    return R.master_timeline(f.typed("ATMA"), f.typed("ATMH"), f.typed("TERM"))


def atm_timeline(spark: SparkSession, data_dir: str, atm_id: str | None = None) -> DataFrame:
    """One ATM's merged timeline in time order.  Without ``atm_id`` the ATM
    with the most app events is shown."""
    f = Fleet(spark, data_dir)
    app = f.typed("ATMA")
    atm_id = atm_id or R.busiest_atm(app)
    if atm_id is None:
        return R.atm_timeline(app, f.typed("ATMH"), f.typed("TERM"), "").limit(0)
    return R.atm_timeline(app, f.typed("ATMH"), f.typed("TERM"), atm_id)


def filter_logs(spark: SparkSession, data_dir: str, atm_id: str | None = None, date: str | None = None,
                event_type: str | None = None) -> DataFrame:
    """Typed app-log rows matching every given filter."""
    return R.filter_logs(Fleet(spark, data_dir).typed("ATMA"), atm_id, date, event_type)


def fleet_search(spark: SparkSession, data_dir: str, q: str = "") -> DataFrame:
    """Case-blind hit counts over ATMs, detections, recommendations, incidents."""
    f = Fleet(spark, data_dir)
    status = R.fleet_status(f.typed("ATMA"), f.detections())
    return R.fleet_search(status, f.detections(), fleet_recommendations(f), f.incidents(), q)


def transaction_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each correlation id across feeds: sources, time span and error rows."""
    f = Fleet(spark, data_dir)
    return R.transaction_trace(f.typed("ATMA"), f.typed("ATMH"), f.typed("TERM"), f.typed("KAFK"))



# Plain SQL statements of eight reports over the typed tables (views named
# app_log, hardware_log, txn_metrics, service_log and host_metrics, as the
# typed readers return them).  They state the reports' meaning in one place
# and serve as an independent check of the DataFrame plans.
_APP_ERROR = "event_type IN ('ERROR', 'TIMEOUT', 'NETWORK_DISCONNECT')"

HOURLY_ERRORS_SQL = f"""
SELECT strftime(timestamp, '%H') AS "hour", count(*) AS events,
       count(*) FILTER (WHERE {_APP_ERROR}) AS errors
FROM app_log WHERE timestamp IS NOT NULL GROUP BY 1
"""

HOURLY_CPU_SQL = """
SELECT strftime(timestamp, '%H') AS "hour",
       round(avg(cpu_usage_percent)::DECIMAL(38, 10), 1)::DOUBLE AS avg_cpu,
       round(max(cpu_usage_percent)::DECIMAL(38, 10), 1)::DOUBLE AS max_cpu
FROM host_metrics WHERE cpu_usage_percent IS NOT NULL AND timestamp IS NOT NULL GROUP BY 1
"""

SOURCE_CHECK_COUNTS_SQL = """
SELECT 'kafk_failures' AS "check", count(*) AS "count" FROM txn_metrics WHERE failure_count > 0
UNION ALL SELECT 'term_errors', count(*) FROM service_log WHERE log_level IN ('ERROR', 'FATAL')
UNION ALL SELECT 'winos_cpu', count(*) FROM host_metrics WHERE cpu_usage_percent > 80
"""

FLEET_FIGURES_SQL = f"""
SELECT (SELECT count(DISTINCT atm_id) FROM app_log) AS atm_count,
       (SELECT count(*) FROM app_log WHERE {_APP_ERROR}) AS app_errors,
       (SELECT count(*) FROM hardware_log WHERE severity IN ('CRITICAL', 'WARNING')) AS hardware_alerts,
       (SELECT coalesce(round(avg(transaction_rate_tps)::DECIMAL(38, 10), 1)::DOUBLE, 0) FROM txn_metrics) AS mean_tps
"""

ATM_TXN_FAILURES_SQL = """
SELECT atm_id, sum(failure_count) AS total_failures, avg(transaction_rate_tps) AS mean_tps,
       coalesce(list_sort(list_distinct(list(transaction_failure_reason)
                FILTER (WHERE transaction_failure_reason IS NOT NULL))), []) AS reasons
FROM txn_metrics WHERE atm_id IS NOT NULL AND failure_count > 0 GROUP BY 1
"""

ATM_STATE_SQL = f"""
WITH groups AS (
  SELECT atm_id, location_code, atm_status, max(timestamp) AS last_seen,
         count(*) FILTER (WHERE {_APP_ERROR}) AS error_count
  FROM app_log WHERE atm_id IS NOT NULL GROUP BY 1, 2, 3),
totals AS (
  SELECT atm_id, count(*) FILTER (WHERE {_APP_ERROR}) AS total_error_count
  FROM app_log WHERE atm_id IS NOT NULL GROUP BY 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY atm_id ORDER BY last_seen DESC NULLS LAST,
                               location_code ASC NULLS FIRST, atm_status ASC NULLS FIRST) AS rn
  FROM groups)
SELECT atm_id, location_code, atm_status, last_seen, error_count, total_error_count
FROM ranked JOIN totals USING (atm_id) WHERE rn = 1
"""

ATM_LATEST_HOST_SQL = """
SELECT atm_id, timestamp, cpu_usage_percent, memory_usage_percent, network_errors FROM (
  SELECT *, row_number() OVER (PARTITION BY atm_id ORDER BY timestamp DESC, cpu_usage_percent DESC NULLS LAST,
                               memory_usage_percent DESC NULLS LAST, network_errors DESC NULLS LAST) AS rn
  FROM host_metrics WHERE atm_id IS NOT NULL AND timestamp IS NOT NULL)
WHERE rn = 1
"""

ATM_RECENT_EVENTS_SQL = """
SELECT atm_id, rn AS "rank", timestamp, event_type, message, atm_status FROM (
  SELECT *, row_number() OVER (PARTITION BY atm_id ORDER BY timestamp DESC NULLS LAST,
                               event_type ASC NULLS FIRST, message ASC NULLS FIRST) AS rn
  FROM app_log WHERE atm_id IS NOT NULL)
WHERE rn <= 6
"""
