"""Detection and correlation jobs over a data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import rules
from fleetlens.operators.detections import with_discovery_method
from fleetlens.plans.context import Fleet
from fleetlens.sources import store

_FINDING = ["anomaly_type", "source", "timestamp", "atm_id", "correlation_id"]


def _family(spark, data_dir, anomaly_type, keep=(), thresholds=rules.Thresholds()):
    fleet = Fleet(spark, data_dir, thresholds)
    sources = sorted({r.source for r in rules.rules_for((anomaly_type,))})
    return rules.family(fleet.typed_map(sources), anomaly_type, thresholds, keep)


def a1_network_errors(spark: SparkSession, data_dir: str, atm_ids: list[str] | None = None) -> DataFrame:
    """A1 network timeout cascade evidence in app, stream and service logs.

    ``atm_ids`` narrows the service-log rule to some ATMs; by default every
    ATM counts."""
    t = rules.Thresholds(a1_service_atms=tuple(atm_ids) if atm_ids else None)
    return _family(spark, data_dir, "A1", thresholds=t)


def a2_cash_depletion(spark: SparkSession, data_dir: str) -> DataFrame:
    """A2 cash cassette depletion evidence in hardware events and metrics."""
    return _family(spark, data_dir, "A2")


def a3_memory_pressure(spark: SparkSession, data_dir: str,
                       oom_classes: tuple[str, ...] = ("OutOfMemoryError",)) -> DataFrame:
    """A3 JVM or container pressure; not part of the default rule set."""
    return _family(spark, data_dir, "A3", thresholds=rules.Thresholds(oom_classes=tuple(oom_classes)))


def a4_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A4 container restart loop evidence in cloud metrics and service logs."""
    return _family(spark, data_dir, "A4")


def a5_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """A5 transaction performance degradation in the metric stream."""
    return _family(spark, data_dir, "A5",
                   keep=("response_time_ms", "transaction_success_rate", "failure_count"))


def a6_host_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A6 host memory, CPU or network pressure."""
    return _family(spark, data_dir, "A6",
                   keep=("memory_usage_percent", "cpu_usage_percent", "network_errors"))


def a7_malformed(spark: SparkSession, data_dir: str, include_rejected: bool = False) -> DataFrame:
    """A7 malformed stream messages: accepted rows whose status or rate is NULL.

    With ``include_rejected`` the rejected rows that lack those fields are
    added (their other fields typed the same way)."""
    fleet = Fleet(spark, data_dir)
    rule = rules.rules_for(("A7",), "KAFK")[0]
    out = rules.apply_rule(fleet.typed("KAFK"), rule, keep=("kafka_offset",))
    if include_rejected:
        from fleetlens.sources import feeds as fd
        from fleetlens.sources.contracts import contract
        feed = contract("KAFK")
        rejected = fd.validate(fleet.raw("KAFK"), feed).filter(~fd.is_accepted()).select(*feed.columns)
        typed_rejected = fd.type_rows(rejected, feed)
        out = out.unionByName(rules.apply_rule(typed_rejected, rule, keep=("kafka_offset",)))
    return out


def a7_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """A7 stream messages older than the message at the previous offset."""
    return rules.out_of_order(Fleet(spark, data_dir).typed("KAFK"))


def findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every default rule finding (A1, A2, A4-A7) in one narrow table."""
    return Fleet(spark, data_dir).findings().select(*rules.FINDING_COLUMNS)


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One readable alert line per finding."""
    return rules.alert_messages(Fleet(spark, data_dir).findings())


def detections(spark: SparkSession, data_dir: str, run_ts: dt.datetime | None = None,
               write: bool = True) -> DataFrame:
    """Detections over all history, replacing the stored detections table."""
    dets = Fleet(spark, data_dir, run_ts=run_ts).detections()
    return store.replace(dets, "detections") if write else dets


def detection_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each detection with the correlation ids of its source and ATM."""
    return Fleet(spark, data_dir).links()


def correlate_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate incidents: ids shared by detections of two or more sources."""
    return Fleet(spark, data_dir).id_groups()


def correlate_by_time(spark: SparkSession, data_dir: str, window_seconds: int = 300) -> DataFrame:
    """Per-ATM anchored clusters of detections outside every id group."""
    return Fleet(spark, data_dir).time_clusters(window_seconds)


def incidents(spark: SparkSession, data_dir: str, window_seconds: int = 300,
              run_ts: dt.datetime | None = None, write: bool = True) -> DataFrame:
    """Incidents from shared ids, then time clusters; replaces the stored table."""
    inc = Fleet(spark, data_dir, run_ts=run_ts).incidents(window_seconds)
    return store.replace(inc, "incidents") if write else inc


def refresh_results(spark: SparkSession, data_dir: str, runs: int = 2) -> DataFrame:
    """Rerun detection and correlation; stored tables are replaced each time.

    Returns the row count of each stored table after the last run, which
    equals one run's output because each run overwrites."""
    for _ in range(runs):
        fleet = Fleet(spark, data_dir)
        stored = store.replace(fleet.detections(), "detections")
        store.replace(fleet.use_detections(stored).incidents(), "incidents")
    dets = with_discovery_method(store.read(spark, "detections"))
    inc = store.read(spark, "incidents")
    return dets.select(F.lit("detections").alias("table_name"), F.count(F.lit(1)).alias("row_count")) \
        .unionByName(inc.select(F.lit("incidents").alias("table_name"), F.count(F.lit(1)).alias("row_count")))


# Plain SQL statements of the first two correlation steps over the typed
# tables (views app_log, hardware_log, txn_metrics and service_log) and the
# detections table (view detections); an independent check of the plans.
_LINKABLE_IDS = """(SELECT DISTINCT * FROM (
    SELECT 'ATMA' AS source, atm_id, correlation_id FROM app_log
    UNION ALL SELECT 'ATMH', atm_id, correlation_id FROM hardware_log
    UNION ALL SELECT 'KAFK', atm_id, correlation_id FROM txn_metrics
    UNION ALL SELECT 'TERM', atm_id, correlation_id FROM service_log)
  WHERE correlation_id IS NOT NULL AND correlation_id <> '')"""

DETECTION_LINKS_SQL = f"""
SELECT DISTINCT d.anomaly_type, d.source, d.atm_id, i.correlation_id
FROM detections d JOIN {_LINKABLE_IDS} i
  ON d.source = i.source AND (d.atm_id = 'N/A' OR d.atm_id = i.atm_id)
WHERE d.source IN ('ATMA', 'ATMH', 'KAFK', 'TERM')
"""

CORRELATION_GROUPS_SQL = f"""
SELECT correlation_id,
       list_sort(list_distinct(list(anomaly_type || '|' || source || '|' || atm_id))) AS members,
       count(DISTINCT source) AS n_sources
FROM ({DETECTION_LINKS_SQL}) GROUP BY 1 HAVING count(DISTINCT source) >= 2
"""
