"""Feed contracts: column order, cleaned types and required fields per feed.

One registry drives the readers, the validation gate, the casts, the
quarantine, the text export and the quality checks, so batch and streaming
jobs agree on every rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

# Cleaned type of a field: "string", "bigint", "double" or "timestamp".
STRING, BIGINT, DOUBLE, TIMESTAMP = "string", "bigint", "double", "timestamp"


@dataclass(frozen=True)
class FeedContract:
    code: str                      # short source code used in findings
    table: str                     # name of the raw table / folder
    fields: tuple[tuple[str, str], ...]
    required: tuple[str, ...]
    entity: str | None = "atm_id"  # key column of the ATM, when the feed has one

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    def type_of(self, name: str) -> str:
        return dict(self.fields)[name]

    @property
    def numeric_fields(self) -> list[str]:
        return [n for n, t in self.fields if t in (BIGINT, DOUBLE)]

    @property
    def raw_schema(self) -> StructType:
        return StructType([StructField(n, StringType(), True) for n in self.columns])


def _fields(spec: str) -> tuple[tuple[str, str], ...]:
    out = []
    for item in spec.split(","):
        name, typ = item.split()
        out.append((name, typ))
    return tuple(out)


APP_LOG = FeedContract(
    code="ATMA",
    table="app_log",
    fields=_fields(
        "timestamp timestamp, log_level string, atm_id string, location_code string, session_id string,"
        "correlation_id string, transaction_id string, event_type string, message string, component string,"
        "thread_id bigint, response_time_ms bigint, error_code string, error_detail string,"
        "atm_status string, os_version string, app_version string, _anomaly string"
    ),
    required=("timestamp", "log_level", "atm_id", "location_code", "event_type", "message",
              "component", "atm_status", "app_version"),
)

HARDWARE_LOG = FeedContract(
    code="ATMH",
    table="hardware_log",
    fields=_fields(
        "timestamp timestamp, atm_id string, correlation_id string, component string, event_type string,"
        "severity string, message string, metric_name string, metric_value double, metric_unit string,"
        "threshold_value double, firmware_version string, _anomaly string"
    ),
    required=("timestamp", "atm_id", "component", "event_type", "severity", "message"),
)

SERVICE_LOG = FeedContract(
    code="TERM",
    table="service_log",
    fields=_fields(
        "timestamp timestamp, log_level string, service_name string, service_version string,"
        "container_id string, pod_name string, correlation_id string, transaction_id string, atm_id string,"
        "event_type string, message string, logger_name string, thread_name string, response_time_ms bigint,"
        "http_status_code bigint, exception_class string, exception_message string, db_query_time_ms bigint,"
        "environment string, _anomaly string"
    ),
    required=("timestamp", "log_level", "service_name", "service_version", "event_type", "message",
              "environment"),
)

TXN_METRICS = FeedContract(
    code="KAFK",
    table="txn_metrics",
    fields=_fields(
        "timestamp timestamp, event_id string, correlation_id string, atm_id string, atm_status string,"
        "transaction_rate_tps double, response_time_ms bigint, transaction_volume bigint,"
        "transaction_success_rate double, transaction_failure_reason string, failure_count bigint,"
        "window_duration_seconds bigint, kafka_partition bigint, kafka_offset bigint, _anomaly string"
    ),
    required=("timestamp", "event_id", "atm_id", "atm_status", "transaction_rate_tps", "response_time_ms",
              "transaction_volume", "transaction_success_rate", "transaction_failure_reason",
              "failure_count", "window_duration_seconds"),
)

SERVICE_METRICS = FeedContract(
    code="PROM",
    table="service_metrics",
    fields=_fields(
        "timestamp timestamp, metric_name string, metric_type string, metric_value double,"
        "service_name string, pod_name string, container_id string, label_area string, label_env string,"
        "help_text string, _anomaly string"
    ),
    required=("timestamp", "metric_name", "metric_type", "metric_value", "service_name"),
    entity=None,
)

HOST_METRICS = FeedContract(
    code="WINOS",
    table="host_metrics",
    fields=_fields(
        "timestamp timestamp, atm_id string, hostname string, os_version string, cpu_usage_percent double,"
        "memory_used_mb double, memory_total_mb double, memory_usage_percent double,"
        "disk_read_bytes_per_sec double, disk_write_bytes_per_sec double, disk_free_gb double,"
        "network_bytes_sent_per_sec double, network_bytes_recv_per_sec double, network_errors bigint,"
        "process_count bigint, system_uptime_seconds bigint, event_log_errors_last_min bigint,"
        "_anomaly string"
    ),
    required=("timestamp", "atm_id", "hostname", "cpu_usage_percent", "memory_used_mb", "memory_total_mb",
              "disk_free_gb"),
)

CLOUD_METRICS = FeedContract(
    code="GCP",
    table="cloud_metrics",
    fields=_fields(
        "timestamp timestamp, project_id string, resource_type string, resource_id string, zone string,"
        "metric_name string, metric_value double, metric_unit string, cpu_usage_percent double,"
        "memory_usage_bytes bigint, memory_limit_bytes bigint, network_ingress_bytes bigint,"
        "network_egress_bytes bigint, restart_count bigint, label_app string, label_env string,"
        "label_version string, _anomaly string"
    ),
    required=("timestamp", "project_id", "resource_type", "resource_id", "metric_name", "metric_value"),
    entity=None,
)

# Feeds in report order.
FEEDS: tuple[FeedContract, ...] = (
    APP_LOG, HARDWARE_LOG, SERVICE_LOG, TXN_METRICS, SERVICE_METRICS, HOST_METRICS, CLOUD_METRICS,
)
BY_CODE = {f.code: f for f in FEEDS}
BY_TABLE = {f.table: f for f in FEEDS}
CODES = [f.code for f in FEEDS]


def contract(code_or_table: str) -> FeedContract:
    if code_or_table in BY_CODE:
        return BY_CODE[code_or_table]
    return BY_TABLE[code_or_table]
