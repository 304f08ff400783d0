"""Numeric feature rows for outlier scoring.

Features are unscaled; NULL reads as 0 when the matrix is built.  Service
metrics arrive in long form (one metric per row); they are pivoted either per
row, as the scorer uses them, or per pod scrape.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Feature columns of each wide metric source, in matrix order.
FEATURES = {
    "KAFK": ["transaction_rate_tps", "response_time_ms", "transaction_success_rate", "failure_count"],
    "WINOS": ["cpu_usage_percent", "memory_usage_percent", "network_errors", "event_log_errors_last_min"],
    "GCP": ["cpu_usage_percent", "memory_usage_bytes", "restart_count", "network_ingress_bytes"],
}
SCORED_SOURCES = ("KAFK", "WINOS", "GCP", "PROM")

# The service metrics kept as pivot columns (heap and non-heap share one).
PROM_METRICS = [
    "jvm_memory_used_bytes", "jvm_memory_max_bytes", "jvm_gc_pause_seconds_sum", "jvm_gc_pause_seconds_count",
    "process_cpu_usage", "jvm_threads_live_threads", "http_server_requests_seconds_count",
    "hikaricp_connections_active",
]


def row_key(df: DataFrame) -> DataFrame:
    """A stable per-row key (hash of the row's values), independent of
    partitioning; exact repeats share a key."""
    return df.withColumn("row_key", F.xxhash64(*[F.col(c) for c in df.columns]))


def prom_metric_names(prom: DataFrame) -> list[str]:
    """Distinct metric names of valued rows, sorted (a small vocabulary)."""
    rows = prom.filter(F.col("metric_value").isNotNull() & F.col("metric_name").isNotNull()) \
        .select("metric_name").distinct().orderBy("metric_name").collect()
    return [r[0] for r in rows]


def metric_features(typed: DataFrame, source: str, prom_names: list[str] | None = None,
                    pin: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
    """(source, timestamp, atm_id, features, row_key) per typed row of a source.

    Service metrics are read for their names first and then for their values;
    ``pin`` may store them in between, so that their texts are typed once."""
    keyed = row_key(typed)
    if source == "PROM":
        valued = pin(keyed.filter(F.col("metric_value").isNotNull())
                     .select("timestamp", "metric_name", "metric_value", "row_key"))
        names = prom_names if prom_names is not None else prom_metric_names(valued)
        feats = F.array(*[F.when(F.col("metric_name") == n, F.col("metric_value")).otherwise(F.lit(0.0))
                          for n in names]) if names else F.array().cast("array<double>")
        atm = F.lit(None).cast("string")
        return valued.select(F.lit(source).alias("source"), "timestamp", atm.alias("atm_id"),
                             feats.cast("array<double>").alias("features"), "row_key")
    cols = FEATURES[source]
    feats = F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols])
    atm = F.col("atm_id") if source != "GCP" else F.lit(None).cast("string")
    return keyed.select(F.lit(source).alias("source"), "timestamp", atm.alias("atm_id"),
                        feats.alias("features"), "row_key")


def feature_null_profile(typed_by_source: dict[str, DataFrame]) -> DataFrame:
    """NULL count per feature before filling, with the source's row count."""
    out = None
    for source in ("KAFK", "WINOS", "GCP"):
        cols = FEATURES[source]
        agg = typed_by_source[source].agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        stacked = agg.select(
            F.lit(source).alias("source"),
            F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("null_count"))
                                for i, c in enumerate(cols)])).alias("f"),
            "row_count")
        part = stacked.select("source", "f.feature", F.col("f.null_count").cast("bigint").alias("null_count"),
                              F.col("row_count").cast("bigint"))
        out = part if out is None else out.unionByName(part)
    return out


def pivot_features(prom: DataFrame, by: str = "row") -> DataFrame:
    """Long-form service metrics as one column per metric name.

    ``by='row'``: one row per valued input row, its value in its metric's
    column.  ``by='scrape'``: one row per (timestamp, pod, container), each
    column the mean of that metric in the scrape.
    """
    rows = prom.filter(F.col("metric_value").isNotNull() & F.col("metric_name").isin(PROM_METRICS))
    cells = {m: F.when(F.col("metric_name") == m, F.col("metric_value")) for m in PROM_METRICS}
    if by == "row":
        return rows.select("timestamp", "pod_name", "container_id",
                           *[c.cast("double").alias(m) for m, c in cells.items()])
    if by == "scrape":
        return rows.groupBy("timestamp", "pod_name", "container_id").agg(
            *[F.avg(c).alias(m) for m, c in cells.items()])
    raise ValueError("by must be 'row' or 'scrape'")
