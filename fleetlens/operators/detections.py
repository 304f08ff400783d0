"""Detections: findings summarised per (anomaly type, source, ATM).

A detection covers all history of one ATM and source for one anomaly type.
Findings without an ATM are summarised under the text ``N/A``.  All
aggregates are partial-aggregation friendly (count, min, max_by), so a busy
ATM is pre-aggregated on the map side before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DETECTION_COLUMNS = ["anomaly_type", "anomaly_name", "severity", "source", "atm_id", "detection_timestamp",
                     "description", "event_count", "discovery_method", "detected_at"]


def atm_key(c: Column | str = "atm_id") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit("N/A"))


def summarise(found: DataFrame, run_ts: dt.datetime | None = None) -> DataFrame:
    """One detection per (anomaly_type, source, atm_id) over all findings.

    ``event_count`` counts findings (repeats count), ``detection_timestamp``
    is the earliest non-NULL finding time and ``description`` the latest
    finding's description.  ``detected_at`` is the run time, one value for
    the whole run.
    """
    run_ts = run_ts or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    grouped = found.groupBy("anomaly_type", "source", atm_key().alias("atm_id")).agg(
        F.max("anomaly_name").alias("anomaly_name"),
        F.max("severity").alias("severity"),
        F.min("timestamp").alias("detection_timestamp"),
        F.max_by("description", F.struct("timestamp", "description")).alias("description"),
        F.count(F.lit(1)).alias("event_count"),
    )
    return grouped.select(
        "anomaly_type", "anomaly_name", "severity", "source", "atm_id", "detection_timestamp",
        "description", F.col("event_count").cast("bigint").alias("event_count"),
        F.lit("static").alias("discovery_method"),
        F.lit(run_ts).cast("timestamp").alias("detected_at"),
    )


def with_discovery_method(stored: DataFrame) -> DataFrame:
    """Older stored detections lack ``discovery_method``; they read as static."""
    if "discovery_method" in stored.columns:
        return stored.withColumn("discovery_method", F.coalesce("discovery_method", F.lit("static")))
    return stored.withColumn("discovery_method", F.lit("static"))


def severity_rank(c: Column | str = "severity") -> Column:
    """0 for CRITICAL, 1 for anything else: sorts critical rows first."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "CRITICAL", 0).otherwise(1)
