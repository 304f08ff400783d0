"""The daily fact table: one row per ATM and UTC date over four feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.repeats import once
from fleetlens.operators.reports import is_app_error, is_hardware_alert

COUNTS = ["app_events", "app_errors", "hardware_alerts", "stream_windows"]
SUMS = ["transactions", "failures"]
READINGS = ["mean_response_ms", "max_memory_percent"]


def atm_daily(app: DataFrame, hw: DataFrame, txn: DataFrame, host: DataFrame) -> DataFrame:
    """Counts and sums are 0 where a feed has no row, mean and maximum NULL.
    Re-delivered rows count once.  All feeds meet in one aggregation, which is
    combined before its shuffle, so a busy ATM costs no more than others."""
    types = dict.fromkeys(COUNTS, "bigint") | dict.fromkeys(SUMS, "decimal(38,0)") | dict.fromkeys(READINGS, "double")

    def facts(rows: DataFrame, columns: list[str], **values: Column) -> DataFrame:
        kept = once(rows.filter(F.col("atm_id").isNotNull()), "atm_id", "event_date", *columns)
        return kept.select("atm_id", F.col("event_date").alias("day"), *[
            values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in types.items()])

    parts = [
        facts(app, ["event_type"], app_events=F.lit(1), app_errors=is_app_error().cast("int")),
        facts(hw, ["severity"], hardware_alerts=is_hardware_alert().cast("int")),
        facts(txn, ["transaction_volume", "failure_count", "response_time_ms"], stream_windows=F.lit(1),
              transactions=F.col("transaction_volume"), failures=F.col("failure_count"), mean_response_ms=F.col("response_time_ms")),
        facts(host, ["memory_usage_percent"], max_memory_percent=F.col("memory_usage_percent")),
    ]
    total = [F.coalesce(F.sum(n), F.lit(0)).cast(types[n]).alias(n) for n in COUNTS + SUMS]
    return reduce(DataFrame.unionByName, parts).groupBy("atm_id", "day").agg(
        *total, F.avg("mean_response_ms").alias("mean_response_ms"), F.max("max_memory_percent").alias("max_memory_percent"))
