"""Data quality checks over raw and typed feed rows.

All checks are single-pass aggregations: each row is expanded into one
record per (field, rule) it could fail, filtered to failures and counted, so
partial aggregation keeps the shuffle as small as the number of (source,
field) pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.text import is_null_token, is_valid_timestamp_text, normalise_null, to_bigint, to_double
from fleetlens.sources.contracts import BIGINT, DOUBLE, TIMESTAMP, FeedContract

# Documented value rules: exact text, case matters.
ATM_ID_PATTERN = r"^ATM-[A-Z]{2}-[0-9]{4}$"
LOCATION_PATTERN = r"^LOC-[0-9]{4}$"
ERROR_CODE_PATTERN = r"^ERR-[0-9]{4}$"
LOG_LEVELS = ["TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL"]
ATM_STATUSES = ["Online", "Offline", "In Service", "In Supervisor", "Out of Service"]
HARDWARE_SEVERITIES = ["INFO", "WARNING", "CRITICAL"]
PERCENT_FIELDS = ["cpu_usage_percent", "memory_usage_percent", "transaction_success_rate"]
MEMORY_TOLERANCE = 1.0


def type_violations(raw: DataFrame, feed: FeedContract) -> DataFrame:
    """(source, field, violations, sample) for present values that fail their
    field's conversion; the sample is the smallest failing text."""
    checks = []
    for name, typ in feed.fields:
        if typ == BIGINT:
            bad = to_bigint(normalise_null(name)).isNull()
        elif typ == DOUBLE:
            bad = to_double(normalise_null(name)).isNull()
        elif typ == TIMESTAMP:
            bad = ~is_valid_timestamp_text(name)
        else:
            continue
        failing = ~is_null_token(name) & bad
        checks.append(F.when(failing, F.struct(F.lit(name).alias("field"), F.col(name).alias("text"))))
    if not checks:
        return raw.sparkSession.createDataFrame([], "source string, field string, violations bigint, sample string")
    fails = raw.select(F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return fails.groupBy(F.col("v.field").alias("field")).agg(
        F.count(F.lit(1)).cast("bigint").alias("violations"), F.min("v.text").alias("sample")
    ).select(F.lit(feed.code).alias("source"), "field", "violations", "sample")


def _rule_checks(typed: DataFrame, feed: FeedContract) -> list[tuple[str, str, Column]]:
    """(rule, field, failing-predicate) pairs that apply to a feed's columns."""
    cols = set(typed.columns)
    out: list[tuple[str, str, Column]] = []
    if "atm_id" in cols:
        out.append(("pattern", "atm_id", ~F.col("atm_id").rlike(ATM_ID_PATTERN)))
    if feed.code == "ATMA":
        out.append(("pattern", "location_code", ~F.col("location_code").rlike(LOCATION_PATTERN)))
    if "error_code" in cols:
        out.append(("pattern", "error_code", ~F.col("error_code").rlike(ERROR_CODE_PATTERN)))
    if "log_level" in cols:
        out.append(("enum", "log_level", ~F.col("log_level").isin(LOG_LEVELS)))
    if "atm_status" in cols:
        out.append(("enum", "atm_status", ~F.col("atm_status").isin(ATM_STATUSES)))
    if feed.code == "ATMH":
        out.append(("enum", "severity", ~F.col("severity").isin(HARDWARE_SEVERITIES)))
    for f in PERCENT_FIELDS:
        if f in cols:
            out.append(("range", f, ~F.col(f).between(0, 100)))
    if {"memory_usage_percent", "memory_used_mb", "memory_total_mb"} <= cols:
        # A total of 0 implies no percentage, so it breaks no rule here.
        implied = F.try_divide(F.lit(100.0) * F.col("memory_used_mb"), F.col("memory_total_mb"))
        out.append(("consistency", "memory_usage_percent",
                    F.abs(F.col("memory_usage_percent") - implied) > MEMORY_TOLERANCE))
    return out


def contract_violations(typed: DataFrame, feed: FeedContract) -> DataFrame:
    """(source, rule, field, failures) for rules with failing rows; NULL passes."""
    checks = _rule_checks(typed, feed)
    if not checks:
        return typed.sparkSession.createDataFrame([], "source string, rule string, field string, failures bigint")
    flags = F.array_compact(F.array(*[
        F.when(F.coalesce(pred, F.lit(False)), F.struct(F.lit(rule).alias("rule"), F.lit(field).alias("field")))
        for rule, field, pred in checks]))
    fails = typed.select(F.explode(flags).alias("v"))
    return fails.groupBy("v.rule", "v.field").agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
        F.lit(feed.code).alias("source"), "rule", "field", "failures")


def row_keys(rows: DataFrame) -> DataFrame:
    """The keys of each record stored as a row.  A column store holds NULL for
    a key that the record lacks, so only columns with a value count."""
    return rows.select(F.array_compact(F.array(*[
        F.when(F.col(c).isNotNull(), F.lit(c)) for c in rows.columns])).alias("keys"))


def json_keys(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """The keys of each record of JSON lines; a line that is no object has none."""
    return lines.select(F.coalesce(F.json_object_keys(text_col), F.array().cast("array<string>")).alias("keys"))


def schema_drift(shapes: DataFrame, feed: FeedContract) -> DataFrame:
    """Missing and surplus keys of records against a feed's field list,
    counted by record shape.  ``shapes`` has a ``keys`` ARRAY<STRING> column
    and one row per record, see :func:`row_keys` and :func:`json_keys`."""
    expected = F.array(*[F.lit(c) for c in feed.columns])
    drift = shapes.select(
        F.array_sort(F.array_except(expected, F.col("keys"))).alias("missing_keys"),
        F.array_sort(F.array_except(F.col("keys"), expected)).alias("surplus_keys"))
    return drift.groupBy("missing_keys", "surplus_keys").agg(F.count(F.lit(1)).alias("records")).select(
        F.lit(feed.code).alias("source"), "missing_keys", "surplus_keys", "records",
        ((F.size("missing_keys") == 0) & (F.size("surplus_keys") == 0)).alias("matches"))
