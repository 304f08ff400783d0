"""Rule families A1-A7 over typed feed rows, and the unified findings table.

A rule is data: an anomaly type, the source it reads, a predicate and a
description, all as Spark ``Column`` expressions.  Batch jobs and streaming
micro-batches apply the same rules.  A predicate that meets a NULL does not
fire; text tests are exact (case and spaces matter).  One source row can fire
several families.

``findings`` evaluates every rule of a source in one scan: the matching rules
become an array of structs that is exploded, so a row firing two families
gives two findings without a second pass over the table.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cache
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.text import clip, shown

# Name and severity of each anomaly type in the default catalogue.
ANOMALY_NAMES = {
    "A1": "Network timeout cascade",
    "A2": "Cash cassette depletion",
    "A3": "JVM memory leak",
    "A4": "Container restart loop",
    "A5": "Performance degradation",
    "A6": "OS memory pressure",
    "A7": "Out-of-order / malformed Kafka event",
}
SEVERITIES = {
    "A1": "CRITICAL", "A2": "CRITICAL", "A3": "CRITICAL", "A4": "WARNING",
    "A5": "WARNING", "A6": "WARNING", "A7": "WARNING",
}
DEFAULT_TYPES = ("A1", "A2", "A4", "A5", "A6", "A7")

FINDING_COLUMNS = ["anomaly_type", "anomaly_name", "severity", "source", "timestamp", "atm_id",
                   "correlation_id", "description"]


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds; the defaults are the documented operating values."""

    a1_disconnect_event: str = "NETWORK_DISCONNECT"
    a1_disconnect_code: str = "ERR-0040"
    a1_timeout_event: str = "TIMEOUT"
    a1_timeout_ms: int = 30000
    a1_service_event: str = "NETWORK_TIMEOUT"
    a1_service_atms: tuple[str, ...] | None = None      # None: every ATM
    a3_heap_bytes: float = 1e9
    a3_gc_seconds: float = 10.0
    a3_process_cpu: float = 0.9
    a3_container_cpu_pct: float = 90.0
    oom_classes: tuple[str, ...] = ("OutOfMemoryError",)
    a5_response_ms: int = 3200
    a5_success_rate: float = 0.72
    a5_failures: int = 8
    a6_memory_pct: float = 90.0
    a6_network_errors: int = 20
    a6_cpu_pct: float = 90.0


@dataclass(frozen=True)
class Rule:
    anomaly_type: str
    source: str
    predicate: Callable[[Thresholds], Column]
    describe: Callable[[Thresholds], Column]
    extra: dict = field(default_factory=dict)


def _c(name: str) -> Column:
    return F.col(name)


def _oom(t: Thresholds) -> Column:
    return (_c("log_level") == "FATAL") & _c("exception_class").isin(list(t.oom_classes))


def _a1_term(t: Thresholds) -> Column:
    fired = _c("event_type") == t.a1_service_event
    if t.a1_service_atms is not None:
        fired = fired & _c("atm_id").isin(list(t.a1_service_atms))
    return fired


RULES: tuple[Rule, ...] = (
    # A1 network timeout cascade
    Rule("A1", "ATMA",
         lambda t: ((_c("event_type") == t.a1_disconnect_event) & (_c("error_code") == t.a1_disconnect_code))
         | ((_c("event_type") == t.a1_timeout_event) & (_c("response_time_ms") == t.a1_timeout_ms)),
         lambda t: F.concat(shown("error_code"), F.lit(": "), clip("error_detail", 80))),
    Rule("A1", "KAFK",
         lambda t: (_c("atm_status") == "Offline") & (_c("transaction_failure_reason") == "HOST_UNAVAILABLE"),
         lambda t: F.concat(F.lit("Failure reason: "), shown("transaction_failure_reason"))),
    Rule("A1", "TERM", _a1_term, lambda t: clip("message", 80)),
    # A2 cash cassette depletion
    Rule("A2", "ATMH",
         lambda t: (_c("component") == "CASH_DISPENSER")
         & (((_c("event_type") == "CASSETTE_LOW") & (_c("severity") == "WARNING"))
            | ((_c("event_type") == "CASSETTE_EMPTY") & (_c("severity") == "CRITICAL"))),
         lambda t: F.concat(shown("event_type"), F.lit(" ("), shown("severity"), F.lit(")"))),
    Rule("A2", "KAFK",
         lambda t: ((_c("atm_status") == "Out of Service")
                    & (_c("transaction_failure_reason") == "CASH_DISPENSE_ERROR"))
         | ((_c("transaction_rate_tps") == 0) & (_c("transaction_success_rate") == 0)),
         lambda t: F.concat(F.lit("Failure reason: "), shown("transaction_failure_reason"))),
    # A3 JVM / container pressure (outside the default set)
    Rule("A3", "PROM",
         lambda t: ((_c("metric_name") == "jvm_memory_used_bytes") & (_c("metric_value") > t.a3_heap_bytes))
         | ((_c("metric_name") == "jvm_gc_pause_seconds_sum") & (_c("metric_value") > t.a3_gc_seconds))
         | ((_c("metric_name") == "process_cpu_usage") & (_c("metric_value") > t.a3_process_cpu)),
         lambda t: F.concat(shown("metric_name"), F.lit(" = "), shown("metric_value"))),
    Rule("A3", "GCP",
         lambda t: _c("cpu_usage_percent") > t.a3_container_cpu_pct,
         lambda t: F.concat(F.lit("Container CPU "), shown("cpu_usage_percent"), F.lit("%"))),
    Rule("A3", "TERM", _oom,
         lambda t: F.concat(F.lit("FATAL "), clip("exception_class", 80))),
    # A4 container restart loop
    Rule("A4", "GCP",
         lambda t: _c("restart_count") > 0,
         lambda t: F.concat(F.lit("Restart count: "), shown("restart_count"))),
    Rule("A4", "TERM",
         lambda t: (_c("event_type") == "STARTUP") | _oom(t),
         lambda t: F.concat(F.coalesce(_c("event_type"), F.lit("OOM")), F.lit(": "),
                            F.substring(F.coalesce(_c("exception_class"), _c("message"), F.lit("None")), 1, 80))),
    # A5 performance degradation
    Rule("A5", "KAFK",
         lambda t: (_c("response_time_ms") >= t.a5_response_ms)
         | (_c("transaction_success_rate") <= t.a5_success_rate)
         | (_c("failure_count") >= t.a5_failures),
         lambda t: F.concat(F.lit("Response "), shown("response_time_ms"), F.lit(" ms, success "),
                            shown("transaction_success_rate"), F.lit(", failures "), shown("failure_count"))),
    # A6 host pressure
    Rule("A6", "WINOS",
         lambda t: (_c("memory_usage_percent") > t.a6_memory_pct)
         | (_c("network_errors") > t.a6_network_errors)
         | (_c("cpu_usage_percent") > t.a6_cpu_pct),
         lambda t: F.concat(F.lit("Memory "), shown("memory_usage_percent"), F.lit("%, CPU "),
                            shown("cpu_usage_percent"), F.lit("%, network errors "), shown("network_errors"))),
    # A7 malformed stream message (the out-of-order half is a join, below)
    Rule("A7", "KAFK",
         lambda t: _c("atm_status").isNull() | _c("transaction_rate_tps").isNull(),
         lambda t: F.concat(F.lit("Malformed event at offset "), shown("kafka_offset"))),
)


def rules_for(types=DEFAULT_TYPES, source: str | None = None) -> list[Rule]:
    return [r for r in RULES if r.anomaly_type in types and (source is None or r.source == source)]


def _entity(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def apply_rule(typed: DataFrame, rule: Rule, t: Thresholds = Thresholds(),
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows of one source that fire one rule, in the narrow finding shape."""
    hit = typed.filter(F.coalesce(rule.predicate(t), F.lit(False)))
    return hit.select(
        F.lit(rule.anomaly_type).alias("anomaly_type"),
        F.lit(rule.source).alias("source"),
        F.col("timestamp"),
        _entity(typed, "atm_id").alias("atm_id"),
        _entity(typed, "correlation_id").alias("correlation_id"),
        *[F.col(k) for k in keep],
    )


def family(typed_by_source: dict[str, DataFrame], anomaly_type: str, t: Thresholds = Thresholds(),
           keep: tuple[str, ...] = ()) -> DataFrame:
    """All findings of one anomaly type across its sources."""
    parts = [apply_rule(typed_by_source[r.source], r, t, keep) for r in rules_for((anomaly_type,))]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def behind_typing(typed: DataFrame) -> DataFrame:
    """The same rows, so that a filter on them runs after their texts are typed.

    Spark moves a filter before the columns it names, and would parse the texts
    anew for each mention of a column in a rule.  It does not do so past a row number."""
    return typed.withColumn("_row", F.monotonically_increasing_id()).filter(F.col("_row") >= 0)


#: Offsets of a stream partition that are compared in one group.
OFFSET_BLOCK = 10_000


def out_of_order(txn: DataFrame) -> DataFrame:
    """Pairs of stream messages where the later offset carries an older time.

    Each message looks at those with the offset before its own, in blocks of
    offsets; a whole Kafka partition (a twelfth of all rows) would be one task's
    work.  The last message of a block is also put before the next block.  The
    rows are read and shuffled once.  A repeated row doubles its pairs; an offset
    gap gives nothing.
    """
    keys = behind_typing(txn.select("kafka_partition", "kafka_offset", "timestamp", "atm_id", "correlation_id")) \
        .filter(F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()
                & F.col("timestamp").isNotNull())
    at = F.pmod("kafka_offset", F.lit(OFFSET_BLOCK))
    block = F.try_subtract(F.col("kafka_offset"), at)
    own = F.struct(block.alias("block"), at.cast("int").alias("at"))
    ahead = F.struct(F.try_add(block, F.lit(OFFSET_BLOCK)).alias("block"), F.lit(-1).alias("at"))
    placed = keys.select("*", F.explode(F.when(at == OFFSET_BLOCK - 1, F.array(own, ahead)).otherwise(F.array(own))).alias("_in"))
    previous = Window.partitionBy("kafka_partition", "_in.block").orderBy("_in.at").rangeBetween(-1, -1)
    pairs = placed.withColumn("_before", F.collect_list("timestamp").over(previous)).filter(F.col("_in.at") >= 0)
    return pairs.select(
        F.lit("A7").alias("anomaly_type"),
        F.lit("KAFK").alias("source"),
        "kafka_partition", "kafka_offset", "timestamp",
        F.explode(F.filter("_before", lambda t: t > F.col("timestamp"))).alias("prev_timestamp"),
        "atm_id", "correlation_id",
    )


def out_of_order_findings(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        F.lit("A7").alias("anomaly_type"),
        F.lit(ANOMALY_NAMES["A7"]).alias("anomaly_name"),
        F.lit(SEVERITIES["A7"]).alias("severity"),
        F.lit("KAFK").alias("source"),
        "timestamp", "atm_id", "correlation_id",
        F.concat(F.lit("Offset "), shown("kafka_offset"), F.lit(" in partition "), shown("kafka_partition"),
                 F.lit(" is older than the previous offset")).alias("description"),
    )


@cache
def _firing(source: str, types: tuple[str, ...], t: Thresholds) -> tuple[Column, Column] | None:
    """Whether any rule of a source fires on a row, and an array with the parts of
    a finding for each that does.  Built once, as the readers' columns are."""
    rules = rules_for(types, source)
    if not rules:
        return None
    fired = F.array_compact(F.array(*[
        F.when(F.coalesce(r.predicate(t), F.lit(False)), F.struct(
            F.lit(r.anomaly_type).alias("anomaly_type"),
            F.lit(ANOMALY_NAMES[r.anomaly_type]).alias("anomaly_name"),
            F.lit(SEVERITIES[r.anomaly_type]).alias("severity"),
            r.describe(t).alias("description"),
        )) for r in rules
    ]))
    any_rule = F.lit(False)
    for r in rules:
        any_rule = any_rule | F.coalesce(r.predicate(t), F.lit(False))
    return any_rule, fired


def source_findings(typed: DataFrame, source: str, types=DEFAULT_TYPES,
                    t: Thresholds = Thresholds()) -> DataFrame | None:
    """Every rule of one source in a single pass, one finding per firing rule."""
    firing = _firing(source, tuple(types), t)
    if firing is None:
        return None
    any_rule, fired = firing
    hits = typed.filter(any_rule).select(
        F.col("timestamp"),
        _entity(typed, "atm_id").alias("atm_id"),
        _entity(typed, "correlation_id").alias("correlation_id"),
        F.explode(fired).alias("f"),
    )
    return hits.select(
        F.col("f.anomaly_type").alias("anomaly_type"),
        F.col("f.anomaly_name").alias("anomaly_name"),
        F.col("f.severity").alias("severity"),
        F.lit(source).alias("source"),
        "timestamp", "atm_id", "correlation_id",
        F.col("f.description").alias("description"),
    )


def findings(typed_by_source: dict[str, DataFrame], types=DEFAULT_TYPES,
             t: Thresholds = Thresholds()) -> DataFrame:
    """Union of every finding of the chosen types over the typed feeds."""
    parts = []
    for source, typed in typed_by_source.items():
        part = source_findings(behind_typing(typed), source, types, t)
        if part is not None:
            parts.append(part)
    if "A7" in types and "KAFK" in typed_by_source:
        parts.append(out_of_order_findings(out_of_order(typed_by_source["KAFK"])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def alert_messages(found: DataFrame) -> DataFrame:
    """One readable single-line alert per finding."""
    atm = F.coalesce(F.col("atm_id"), F.lit("N/A"))
    when = F.coalesce(F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"), F.lit("unknown time"))
    detail = F.coalesce(F.col("description"), F.lit(""))
    msg = F.concat(F.lit("["), F.col("anomaly_type"), F.lit("] "), F.col("source"), F.lit(" at "), when,
                   F.lit(" on ATM "), atm, F.lit(": "), detail)
    return found.select("anomaly_type", "source", "timestamp", atm.alias("atm_id"),
                        F.regexp_replace(msg, r"\R+", " ").alias("message"))
