"""Fleet reports as DataFrame functions.

Each report is one plan over typed feeds and derived tables.  Per-ATM reports
cover the whole fleet, with an optional ``atm_id`` filter that Catalyst pushes
down to the scan.  Ranks over lists that grow with the fleet use
:func:`fleetlens.functions.ranking.global_rank`; windows without
``partitionBy`` appear only over lists bounded by constants (24 hours, the
anomaly catalogue).
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import round_half_up
from fleetlens.functions.ranking import global_rank
from fleetlens.operators.detections import severity_rank

APP_ERROR_TYPES = ["ERROR", "TIMEOUT", "NETWORK_DISCONNECT"]
HARDWARE_ALERT_SEVERITIES = ["CRITICAL", "WARNING"]
_MAX_LONG = 9223372036854775807


def is_app_error() -> Column:
    return F.coalesce(F.col("event_type").isin(APP_ERROR_TYPES), F.lit(False))


def is_hardware_alert() -> Column:
    return F.coalesce(F.col("severity").isin(HARDWARE_ALERT_SEVERITIES), F.lit(False))


def newest_first(ts: Column | str) -> Column:
    """Sort key putting the latest time first and NULL times last."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.coalesce(-F.unix_micros(ts), F.lit(_MAX_LONG))


def one_day(day: str | dt.date | None) -> dt.date | None:
    """The date that a report is limited to; None or empty text means all days.
    Any other text that is no real yyyy-MM-dd date raises an error."""
    text = "" if day is None else str(day).strip()
    if text and not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        raise ValueError(f"not a date of the form yyyy-MM-dd: {text!r}")
    return dt.date.fromisoformat(text) if text else None


def on_day(df: DataFrame, day: str | dt.date | None, ts: str = "timestamp") -> DataFrame:
    if one_day(day) is None:
        return df
    d = F.lit(one_day(day))
    if ts == "timestamp" and "event_date" in df.columns:
        return df.filter(F.col("event_date") == d)
    return df.filter(F.to_date(ts) == d)


def with_atm(df: DataFrame, atm_id: str | None) -> DataFrame:
    return df if atm_id is None else df.filter(F.col("atm_id") == atm_id)


def mean_tps(txn: DataFrame) -> DataFrame:
    return txn.agg(F.coalesce(round_half_up(F.avg("transaction_rate_tps"), 1), F.lit(0.0)).alias("mean_tps"))


# ---------------------------------------------------------------------------
# fleet-wide figures
# ---------------------------------------------------------------------------

def fleet_summary(app: DataFrame, hw: DataFrame, txn: DataFrame, dets: DataFrame,
                  day: str | None = None) -> DataFrame:
    a = on_day(app, day).agg(F.count_distinct("atm_id").alias("atm_count"),
                             F.count_if(is_app_error()).alias("app_errors"))
    h = on_day(hw, day).agg(F.count_if(is_hardware_alert()).alias("hardware_alerts"))
    t = mean_tps(on_day(txn, day))
    d = on_day(dets, day, "detection_timestamp").agg(
        F.count_if(F.col("severity") == "CRITICAL").alias("failure_windows"))
    return a.crossJoin(h).crossJoin(t).crossJoin(d).select(
        F.col("atm_count").cast("bigint"), F.col("app_errors").cast("bigint"),
        F.col("hardware_alerts").cast("bigint"), "mean_tps", F.col("failure_windows").cast("bigint"))


def fleet_scale(typed: dict[str, DataFrame], day: str | None = None) -> DataFrame:
    present = None
    for code, df in typed.items():
        one = on_day(df, day).select(F.lit(code).alias("code")).limit(1)
        present = one if present is None else present.unionByName(one)
    sources = present.agg(F.count(F.lit(1)).cast("bigint").alias("sources_present"))
    atms = None
    for code in ("ATMA", "ATMH", "KAFK", "WINOS"):
        part = on_day(typed[code], day).select("atm_id").filter(F.col("atm_id").isNotNull())
        atms = part if atms is None else atms.unionByName(part)
    atm_count = atms.agg(F.count_distinct("atm_id").cast("bigint").alias("atm_count"))
    txn = on_day(typed["KAFK"], day)
    dates = txn.agg(F.min(F.to_date("timestamp")).alias("first_date"),
                    F.max(F.to_date("timestamp")).alias("last_date"))
    return sources.crossJoin(atm_count).crossJoin(dates).crossJoin(mean_tps(txn))


def source_snapshot(typed: dict[str, DataFrame], exists: dict[str, bool], day: str | None = None) -> DataFrame:
    out = None
    for code, df in typed.items():
        counted = on_day(df, day).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
        state = (F.lit("absent") if not exists[code]
                 else F.when(F.col("row_count") == 0, F.lit("empty")).otherwise(F.lit("present")))
        part = counted.select(F.lit(code).alias("source"), state.alias("state"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def top_detection(dets: DataFrame) -> DataFrame:
    """Per ATM, the most urgent detection: CRITICAL first, then latest time,
    then anomaly type and source."""
    key = F.struct(severity_rank().alias("s"), newest_first("detection_timestamp").alias("t"),
                   F.col("anomaly_type").alias("a"), F.col("source").alias("b"))
    return dets.groupBy("atm_id").agg(
        F.min_by(F.struct("anomaly_name", "severity"), key).alias("top"),
        F.array_sort(F.collect_set("source")).alias("sources"),
    ).select("atm_id", F.col("top.anomaly_name").alias("top_detection"),
             F.col("top.severity").alias("top_severity"), "sources")


def status_of(top_severity: Column) -> Column:
    return (F.when(top_severity == "CRITICAL", F.lit("critical"))
            .when(top_severity.isNotNull(), F.lit("warning")).otherwise(F.lit("ok")))


def fleet_status(app: DataFrame, dets: DataFrame, day: str | None = None) -> DataFrame:
    app, dets = on_day(app, day), on_day(dets, day, "detection_timestamp")
    sites = app.filter(F.col("atm_id").isNotNull() & F.col("location_code").isNotNull()) \
        .groupBy("atm_id", "location_code").agg(F.max("timestamp").alias("last_seen"))
    joined = sites.join(top_detection(dets), ["atm_id"], "left")
    status = status_of(F.col("top_severity"))
    rows = joined.select("atm_id", "location_code", "last_seen", "top_detection", status.alias("status"))
    order = F.when(F.col("status") == "critical", 0).when(F.col("status") == "warning", 1).otherwise(2)
    ranked = global_rank(rows, [order.asc(), F.col("atm_id").asc(), F.col("location_code").asc()])
    return ranked.select("rank", "atm_id", "location_code", "last_seen", "top_detection", "status")


def alerts(dets: DataFrame, day: str | None = None) -> DataFrame:
    d = on_day(dets, day, "detection_timestamp").withColumn(
        "tier", F.when(F.col("severity") == "CRITICAL", F.lit("critical")).otherwise(F.lit("other")))
    tier_order = F.when(F.col("tier") == "critical", 0).otherwise(1)
    ranked = global_rank(d, [tier_order.asc(), newest_first("detection_timestamp").asc(),
                             F.col("anomaly_type").asc(), F.col("source").asc(), F.col("atm_id").asc()],
                         "_g")
    n_critical = d.agg(F.count_if(F.col("tier") == "critical").alias("_nc"))
    out = ranked.crossJoin(n_critical).withColumn(
        "rank", F.when(F.col("tier") == "critical", F.col("_g")).otherwise(F.col("_g") - F.col("_nc"))
        .cast("bigint"))
    return out.select("tier", "rank", "anomaly_type", "anomaly_name", "severity", "source", "atm_id",
                      "detection_timestamp", "event_count")


def _peak_flag(per_hour: DataFrame, value: str) -> DataFrame:
    """Mark the earliest hour with the greatest value (at most 24 rows)."""
    w = Window.orderBy(F.col(value).desc_nulls_last(), F.col("hour").asc())
    return per_hour.withColumn("is_peak", F.row_number().over(w) == 1)


def hourly_errors(app: DataFrame, day: str | None = None) -> DataFrame:
    per_hour = on_day(app, day).filter(F.col("timestamp").isNotNull()) \
        .groupBy(F.date_format("timestamp", "HH").alias("hour")).agg(
            F.count(F.lit(1)).cast("bigint").alias("events"),
            F.count_if(is_app_error()).cast("bigint").alias("errors"))
    return _peak_flag(per_hour, "errors").select("hour", "events", "errors", "is_peak")


def hourly_cpu(host: DataFrame) -> DataFrame:
    per_hour = host.filter(F.col("timestamp").isNotNull() & F.col("cpu_usage_percent").isNotNull()) \
        .groupBy(F.date_format("timestamp", "HH").alias("hour")).agg(
            round_half_up(F.avg("cpu_usage_percent"), 1).alias("avg_cpu"),
            round_half_up(F.max("cpu_usage_percent"), 1).alias("max_cpu"))
    return _peak_flag(per_hour, "max_cpu").select("hour", "avg_cpu", "max_cpu", "is_peak")


def source_checks(txn: DataFrame, term: DataFrame, host: DataFrame) -> DataFrame:
    def level(n: Column, hot: str) -> Column:
        return F.when(n > 0, F.lit(hot)).otherwise(F.lit("ok"))

    k = txn.agg(F.count_if(F.col("failure_count") > 0).cast("bigint").alias("count")).select(
        F.lit("kafk_failures").alias("check"), "count", level(F.col("count"), "critical").alias("level"),
        F.lit(None).cast("bigint").alias("peak"))
    t = term.agg(F.count_if(F.col("log_level").isin("ERROR", "FATAL")).cast("bigint").alias("count")).select(
        F.lit("term_errors").alias("check"), "count", level(F.col("count"), "warning").alias("level"),
        F.lit(None).cast("bigint").alias("peak"))
    hot = F.col("cpu_usage_percent") > 80
    w = host.agg(F.count_if(hot).cast("bigint").alias("count"),
                 F.max(F.when(hot, F.col("cpu_usage_percent"))).alias("mx")).select(
        F.lit("winos_cpu").alias("check"), "count", level(F.col("count"), "critical").alias("level"),
        F.floor("mx").cast("bigint").alias("peak"))
    return k.unionByName(t).unionByName(w)


def priority_summary(dets: DataFrame) -> DataFrame:
    key = F.struct(severity_rank().alias("s"), newest_first("detection_timestamp").alias("t"),
                   F.col("anomaly_type").alias("a"), F.col("source").alias("b"), F.col("atm_id").alias("c"))
    top = dets.agg(
        F.min_by(F.struct("anomaly_type", "anomaly_name", "atm_id"), key).alias("top"),
        F.count_if(F.col("severity") == "CRITICAL").cast("bigint").alias("critical_total"),
    ).filter(F.col("top").isNotNull()).select("top.*", "critical_total")
    sources = dets.groupBy("atm_id").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    out = top.join(sources, ["atm_id"], "left")
    headline = F.concat(F.lit("Most urgent: "), F.col("anomaly_name"), F.lit(" ("), F.col("anomaly_type"),
                        F.lit(") on ATM "), F.col("atm_id"))
    return out.select("anomaly_type", "anomaly_name", "atm_id", "sources", "critical_total",
                      headline.alias("headline"))


def incident_list(inc: DataFrame) -> DataFrame:
    ranked = global_rank(inc, [severity_rank().asc(), newest_first("earliest_ts").asc(),
                               F.col("incident_id").asc()])
    total = inc.agg(F.count(F.lit(1)).cast("bigint").alias("total"))
    return ranked.crossJoin(total).select("rank", "incident_id", "severity", "strategy", "earliest_ts",
                                          "latest_ts", "event_count", "total")


def day_scope(typed: dict[str, DataFrame], exists: dict[str, bool], dets: DataFrame, day: str | None) -> DataFrame:
    """Six fleet reports of one day in one long table: (report, item, detail,
    state, value)."""
    def part(report: str, rows: DataFrame, item: Column, value: Column, detail: Column = F.lit(""),
             state: Column = F.lit("")) -> DataFrame:
        return rows.select(F.lit(report).alias("report"), item.alias("item"), detail.alias("detail"),
                           state.alias("state"), value.cast("double").alias("value"))

    def figures(report: str, row: DataFrame, names: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(n).alias("n"), F.col(n).cast("double").alias("v")) for n in names])
        return part(report, row.select(F.explode(pairs).alias("p")), F.col("p.n"), F.col("p.v"))

    hours = hourly_errors(typed["ATMA"], day).select("hour", "is_peak", F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.col(n).alias("v")) for n in ("events", "errors")])).alias("p"))
    parts = [
        figures("fleet_summary", fleet_summary(typed["ATMA"], typed["ATMH"], typed["KAFK"], dets, day),
                ["atm_count", "app_errors", "hardware_alerts", "mean_tps", "failure_windows"]),
        figures("fleet_scale", fleet_scale(typed, day), ["sources_present", "atm_count", "mean_tps"]),
        part("source_snapshot", source_snapshot(typed, exists, day), F.col("source"), F.col("row_count"), state=F.col("state")),
        part("hourly_errors", hours, F.col("hour"), F.col("p.v"), F.col("p.n"),
             F.when(F.col("is_peak"), F.lit("peak")).otherwise(F.lit(""))),
        part("alerts", alerts(dets, day), F.col("atm_id"), F.col("rank"),
             F.concat_ws("|", "anomaly_type", "source"), F.col("tier")),
        part("fleet_status", fleet_status(typed["ATMA"], dets, day), F.col("atm_id"), F.col("rank"),
             F.col("location_code"), F.col("status")),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# per-ATM detail
# ---------------------------------------------------------------------------

def atm_state(app: DataFrame, atm_id: str | None = None) -> DataFrame:
    rows = with_atm(app, atm_id).filter(F.col("atm_id").isNotNull())
    groups = rows.groupBy("atm_id", "location_code", "atm_status").agg(
        F.max("timestamp").alias("last_seen"),
        F.count_if(is_app_error()).alias("error_count"))
    key = F.struct(newest_first("last_seen").alias("t"), F.col("location_code").alias("l"),
                   F.col("atm_status").alias("s"))
    latest = groups.groupBy("atm_id").agg(
        F.min_by(F.struct("location_code", "atm_status", "last_seen", "error_count"), key).alias("g"),
        F.sum("error_count").alias("total_error_count"))
    return latest.select("atm_id", "g.location_code", "g.atm_status", "g.last_seen",
                         F.col("g.error_count").cast("bigint").alias("error_count"),
                         F.col("total_error_count").cast("bigint"))


def atm_recent_events(app: DataFrame, atm_id: str | None = None, n: int = 6) -> DataFrame:
    rows = with_atm(app, atm_id).filter(F.col("atm_id").isNotNull())
    w = Window.partitionBy("atm_id").orderBy(F.col("timestamp").desc_nulls_last(), F.col("event_type").asc(),
                                             F.col("message").asc())
    return rows.withColumn("rank", F.row_number().over(w).cast("bigint")).filter(F.col("rank") <= n) \
        .select("atm_id", "rank", "timestamp", "event_type", "message", "atm_status")


def atm_evidence(dets: DataFrame, atm_id: str | None = None) -> DataFrame:
    d = with_atm(dets, atm_id).filter(F.col("atm_id") != "N/A")
    bucket = (F.when(F.col("source") == "ATMA", F.lit("application"))
              .when(F.col("source") == "ATMH", F.lit("hardware")).otherwise(F.lit("stream")))
    w = Window.partitionBy("atm_id").orderBy(severity_rank(), newest_first("detection_timestamp"),
                                             "anomaly_type", "source")
    return d.select("atm_id", F.row_number().over(w).cast("bigint").alias("rank"), "anomaly_type", "source",
                    "severity", bucket.alias("bucket"), "detection_timestamp", "event_count")


def atm_txn_failures(txn: DataFrame, atm_id: str | None = None) -> DataFrame:
    rows = with_atm(txn, atm_id).filter(F.col("atm_id").isNotNull() & (F.col("failure_count") > 0))
    return rows.groupBy("atm_id").agg(
        F.sum("failure_count").cast("bigint").alias("total_failures"),
        F.avg("transaction_rate_tps").alias("mean_tps"),
        F.array_sort(F.collect_set("transaction_failure_reason")).alias("reasons"))


def atm_latest_host(host: DataFrame, atm_id: str | None = None) -> DataFrame:
    rows = with_atm(host, atm_id).filter(F.col("atm_id").isNotNull() & F.col("timestamp").isNotNull())
    reading = F.struct("timestamp", "cpu_usage_percent", "memory_usage_percent", "network_errors")
    return rows.groupBy("atm_id").agg(F.max_by(reading, reading).alias("r")).select(
        "atm_id", "r.timestamp", "r.cpu_usage_percent", "r.memory_usage_percent", "r.network_errors")


def atm_detail(app: DataFrame, hw: DataFrame, txn: DataFrame, host: DataFrame, dets: DataFrame,
               atm_id: str | None = None) -> DataFrame:
    state = atm_state(app, atm_id)
    fails = atm_txn_failures(txn, atm_id).select("atm_id", "total_failures", "mean_tps")
    latest = atm_latest_host(host, atm_id).select("atm_id", "cpu_usage_percent", "memory_usage_percent")
    alerts_ = with_atm(hw, atm_id).filter(F.col("atm_id").isNotNull()).groupBy("atm_id").agg(
        F.count_if(is_hardware_alert()).cast("bigint").alias("hardware_alerts"))
    top = top_detection(with_atm(dets, atm_id)).select("atm_id", "top_detection", "sources")
    out = (state.join(fails, ["atm_id"], "left").join(latest, ["atm_id"], "left")
           .join(alerts_, ["atm_id"], "left").join(top, ["atm_id"], "left"))
    return out.select(
        "atm_id", "atm_status", "last_seen", "error_count",
        F.coalesce("total_failures", F.lit(0)).cast("bigint").alias("total_failures"), "mean_tps",
        "cpu_usage_percent", "memory_usage_percent",
        F.coalesce("hardware_alerts", F.lit(0)).cast("bigint").alias("hardware_alerts"),
        "top_detection", F.coalesce("sources", F.array().cast("array<string>")).alias("sources"))


# ---------------------------------------------------------------------------
# timelines, filters and search
# ---------------------------------------------------------------------------

TIMELINE_COLUMNS = ["timestamp", "atm_id", "source", "event_type", "message", "correlation_id"]


def master_timeline(app: DataFrame, hw: DataFrame, term: DataFrame) -> DataFrame:
    def tagged(df: DataFrame, tag: str) -> DataFrame:
        return df.select("timestamp", "atm_id", F.lit(tag).alias("source"), "event_type", "message",
                         "correlation_id")
    return (tagged(app, "APP").unionByName(tagged(hw, "HARDWARE"))
            .unionByName(tagged(term.filter(F.col("atm_id").isNotNull()), "TERMINAL")))


def atm_timeline(app: DataFrame, hw: DataFrame, term: DataFrame, atm_id: str) -> DataFrame:
    known = app.filter(F.col("atm_id") == atm_id).select("atm_id").limit(1)
    rows = master_timeline(with_atm(app, atm_id), with_atm(hw, atm_id), with_atm(term, atm_id)) \
        .join(known, ["atm_id"], "left_semi")
    ranked = global_rank(rows, [F.col(c).asc() for c in
                                ("timestamp", "source", "event_type", "message", "correlation_id")], "seq")
    return ranked.select("seq", "timestamp", "source", "event_type", "message", "correlation_id")


def busiest_atm(app: DataFrame) -> str | None:
    """The ATM with the most app events (ties: smallest id); one small row."""
    row = app.filter(F.col("atm_id").isNotNull()).groupBy("atm_id").count() \
        .orderBy(F.col("count").desc(), F.col("atm_id").asc()).limit(1).collect()
    return row[0]["atm_id"] if row else None


def time_prefix_range(prefix: str) -> tuple[dt.datetime, dt.datetime]:
    """The UTC period a 'yyyy', 'yyyy-MM' or 'yyyy-MM-dd' prefix names."""
    parts = [int(p) for p in prefix.split("-")]
    if len(parts) == 1:
        return dt.datetime(parts[0], 1, 1), dt.datetime(parts[0] + 1, 1, 1)
    if len(parts) == 2:
        y, m = parts
        start = dt.datetime(y, m, 1)
        return start, (dt.datetime(y + 1, 1, 1) if m == 12 else dt.datetime(y, m + 1, 1))
    if len(parts) == 3:
        start = dt.datetime(parts[0], parts[1], parts[2])
        return start, start + dt.timedelta(days=1)
    raise ValueError(f"not a yyyy, yyyy-MM or yyyy-MM-dd prefix: {prefix!r}")


def filter_logs(app: DataFrame, atm_id: str | None = None, date: str | None = None,
                event_type: str | None = None, error_column: str = "event_type") -> DataFrame:
    rows = with_atm(app, atm_id)
    if date:
        start, end = time_prefix_range(date)
        rows = rows.filter((F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end)))
        if "event_date" in rows.columns:
            rows = rows.filter(F.col("event_date").between(F.lit(start.date()), F.lit(end.date())))
    if event_type is not None:
        rows = rows.filter(F.col(error_column) == event_type)
    return rows.select("timestamp", "atm_id", "event_type", "message", "error_code")


def search_hits(df: DataFrame, fields: list[str], q: str) -> Column:
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in fields]))
    return text.contains(q)


def fleet_search(status: DataFrame, dets: DataFrame, recs: DataFrame, inc: DataFrame, q: str = "") -> DataFrame:
    q = (q or "").strip().lower()
    kinds = [
        ("atms", status, ["atm_id", "location_code", "top_detection", "status"]),
        ("detections", dets, ["anomaly_type", "anomaly_name", "source", "atm_id", "description"]),
        ("recommendations", recs, ["anomaly_type", "name", "atm_id", "root_cause"]),
        ("incidents", inc, ["incident_id", "description"]),
    ]
    out = None
    for kind, df, fields in kinds:
        part = df.agg(F.count_if(search_hits(df, fields, q)).cast("bigint").alias("hits")) \
            .select(F.lit(kind).alias("kind"), "hits")
        out = part if out is None else out.unionByName(part)
    return out


def transaction_trace(app: DataFrame, hw: DataFrame, term: DataFrame, txn: DataFrame) -> DataFrame:
    def part(df: DataFrame, code: str, error: Column) -> DataFrame:
        return df.filter(F.col("correlation_id").isNotNull() & (F.col("correlation_id") != "")).select(
            "correlation_id", F.lit(code).alias("source"), "timestamp",
            F.coalesce(error, F.lit(False)).cast("int").alias("err"))
    rows = (part(app, "ATMA", is_app_error())
            .unionByName(part(hw, "ATMH", F.col("severity") == "CRITICAL"))
            .unionByName(part(term, "TERM", F.col("log_level").isin("ERROR", "FATAL")))
            .unionByName(part(txn, "KAFK", F.col("failure_count") > 0)))
    g = rows.groupBy("correlation_id").agg(
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.sum("err").cast("bigint").alias("error_rows"))
    span = ((F.unix_micros("last_ts") - F.unix_micros("first_ts")) / F.lit(1_000_000.0)).cast("double")
    return g.select("correlation_id", "sources", "rows", "first_ts", "last_ts", span.alias("span_seconds"),
                    "error_rows")
