"""What happened on the pods and databases behind the ATMs.

Infrastructure feeds name no ATM, so only pods and times link them with the
rest.  Rows are matched through short time buckets that are summed up first, so the
work follows the rows and the results, and not the pairs of a busy pod.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators import rules as R
from fleetlens.operators.correlate import member_key
from fleetlens.operators.temporal import as_of, next_event_time, time_bucket, with_carry

HOUR = 3600


# ---------------------------------------------------------------------------
# out-of-memory crashes
# ---------------------------------------------------------------------------

def crashes(service_log: DataFrame) -> DataFrame:
    """Distinct (pod_name, crash_ts) of out-of-memory errors, with or without the package name."""
    oom = (F.col("exception_class") == "OutOfMemoryError") | F.col("exception_class").endswith(".OutOfMemoryError")
    return service_log.filter(F.col("pod_name").isNotNull() & oom).select("pod_name", F.col("timestamp").alias("crash_ts")).distinct()


def atms_served(found: DataFrame, service_log: DataFrame) -> DataFrame:
    """(pod_name, crash_ts, atms): the ATMs in a pod's log in the hour up to a crash.

    Log rows are first summed up per pod, ATM and full hour.  That hour touches two
    full ones: of the later it needs any row up to the crash, of the earlier any
    row from its own start on, so the first and last times of each decide."""
    hours = service_log.filter(F.col("pod_name").isNotNull() & F.col("atm_id").isNotNull() & F.col("timestamp").isNotNull()) \
        .groupBy("pod_name", "atm_id", time_bucket("timestamp", HOUR).alias("_b")) \
        .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"))
    own = time_bucket("crash_ts", HOUR)
    near = found.select("pod_name", "crash_ts", F.explode(F.array(own - 1, own)).alias("_b")).join(hours, ["pod_name", "_b"])
    inside = (F.col("_first") <= F.col("crash_ts")) & (F.col("_last") >= F.col("crash_ts") - F.make_dt_interval(hours=F.lit(1)))
    return near.filter(inside).groupBy("pod_name", "crash_ts").agg(F.array_sort(F.collect_set("atm_id")).alias("atms"))


def oom_postmortem(found: DataFrame, service_log: DataFrame, service_metrics: DataFrame, cloud_metrics: DataFrame) -> DataFrame:
    """For each crash: last heap use and container memory, next start and the
    ATMs served before.  What is not found is NULL."""
    pods = found.select("pod_name").distinct()
    heap = service_metrics.filter((F.col("metric_name") == "jvm_memory_used_bytes") & (F.col("label_area") == "heap") & F.col("metric_value").isNotNull()) \
        .join(pods, "pod_name", "left_semi")
    memory = cloud_metrics.filter(F.col("memory_usage_bytes").isNotNull()).withColumnRenamed("resource_id", "pod_name").join(pods, "pod_name", "left_semi")
    starts = service_log.filter(F.col("event_type") == "STARTUP").join(pods, "pod_name", "left_semi")
    rows = as_of(found, heap, ["pod_name"], "crash_ts", "timestamp", F.struct(F.col("timestamp").alias("ts"), F.col("metric_value").alias("value")), "_heap")
    rows = as_of(rows, memory, ["pod_name"], "crash_ts", "timestamp", F.col("memory_usage_bytes"), "container_bytes")
    rows = next_event_time(rows, starts, ["pod_name"], "crash_ts", "timestamp", "restart_ts", inclusive=False)
    return rows.join(atms_served(found, service_log), ["pod_name", "crash_ts"], "left").select(
        "pod_name", "crash_ts", F.col("_heap.ts").alias("heap_ts"), F.col("_heap.value").alias("heap_bytes"), "container_bytes", "restart_ts",
        F.coalesce("atms", F.array().cast("array<string>")).alias("atms"))


# ---------------------------------------------------------------------------
# trouble near an incident
# ---------------------------------------------------------------------------

def resource_findings(service_metrics: DataFrame, cloud_metrics: DataFrame, t: R.Thresholds = R.Thresholds()) -> DataFrame:
    """Pressure and restarts of named pods and databases: (source, anomaly_type, resource, timestamp)."""
    out = None
    for typed, source, resource in ((service_metrics, "PROM", "pod_name"), (cloud_metrics, "GCP", "resource_id")):
        for rule in R.rules_for(("A3", "A4"), source):
            part = R.apply_rule(typed, rule, t, keep=(resource,)).filter(F.col(resource).isNotNull()) \
                .select("source", "anomaly_type", F.col(resource).alias("resource"), "timestamp")
            out = part if out is None else out.unionByName(part)
    return out


def incident_members(id_groups: DataFrame, time_clusters: DataFrame) -> DataFrame:
    """(incident_id, members) of both kinds of incidents."""
    cluster = F.concat(F.lit("WIN-"), "atm_id", F.lit("-"), F.col("cluster_no").cast("string"))
    return id_groups.select(F.concat(F.lit("CORR-"), "correlation_id").alias("incident_id"), "members") \
        .unionByName(time_clusters.select(cluster.alias("incident_id"), "members"))


def member_sets(incidents: DataFrame) -> DataFrame:
    """(members, set_id) of the distinct sets of members.  Most incidents share
    theirs with many others.  The ids hold only while the result is pinned."""
    return incidents.select("members").distinct().withColumn("set_id", F.monotonically_increasing_id())


def findings_near(times: DataFrame, found: DataFrame, window_seconds: int) -> DataFrame:
    """Each distinct time ``at`` with every resource that has findings at most
    ``window_seconds`` away: the first and last of them, the gap to the nearest, and how many
    findings of the resource there are before the first and up to the last.

    These are looked up in running counts, so no pairs of times and findings are built."""
    key, size = ["source", "anomaly_type", "resource"], max(window_seconds, 1)
    events = found.filter(F.col("timestamp").isNotNull()).groupBy(*key, "timestamp").agg(F.count("*").alias("n")).withColumn("_b", time_bucket("timestamp"))
    so_far = F.sum("n").over(Window.partitionBy(*key, "_b").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    events = with_carry(events, key, F.sum("n"), F.sum).select(*key, "timestamp", "n", (so_far + F.coalesce("_in", F.lit(0))).alias("so_far"))
    own, span = time_bucket("at", size), F.make_dt_interval(secs=F.lit(window_seconds))
    rows = times.select("at").distinct().withColumn("_b", F.explode(F.array(own - 1, own, own + 1))) \
        .join(events.select(*key, time_bucket("timestamp", size).alias("_b")).distinct(), "_b").select("at", *key).distinct() \
        .withColumns({"_from": F.col("at") - span, "_to": F.col("at") + span})
    when = F.col("timestamp")
    rows = as_of(rows, events, key, "_from", "timestamp", F.struct(when.alias("ts"), (F.col("so_far") - F.col("n")).alias("n")), "_first", later=True, within=2 * size)
    rows = as_of(rows, events, key, "_to", "timestamp", F.struct(when.alias("ts"), F.col("so_far").alias("n")), "_last", within=2 * size)
    rows = rows.filter((F.col("_first.ts") <= F.col("_to")) & (F.col("_last.ts") >= F.col("_from")))
    rows = as_of(rows, events, key, "at", "timestamp", when, "_before", within=size)
    rows = as_of(rows, events, key, "at", "timestamp", when, "_after", later=True, within=size)
    micros = F.unix_micros
    return rows.select("at", *key, F.col("_first.ts").alias("first_ts"), F.col("_last.ts").alias("last_ts"), F.col("_first.n").alias("before"), F.col("_last.n").alias("up_to"),
                       F.least(micros("at") - micros("_before"), micros("_after") - micros("at")).alias("gap"))


def attach(members: DataFrame, detections: DataFrame, found: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Findings at most ``window_seconds`` from the time of an incident's member,
    per incident and resource.  A finding counts once for an incident however
    many members it is near; members without an ATM do not count."""
    timed = detections.filter((F.col("atm_id") != "N/A") & F.col("detection_timestamp").isNotNull()) \
        .select(member_key().alias("member"), F.col("detection_timestamp").alias("at"))
    key = ["incident_id", "source", "anomaly_type", "resource"]
    near = members.join(timed, "member").select("incident_id", "at").distinct().join(findings_near(timed, found, window_seconds), "at")
    # Windows of one incident may overlap: each adds the findings after those of the window before.
    counted = F.greatest("before", F.lag("up_to").over(Window.partitionBy(*key).orderBy("at")))
    return near.withColumn("new", F.greatest(F.col("up_to") - counted, F.lit(0))).groupBy(*key).agg(
        F.sum("new").alias("findings"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), (F.min("gap") / 1e6).alias("gap_seconds"))


def attach_by_set(incidents: DataFrame, sets: DataFrame, detections: DataFrame, found: DataFrame, window_seconds: int = 300) -> DataFrame:
    """:func:`attach` for incidents with the pinned :func:`member_sets` of theirs: worked
    out once for each set, and then given to all incidents that have it."""
    members = sets.select(F.col("set_id").alias("incident_id"), F.explode("members").alias("member"))
    near = attach(members, detections, found, window_seconds).withColumnRenamed("incident_id", "set_id")
    return incidents.join(sets, "members").select("incident_id", "set_id").join(near, "set_id").drop("set_id")
