"""Incident correlation: link detections by correlation id, then by time.

1. ``detection_links``: each detection of ATMA, ATMH, KAFK or TERM links to
   every distinct correlation id seen in its source for its ATM, flagged or
   not.  An ``N/A`` detection links to every id of its source.
2. ``correlate_by_id``: ids whose linked detections span two or more
   sources.  A detection may sit in many groups; groups are never merged.
   What an id links to follows from its *places*, the (source, ATM) pairs that
   it was seen at.  A fleet has millions of ids but few sets of places, so
   members and incident figures are worked out once for each set.
3. ``correlate_by_time``: the remaining detections of each ATM, in time
   order, form anchored clusters: a cluster takes rows at most ``window``
   seconds after its *first* row, and the next row starts a new cluster.
   This is not a session window (which would chain 0, 200, 400 s into one).
   Only multi-source clusters are kept.
4. ``incidents``: both kinds rolled up into one incident table.

Detections are at most one per (type, source) pair per ATM, so per-ATM
arrays in step 3 are small by construction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.detections import atm_key

LINKED_SOURCES = ("ATMA", "ATMH", "KAFK", "TERM")
INCIDENT_COLUMNS = ["incident_id", "correlation_id", "atm_ids", "sources", "anomaly_types", "severity",
                    "event_count", "earliest_ts", "latest_ts", "description", "strategy", "created_at"]


def member_key(prefix: str = "") -> Column:
    return F.concat_ws("|", F.col(f"{prefix}anomaly_type"), F.col(f"{prefix}source"), F.col(f"{prefix}atm_id"))


def seen_ids(typed_by_source: dict[str, DataFrame]) -> DataFrame:
    """(source, atm_id, correlation_id) of each row with an id in the linkable feeds."""
    parts = []
    for source in LINKED_SOURCES:
        if source not in typed_by_source:
            continue
        t = typed_by_source[source]
        parts.append(t.select(F.lit(source).alias("source"), "atm_id", "correlation_id")
                     .filter(F.col("correlation_id").isNotNull() & (F.col("correlation_id") != "")))
    ids = parts[0]
    for p in parts[1:]:
        ids = ids.unionByName(p)
    return ids


def detection_links(dets: DataFrame, typed_by_source: dict[str, DataFrame]) -> DataFrame:
    """One row per (detection, correlation id) it links to."""
    ids = seen_ids(typed_by_source).distinct()
    d = dets.filter(F.col("source").isin(list(LINKED_SOURCES))).select("anomaly_type", "source", "atm_id")
    by_atm = d.filter(F.col("atm_id") != "N/A").join(ids, ["source", "atm_id"], "inner")
    # N/A detections: at most one per (type, source) rule pair, so the side is
    # bounded by the rule catalogue and safe to broadcast.
    unowned = F.broadcast(d.filter(F.col("atm_id") == "N/A"))
    by_source = unowned.join(ids.select("source", "correlation_id").distinct(), ["source"], "inner")
    cols = ["anomaly_type", "source", "atm_id", "correlation_id"]
    return by_atm.select(*cols).unionByName(by_source.select(*cols)).distinct()


def id_places(seen: DataFrame) -> DataFrame:
    """(correlation_id, places): the sorted distinct (source, atm_id) pairs each id
    was seen at.  Rows without an ATM count as the place ``N/A`` of their source."""
    place = F.struct("source", atm_key().alias("atm_id"))
    return seen.groupBy("correlation_id").agg(F.array_sort(F.collect_set(place)).alias("places"))


def place_groups(sets: DataFrame, dets: DataFrame) -> DataFrame:
    """(places, members, n_sources) of the sets of places whose detections come
    from two or more sources."""
    d = dets.filter(F.col("source").isin(list(LINKED_SOURCES))).select("source", "atm_id", member_key().alias("member"))
    spots = sets.select("places", F.explode("places").alias("at")).select("places", "at.source", "at.atm_id")
    at_atm = spots.join(d.filter(F.col("atm_id") != "N/A"), ["source", "atm_id"])
    # Bounded by the rule catalogue, as in detection_links.
    at_source = spots.join(F.broadcast(d.filter(F.col("atm_id") == "N/A").drop("atm_id")), ["source"])
    cols = ["places", "source", "member"]
    return at_atm.select(*cols).unionByName(at_source.select(*cols)).groupBy("places").agg(
        F.array_sort(F.collect_set("member")).alias("members"),
        F.size(F.collect_set("source")).cast("bigint").alias("n_sources")).filter(F.col("n_sources") >= 2)


def correlate_by_id(ids: DataFrame, groups: DataFrame) -> DataFrame:
    """Correlation ids whose linked detections come from two or more sources, from
    the places of each id and the groups of those places."""
    return ids.join(groups, ["places"]).select("correlation_id", "members", "n_sources")


def _anchored_clusters(items: Column, window_seconds: int) -> Column:
    """Fold over time-sorted items, carrying the cluster's anchor time.

    Returns an array of (k, anchor) per item: ``k`` is the cluster number and
    ``anchor`` the time of the cluster's first row.  A NULL anchor or a NULL
    row time joins the open cluster.
    """
    window_us = int(window_seconds) * 1_000_000
    init = F.struct(
        F.lit(None).cast("timestamp").alias("anchor"),
        F.lit(-1).alias("k"),
        F.array().cast("array<struct<k:int,anchor:timestamp>>").alias("out"),
    )

    def step(acc: Column, x: Column) -> Column:
        joins = (F.size(acc["out"]) > 0) & (
            acc["anchor"].isNull() | x["ts"].isNull()
            | (F.unix_micros(x["ts"]) - F.unix_micros(acc["anchor"]) <= F.lit(window_us))
        )
        anchor = F.when(joins, acc["anchor"]).otherwise(x["ts"])
        k = F.when(joins, acc["k"]).otherwise(acc["k"] + 1)
        return F.struct(
            anchor.alias("anchor"),
            k.alias("k"),
            F.concat(acc["out"], F.array(F.struct(k.alias("k"), anchor.alias("anchor")))).alias("out"),
        )

    return F.aggregate(items, init, step)["out"]


def correlate_by_time(dets: DataFrame, id_groups: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Anchored per-ATM time clusters over detections in no id group."""
    grouped = id_groups.select(F.explode("members").alias("member")).distinct()
    rest = dets.withColumn("member", member_key()).join(grouped, ["member"], "left_anti")
    per_atm = rest.groupBy("atm_id").agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("detection_timestamp").alias("ts"), "anomaly_type", "source", "member",
        ))).alias("items")
    )
    folded = per_atm.select(
        "atm_id",
        F.explode(F.arrays_zip(F.col("items").alias("i"),
                               _anchored_clusters(F.col("items"), window_seconds).alias("c"))).alias("z"),
    )
    clusters = folded.groupBy("atm_id", F.col("z.c.k").alias("k")).agg(
        F.min("z.c.anchor").alias("anchor_ts"),
        F.array_sort(F.collect_set("z.i.member")).alias("members"),
        F.count_distinct("z.i.source").alias("n_sources"),
    ).filter(F.col("n_sources") >= 2)
    w = Window.partitionBy("atm_id").orderBy("k")
    return clusters.select(
        "atm_id",
        (F.row_number().over(w) - 1).cast("bigint").alias("cluster_no"),
        "anchor_ts", "members",
    )


def _rollup(groups: DataFrame, dets: DataFrame, key_cols: list[str]) -> DataFrame:
    """Aggregate member detections of each group into incident fields."""
    d = dets.select(
        member_key().alias("member"), "atm_id", "source", "anomaly_type", "severity", "event_count",
        "detection_timestamp", "description",
    )
    exploded = groups.select(*key_cols, F.explode("members").alias("member"))
    joined = exploded.join(d, ["member"], "inner")
    descs = F.array_sort(F.collect_list(F.struct("member", F.coalesce("description", F.lit("")).alias("d"))))
    agg = joined.groupBy(*key_cols).agg(
        F.array_sort(F.collect_set("atm_id")).alias("atm_ids"),
        F.array_sort(F.collect_set("source")).alias("sources"),
        F.array_sort(F.collect_set("anomaly_type")).alias("anomaly_types"),
        F.max(F.when(F.col("severity") == "CRITICAL", 1).otherwise(0)).alias("is_critical"),
        F.sum(F.when(F.coalesce("event_count", F.lit(0)) == 0, F.lit(1)).otherwise(F.col("event_count")))
        .alias("event_count"),
        F.min("detection_timestamp").alias("earliest_ts"),
        F.max("detection_timestamp").alias("latest_ts"),
        descs.alias("descs"),
    )
    n = F.size("descs")
    first3 = F.array_join(F.transform(F.slice("descs", 1, 3), lambda s: s["d"]), "; ")
    description = F.when(n > 3, F.concat(first3, F.lit(" (+"), (n - 3).cast("string"), F.lit(" more)"))) \
        .otherwise(first3)
    return agg.withColumns({
        "severity": F.when(F.col("is_critical") == 1, F.lit("CRITICAL")).otherwise(F.lit("WARNING")),
        "event_count": F.col("event_count").cast("bigint"),
        "description": description,
    })


def incidents(dets: DataFrame, id_groups: DataFrame, time_clusters: DataFrame,
              created_at: dt.datetime | None = None) -> DataFrame:
    """Incidents: id groups (``CORR-<id>``) then time clusters (``WIN-<atm>-<n>``)."""
    created_at = created_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    figures = _rollup(id_groups.select("members").distinct(), dets, ["members"])
    by_id = id_groups.select("correlation_id", "members").join(figures, ["members"]).select(
        F.concat(F.lit("CORR-"), F.col("correlation_id")).alias("incident_id"),
        "correlation_id", "atm_ids", "sources", "anomaly_types", "severity", "event_count",
        "earliest_ts", "latest_ts", "description", F.lit("correlation_id").alias("strategy"),
    )
    clusters = time_clusters.select(F.col("atm_id").alias("cluster_atm"), "cluster_no", "members")
    by_time = _rollup(clusters, dets, ["cluster_atm", "cluster_no"])
    by_time = by_time.select(
        F.concat(F.lit("WIN-"), F.col("cluster_atm"), F.lit("-"), F.col("cluster_no").cast("string"))
        .alias("incident_id"),
        F.lit(None).cast("string").alias("correlation_id"),
        "atm_ids", "sources", "anomaly_types", "severity", "event_count",
        "earliest_ts", "latest_ts", "description", F.lit("time_window").alias("strategy"),
    )
    return by_id.unionByName(by_time).withColumn("created_at", F.lit(created_at).cast("timestamp"))
