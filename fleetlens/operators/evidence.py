"""Incidents and a dated history, both built from single findings.

Detections span all history of an ATM, so incidents made of them also link ATMs
by healthy traffic of other days.  Here the flagged rows themselves are linked: by a
shared correlation id, or else by lying close together in time at one ATM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.operators.detections import atm_key
from fleetlens.operators.temporal import time_bucket, with_carry


def _summary() -> list[Column]:
    return [F.collect_set("source").alias("sources"), F.collect_set("anomaly_type").alias("types"),
            F.max(F.col("severity") == "CRITICAL").alias("critical"), F.count("*").alias("n")]


def with_anchor(times: DataFrame, window_seconds: int) -> DataFrame:
    """Rows (atm_id, timestamp, ...) with ``anchor``, the time that opened their
    cluster: a cluster takes all times up to ``window_seconds`` after its first one.

    After a pause longer than that a new cluster begins whatever came before.  So an
    ATM's rows are cut at its pauses, and each part is followed on its own."""
    w = Window.partitionBy("atm_id", "_b").orderBy("timestamp")
    rows = times.withColumn("_b", time_bucket("timestamp"))
    rows = with_carry(rows, ["atm_id"], F.max("timestamp"), F.max)
    before = F.coalesce(F.lag("timestamp").over(w), "_in")
    pause = F.unix_micros("timestamp") - F.unix_micros(before) > window_seconds * 1_000_000
    rows = rows.withColumn("_begin", F.when(before.isNull() | pause, F.unix_micros("timestamp"))).drop("_in")
    rows = with_carry(rows, ["atm_id"], F.max("_begin"), F.max)
    part = F.coalesce(F.max("_begin").over(w), "_in")
    rows = rows.select(*times.columns, part.alias("_part"), F.unix_micros("timestamp").alias("_at"))

    def follow(batches):
        import pyarrow as pa

        owner = anchor = None  # of the cluster that is open, also from one batch to the next
        for batch in batches:
            anchors = []
            for atm, part, at in zip(batch["atm_id"].to_pylist(), batch["_part"].to_pylist(), batch["_at"].to_pylist(), strict=True):
                if (atm, part) != owner or at - anchor > window_seconds * 1_000_000:
                    owner, anchor = (atm, part), at
                anchors.append(anchor)
            yield batch.append_column("_anchor", pa.array(anchors, pa.int64()))

    schema = rows.schema.add("_anchor", "long")
    followed = rows.repartition("atm_id", "_part").sortWithinPartitions("atm_id", "_part", "_at").mapInArrow(follow, schema)
    return followed.select(*times.columns, F.timestamp_micros("_anchor").alias("anchor"))


def evidence_incidents(found: DataFrame, window_seconds: int = 300) -> DataFrame:
    """Incidents of findings from two or more sources.  No finding is in two."""
    found = found.withColumn("atm_id", atm_key())
    has_id = F.coalesce(F.col("correlation_id") != "", F.lit(False))
    by_id = found.filter(has_id).groupBy("correlation_id").agg(
        F.collect_set("atm_id").alias("atm_ids"), *_summary(), F.min("timestamp").alias("earliest_ts"), F.max("timestamp").alias("latest_ts")) \
        .filter(F.size("sources") >= 2)
    rest = found.filter("timestamp is not null").join(by_id.select("correlation_id"), "correlation_id", "left_anti")
    points = with_anchor(rest.groupBy("atm_id", "timestamp").agg(*_summary()), window_seconds)
    flat = lambda c: F.array_distinct(F.flatten(F.collect_set(c)))
    clusters = points.groupBy("atm_id", "anchor").agg(
        flat("sources").alias("sources"), flat("types").alias("types"), F.max("critical").alias("critical"), F.sum("n").alias("n"),
        F.min("timestamp").alias("earliest_ts"), F.max("timestamp").alias("latest_ts")).filter(F.size("sources") >= 2)
    number = F.row_number().over(Window.partitionBy("atm_id").orderBy("anchor")) - 1
    clusters = clusters.withColumn("number", number)

    def incidents(rows: DataFrame, name: Column, strategy: str, correlation_id: Column, atm_ids: Column) -> DataFrame:
        return rows.select(
            name.alias("incident_id"), F.lit(strategy).alias("strategy"), correlation_id.alias("correlation_id"), F.array_sort(atm_ids).alias("atm_ids"),
            F.array_sort("sources").alias("sources"), F.array_sort("types").alias("anomaly_types"),
            F.when(F.col("critical"), "CRITICAL").otherwise("WARNING").alias("severity"), F.col("n").alias("event_count"), "earliest_ts", "latest_ts")

    return incidents(by_id, F.concat(F.lit("CORR-"), "correlation_id"), "correlation_id", F.col("correlation_id"), F.col("atm_ids")).unionByName(
        incidents(clusters, F.concat(F.lit("WIN-"), "atm_id", F.lit("-"), F.col("number").cast("string")), "time_window",
                  F.lit(None).cast("string"), F.array("atm_id")))


def detection_history(found: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Findings counted per anomaly type, source, ATM and span of time, with the
    last earlier span that had any: a gap tells an anomaly that came back."""
    micros = bucket_seconds * 1_000_000
    start = F.timestamp_micros(F.floor(F.unix_micros("timestamp") / F.lit(micros)) * micros)
    key = ["anomaly_type", "source", "atm_id"]
    spans = found.filter("timestamp is not null").withColumn("atm_id", atm_key()).groupBy(*key, start.alias("bucket_start")).agg(
        F.max("anomaly_name").alias("anomaly_name"), F.max("severity").alias("severity"), F.count("*").alias("event_count"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return spans.withColumn("previous_bucket", F.lag("bucket_start").over(Window.partitionBy(*key).orderBy("bucket_start")))
