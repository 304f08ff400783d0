"""Restart loops of pods, watched as a stream.

A loop is a run of starts of one pod, each at most some minutes after the one before,
under changing containers.  It is one alert however many starts it has, and also
when it goes on over several micro-batches.

Between batches only starts are kept that a further one may still join.  Starts may
arrive late, in any order, by up to ``lateness_seconds`` behind the newest start of
earlier batches.  So a run is closed once its last start lies farther back than that and
the longest pause together; its loop is then stored for good.  Starts that come even
later are left out and counted.
"""

from __future__ import annotations

import datetime as dt
import posixpath

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlens.session import prepare
from fleetlens.sources import feeds as fd
from fleetlens.sources.contracts import contract
from fleetlens.streaming.runner import BATCH, read_state, take_in, write_batch

STARTS = "pod_name string, container_id string, timestamp timestamp"
LOOPS = "pod_name string, first_ts timestamp, last_ts timestamp, starts bigint, containers array<string>"
INTAKE = "newest timestamp, late bigint"


def service_starts(service_log: DataFrame) -> DataFrame:
    """Distinct starts of named pods."""
    return service_log.filter((F.col("event_type") == "STARTUP") & F.col("pod_name").isNotNull() & F.col("timestamp").isNotNull()) \
        .select("pod_name", "container_id", "timestamp").distinct()


def in_runs(starts: DataFrame, pause_seconds: int) -> DataFrame:
    """Starts with the number of their run within the pod, and the run's last time."""
    order = Window.partitionBy("pod_name").orderBy("timestamp")
    pause = F.unix_micros("timestamp") - F.unix_micros(F.lag("timestamp").over(order))
    runs = starts.withColumn("_new", F.when(pause <= pause_seconds * 1_000_000, 0).otherwise(1)).withColumn("_run", F.sum("_new").over(order))
    return runs.withColumn("_last", F.max("timestamp").over(Window.partitionBy("pod_name", "_run"))).drop("_new")


def loops(runs: DataFrame) -> DataFrame:
    """One row for each run with two or more containers."""
    return runs.groupBy("pod_name", "_run").agg(
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"), F.count("*").alias("starts"),
        F.array_sort(F.collect_set("container_id")).alias("containers")).filter(F.size("containers") >= 2).drop("_run")


def process_batch(batch: DataFrame, batch_id: int, root: str, pause_seconds: int, lateness_seconds: int) -> None:
    spark = batch.sparkSession
    intake = read_state(spark, root, "intake", INTAKE).filter(F.col(BATCH) < batch_id).agg(F.max("newest")).first()[0]
    starts = service_starts(fd.typed_rows(batch, contract("TERM"))).persist()
    try:
        limit = None if intake is None else intake - dt.timedelta(seconds=lateness_seconds)
        in_time = F.lit(True) if limit is None else F.col("timestamp") >= F.lit(limit)
        newest, late = starts.agg(F.max("timestamp"), F.count_if(~in_time)).first()
        newest = max((t for t in (newest, intake) if t is not None), default=None)
        write_batch(spark.createDataFrame([(newest, late)], INTAKE), root, "intake", batch_id)
        recent = read_state(spark, root, "recent", STARTS).filter(F.col(BATCH) == batch_id - 1).drop(BATCH)
        runs = in_runs(recent.unionByName(starts.filter(in_time)).distinct(), pause_seconds)
        closed = F.lit(False) if newest is None else \
            F.col("_last") < F.lit(newest - dt.timedelta(seconds=lateness_seconds + pause_seconds))
        write_batch(loops(runs.filter(closed)), root, "loops", batch_id)
        write_batch(runs.filter(~closed).select("pod_name", "container_id", "timestamp"), root, "recent", batch_id)
    finally:
        starts.unpersist()


def run(spark: SparkSession, data_dir: str, root: str, pause_seconds: int = 300, lateness_seconds: int = 86400,
        max_files_per_trigger: int | None = None, interval: str | None = None, timeout_seconds: float | None = None) -> str:
    """Take in all new ``service_log*.parquet`` files of a folder; returns the state folder."""
    prepare(spark)
    feed = contract("TERM")
    reader = spark.readStream.schema(feed.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(posixpath.join(data_dir, f"{feed.table}*.parquet"))
    take_in(spark, stream, root, lambda df, n: process_batch(df, n, root, pause_seconds, lateness_seconds), interval, timeout_seconds)
    return root


def current_loops(spark: SparkSession, root: str, pause_seconds: int = 300) -> DataFrame:
    """Every loop so far, those that may still go on included."""
    recent = read_state(spark, root, "recent", STARTS)
    newest = read_state(spark, root, "intake", INTAKE).agg(F.max(BATCH)).first()[0]
    still_open = loops(in_runs(recent.filter(F.col(BATCH) == F.lit(newest)).drop(BATCH), pause_seconds))
    return read_state(spark, root, "loops", LOOPS).drop(BATCH).unionByName(still_open)


def late_starts(spark: SparkSession, root: str) -> int:
    """How many starts came too late and were left out."""
    return read_state(spark, root, "intake", INTAKE).agg(F.coalesce(F.sum("late"), F.lit(0))).first()[0]
