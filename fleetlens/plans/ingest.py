"""Ingest jobs: typed feed tables, quarantine, counts, export and time parsing."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.text import parse_instant
from fleetlens.plans.context import Fleet
from fleetlens.session import fresh_path, prepare, run_concurrently, store_path
from fleetlens.sources import feeds as fd
from fleetlens.sources.contracts import FEEDS, contract
from fleetlens.sources.export import export_checked, text_fields, write_csv
from fleetlens.sources.replay import Quarantine, replay


def read_feed(spark: SparkSession, data_dir: str, code: str) -> DataFrame:
    """Typed rows of one feed: validated, nulls normalised, cast; repeats kept."""
    return Fleet(spark, data_dir).typed(code)


def read_app_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed application events (ATMA)."""
    return read_feed(spark, data_dir, "ATMA")


def read_hardware_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hardware sensor events (ATMH)."""
    return read_feed(spark, data_dir, "ATMH")


def read_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed back-end terminal handler log (TERM); a NULL atm_id is allowed."""
    return read_feed(spark, data_dir, "TERM")


def read_txn_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed per-window transaction metrics (KAFK)."""
    return read_feed(spark, data_dir, "KAFK")


def read_service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed JVM and service metrics in long form (PROM)."""
    return read_feed(spark, data_dir, "PROM")


def read_host_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ATM host operating-system metrics (WINOS)."""
    return read_feed(spark, data_dir, "WINOS")


def read_cloud_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed container and database metrics (GCP)."""
    return read_feed(spark, data_dir, "GCP")


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected raw row of the seven feeds, with reasons and raw JSON."""
    fleet = Fleet(spark, data_dir)
    out = None
    for feed in FEEDS:
        q = fd.quarantine_rows(fleet.raw(feed.code), feed)
        out = q if out is None else out.unionByName(q)
    return out


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """rows_read / rows_accepted / rows_rejected per feed, without writing."""
    fleet = Fleet(spark, data_dir)
    out = None
    for feed in FEEDS:
        c = fd.ingest_counts(fleet.raw(feed.code), feed)
        out = c if out is None else out.unionByName(c)
    return out


def write_feed_outputs(fleet: Fleet, out_dir: str, export: bool = True) -> None:
    """Write typed tables, quarantine and the headed text export of each feed.

    Each output is overwritten, so a rerun replaces it.  Typed tables are
    partitioned by ``event_date`` and sorted by ATM and time inside each file
    so Parquet statistics prune ATM and time filters.  No shuffle: every
    scan task sorts its own rows and writes one file per day it holds, so a
    busy day never lands in a single task.
    """
    def outputs(feed):
        raw = fleet.raw(feed.code)
        typed = fd.typed_rows(raw, feed)
        sort_cols = [c for c in ("event_date", "atm_id", "timestamp") if c in typed.columns]
        yield lambda: (typed.sortWithinPartitions(*sort_cols)
                       .write.mode("overwrite").partitionBy("event_date")
                       .parquet(posixpath.join(out_dir, "typed", feed.table)))
        yield lambda: (fd.quarantine_rows(raw, feed).write.mode("overwrite")
                       .json(posixpath.join(out_dir, "quarantine", feed.table)))
        if export:
            yield lambda: write_csv(fd.accepted_raw(raw, feed), posixpath.join(out_dir, "staged", feed.table))

    # The outputs of different feeds are independent jobs.
    run_concurrently([a for feed in FEEDS for a in outputs(feed)])


def ingest_feeds(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 export: bool = True) -> DataFrame:
    """Load all seven feeds, write typed tables, quarantine and export, and
    report counts per source.  Outputs default to the store's ``ingest``
    folder and are replaced on every run."""
    fleet = Fleet(spark, data_dir)
    out_dir = out_dir or store_path(spark, "ingest")
    write_feed_outputs(fleet, out_dir, export)
    return ingest_counts(spark, data_dir)


def export_staged(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Accepted raw rows exported as headed CSV and read back, one array of texts
    for each.  A field that did not survive raises an error.  By default the files
    lie in a new folder of the store's ``export`` folder, as the result reads them."""
    fleet, out_dir = Fleet(spark, data_dir), out_dir or fresh_path(spark, "export")
    back = {}

    def one(feed) -> None:
        back[feed.code] = export_checked(fd.accepted_raw(fleet.raw(feed.code), feed), posixpath.join(out_dir, feed.table))

    run_concurrently([lambda f=feed: one(f) for feed in FEEDS])
    out = None
    for feed in FEEDS:
        part = back[feed.code].select(F.lit(feed.code).alias("source"), text_fields(back[feed.code]).alias("fields"))
        out = part if out is None else out.unionByName(part)
    return out


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the feeds in anew, then replay the rejected rows whose only fault is a
    known time form; lists all rejected rows.  The typed and held rows stay in
    a new folder of the store's ``replay`` folder."""
    out_dir = fresh_path(spark, "replay")
    write_feed_outputs(Fleet(spark, data_dir), out_dir, export=False)
    return replay(Quarantine(spark, out_dir))


def read_typed_table(spark: SparkSession, out_dir: str, code: str) -> DataFrame:
    """A typed table written by :func:`ingest_feeds`, columns in contract order,
    with the rows that were replayed from its quarantine."""
    feed = contract(code)
    # A feed without accepted rows leaves no file to take the schema from.
    schema = fd.typed_rows(fd.empty_raw(spark, feed), feed).schema
    df = spark.read.schema(schema).parquet(posixpath.join(out_dir, "typed", feed.table))
    return df.select(*feed.columns, "event_date").unionByName(Quarantine(spark, out_dir).replayed(feed))


def parse_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw time text of every raw row with the instant it denotes (or NULL)."""
    prepare(spark)
    fleet = Fleet(spark, data_dir)
    out = None
    for feed in FEEDS:
        part = fleet.raw(feed.code).select(
            F.lit(feed.code).alias("source"), F.col("timestamp").alias("raw"),
            parse_instant("timestamp").alias("ts"))
        out = part if out is None else out.unionByName(part)
    return out
