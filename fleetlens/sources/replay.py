"""Repair and replay of quarantined rows.

Some senders write times in a form that the intake does not accept but that has
only one meaning.  ``replay`` repairs those, types the rows that lack nothing else
and moves them from quarantine to the typed tables.

Both outputs of a run are written first and then made valid together by one entry
in the run log.  Readers follow the log, so a row is always in exactly one of the
two, also when a run ends between its writes; the next run then starts from the same
quarantine.  A run reads only what the last one left, so it never replays a row twice.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.functions.text import repaired_instant
from fleetlens.session import path_is_missing, run_concurrently
from fleetlens.sources import feeds as fd
from fleetlens.sources.contracts import FEEDS, FeedContract, contract

HELD = "source string, missing_fields array<string>, bad_timestamp boolean, raw string"
RUNS = "number bigint, folder string"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if not path_is_missing(e):
            raise
        return spark.createDataFrame([], schema)


class Quarantine:
    """The quarantine under the output folder of an intake, and what was replayed from it."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark, self.root = spark, posixpath.join(out_dir, "replays")
        self.first = [posixpath.join(out_dir, "quarantine", feed.table) for feed in FEEDS]

    def runs(self) -> list[str]:
        """Folders of the runs that count, oldest first."""
        rows = _read(self.spark, posixpath.join(self.root, "log"), RUNS).orderBy("number").collect()
        return [r.folder for r in rows]

    def rows(self) -> DataFrame:
        """Rejected rows that wait for repair."""
        runs = self.runs()
        if runs:
            return _read(self.spark, posixpath.join(runs[-1], "held"), HELD)
        return self.spark.read.schema(HELD).json(self.first)

    def replayed(self, feed: FeedContract | str) -> DataFrame:
        """Typed rows of a feed that came back from quarantine."""
        feed = contract(feed) if isinstance(feed, str) else feed
        schema = fd.typed_rows(fd.empty_raw(self.spark, feed), feed).schema
        out = self.spark.createDataFrame([], schema)
        for folder in self.runs():
            out = out.unionByName(_read(self.spark, posixpath.join(folder, "typed", feed.table), schema))
        return out

    def commit(self, folder: str) -> None:
        """Make both outputs of a run valid: one row in one file."""
        self.spark.createDataFrame([(len(self.runs()), folder)], RUNS).coalesce(1) \
            .write.mode("append").parquet(posixpath.join(self.root, "log"))


def _retyped(rows: DataFrame, feed: FeedContract) -> DataFrame:
    """Typed rows from quarantined text, with the repaired time in place of the old."""
    raw = rows.select(F.from_json("raw", feed.raw_schema).alias("r"), "instant").select("r.*", "instant")
    text = F.date_format("instant", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return fd.type_rows(raw.withColumn("timestamp", text), feed)


def is_replayable() -> Column:
    return F.col("instant").isNotNull() & (F.size("missing_fields") == 0)


def replay(quarantine: Quarantine) -> DataFrame:
    """Replay what can be repaired and list every row that was in quarantine:
    its time as received, the repaired instant of a replayed row, and whether it
    was replayed."""
    spark, folder = quarantine.spark, posixpath.join(quarantine.root, uuid.uuid4().hex)
    received = F.get_json_object("raw", "$.timestamp")
    judged = quarantine.rows().withColumn("received", received).withColumn("instant", repaired_instant("received"))
    path = posixpath.join(folder, "judged")
    judged.withColumn("replayed", is_replayable()).write.parquet(path)
    judged = spark.read.parquet(path)
    back = judged.filter("replayed")
    held = judged.filter("not replayed").select("source", "missing_fields", "bad_timestamp", "raw")
    writes = [lambda: held.write.parquet(posixpath.join(folder, "held"))]
    for feed in FEEDS:
        writes.append(lambda f=feed: _retyped(back.filter(F.col("source") == f.code), f).write.parquet(posixpath.join(folder, "typed", f.table)))
    run_concurrently(writes)
    if not back.isEmpty():
        quarantine.commit(folder)
    return judged.select("source", F.col("received").alias("raw_timestamp"), F.when(F.col("replayed"), F.col("instant")).alias("timestamp"), "replayed")
