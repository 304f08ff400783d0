"""Streaming intake of the seven feeds with Structured Streaming.

One streaming query reads every feed as a stream of new Parquet files in a
data folder (files named ``<table>*.parquet``, or part files in folders of
such a name) and hands the new files of each micro-batch to :func:`process_batch`, which

1. reads these files feed by feed, each with its own columns only, validates and types
   their rows and appends typed rows and quarantined rows (``typed/``, ``quarantine/``);
2. keeps the stream's (partition, offset, time) keys, filed by partition and
   range of offsets, so an out-of-order pair is found whichever batch brings each
   of its two rows, and a batch reads only the ranges it touches
   (``kafka_keys/``, ``out_of_order/``);
3. folds the batch's findings into the detection summary (``detections/``),
   so late rows still count and no watermark drops them;
4. notes where the batch's own correlation ids have been seen so far
   (``places/``) and rebuilds what incidents are made of for each set of places
   that ids have in common (``place_sets/``, ``groups/``, ``clusters/``).  These
   tables grow with the fleet, not with its history;
5. appends the intake counts (``progress/``), which marks the batch as readable.

Every output is a partition ``batch_id=<n>`` written with dynamic partition
overwrite, and every read of earlier state takes only ``batch_id < n``.  A
batch that is replayed after a failure therefore rewrites exactly its own
partitions from the same inputs: nothing is taken twice or lost.  The
checkpoint (Spark's offset and commit logs) records which files each batch
took, so a restart resumes where the last committed batch ended.  One job at a
time owns the state (see :mod:`fleetlens.streaming.owner`).  Readers take the
tables as of the newest readable batch, so they never see a half-written set, and
can take an earlier one to see what has changed since.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators import correlate, detections as D, rules as R
from fleetlens.session import prepare, run_concurrently, store_path
from fleetlens.sources import feeds as fd
from fleetlens.sources.contracts import FEEDS, contract
from fleetlens.streaming.runner import BATCH, read_state, take_in, write_batch

#: Offsets of a stream partition whose keys share a folder, and the number of folders.
SLOT_OFFSETS, SLOTS = 200_000, 4096
#: Folders that the places of correlation ids are spread over.
ID_SLOTS = 64
#: Part of the state's path: a stream whose state has another layout starts anew.
LAYOUT = "2"
PLACES = "array<struct<source: string, atm_id: string>>"
STATE_SCHEMAS = {
    "progress": "source string, rows_read bigint, rows_accepted bigint, rows_rejected bigint, "
                "last_event_ts timestamp",
    "kafka_keys": "kafka_partition bigint, kafka_offset bigint, timestamp timestamp, atm_id string, "
                  "correlation_id string, slot int",
    "out_of_order": "anomaly_type string, source string, kafka_partition bigint, kafka_offset bigint, "
                    "timestamp timestamp, prev_timestamp timestamp, atm_id string, correlation_id string",
    "places": f"correlation_id string, places {PLACES}, slot int",
    "place_sets": f"places {PLACES}",
    "groups": f"places {PLACES}, members array<string>, n_sources bigint",
    "clusters": "atm_id string, cluster_no bigint, anchor_ts timestamp, members array<string>",
    "detections": "anomaly_type string, source string, atm_id string, anomaly_name string, severity string, "
                  "detection_timestamp timestamp, _latest struct<timestamp: timestamp, description: string>, "
                  "event_count bigint",
}


def state_root(spark: SparkSession, data_dir: str) -> str:
    """The state folder of the stream over one data folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return store_path(spark, "streams", LAYOUT, digest)


def feed_stream(spark: SparkSession, data_dir: str, feed, max_files_per_trigger: int | None = None) -> DataFrame:
    """The new raw files of one feed as a stream: the path of each row's file.  No
    column of the files is read for it."""
    reader = spark.readStream.schema(feed.raw_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.parquet(posixpath.join(data_dir, f"{feed.table}*.parquet"))
    return raw.select(F.lit(feed.code).alias("source"), F.col("_metadata.file_path").alias("path"))


def new_rows(batch: DataFrame) -> dict[str, DataFrame]:
    """The raw rows of each feed in the files of a batch."""
    paths: dict[str, list[str]] = {feed.code: [] for feed in FEEDS}
    for r in batch.distinct().collect():
        # The path comes as a URI, and a reader takes it for a pattern.
        paths[r.source].append(re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(r.path)))
    spark = batch.sparkSession
    return {feed.code: spark.read.schema(feed.raw_schema).parquet(*sorted(paths[feed.code])) if paths[feed.code]
            else fd.empty_raw(spark, feed) for feed in FEEDS}


def all_feeds_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    out = None
    for feed in FEEDS:
        s = feed_stream(spark, data_dir, feed, max_files_per_trigger)
        out = s if out is None else out.unionByName(s)
    return out


# ---------------------------------------------------------------------------
# versioned state tables
# ---------------------------------------------------------------------------

def _read(spark: SparkSession, root: str, name: str, schema: str | StructType | None = None) -> DataFrame:
    return read_state(spark, root, name, schema or STATE_SCHEMAS[name])


def _batch_slice(spark: SparkSession, root: str, name: str, batch_id: int,
                 schema: str | StructType | None = None) -> DataFrame:
    """Rows one batch wrote to a state table; the partition filter prunes the
    read to that batch's folder."""
    return _read(spark, root, name, schema).filter(F.col(BATCH) == int(batch_id)).drop(BATCH)


def newest_batch(spark: SparkSession, root: str, below: int | None = None) -> int:
    """The newest batch whose state is complete (optionally before ``below``), or -1."""
    done = _read(spark, root, "progress")
    top = (done if below is None else done.filter(F.col(BATCH) < below)).agg(F.max(BATCH)).first()[0]
    return -1 if top is None else top


# ---------------------------------------------------------------------------
# one micro-batch
# ---------------------------------------------------------------------------

_SUMMARY_KEY = ["anomaly_type", "source", "atm_id"]


def _partial_detections(found: DataFrame) -> DataFrame:
    return found.groupBy("anomaly_type", "source", D.atm_key().alias("atm_id")).agg(
        F.max("anomaly_name").alias("anomaly_name"), F.max("severity").alias("severity"),
        F.min("timestamp").alias("detection_timestamp"),
        F.max(F.struct("timestamp", "description")).alias("_latest"),
        F.count(F.lit(1)).cast("bigint").alias("event_count"))


def _merge_detections(prev: DataFrame, part: DataFrame) -> DataFrame:
    return prev.select(*part.columns).unionByName(part).groupBy(*_SUMMARY_KEY).agg(
        F.max("anomaly_name").alias("anomaly_name"), F.max("severity").alias("severity"),
        F.min("detection_timestamp").alias("detection_timestamp"), F.max("_latest").alias("_latest"),
        F.sum("event_count").cast("bigint").alias("event_count"))


def detections_view(state: DataFrame) -> DataFrame:
    """Stored detection state as detections."""
    return state.select(
        "anomaly_type", "anomaly_name", "severity", "source", "atm_id", "detection_timestamp",
        F.col("_latest.description").alias("description"), "event_count")


def offset_slot(offset: Column) -> Column:
    """The folder of a message's key: one for each range of offsets of a stream
    partition, reused after some hundred million messages."""
    return F.pmod(F.xxhash64("kafka_partition", F.floor(offset / F.lit(SLOT_OFFSETS))), F.lit(SLOTS)).cast("int")


def earlier_keys(keys: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Keys of earlier batches in the ranges of offsets that ``keys`` touch.  The
    number of folders read follows the batch, not the history before it."""
    near = [offset_slot(F.try_add(F.col("kafka_offset"), F.lit(d))) for d in (-1, 0, 1)]
    low, high = F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high")
    touched = keys.select("kafka_offset", F.explode(F.array(*near)).alias("slot")).groupBy("slot").agg(low, high).collect()
    prior = _read(keys.sparkSession, root, "kafka_keys")
    if not touched:
        return prior.limit(0)
    # Files carry the least and greatest offset, so this skips most of a folder that was reused.
    low, high = min(r.low for r in touched), max(r.high for r in touched)
    return prior.filter(F.col("slot").isin([r.slot for r in touched if r.slot is not None]) & (F.col(BATCH) < batch_id)
                        & F.col("kafka_offset").between(max(low - 1, -2**63), min(high + 1, 2**63 - 1)))


def _new_pairs(batch_keys: DataFrame, prior_keys: DataFrame) -> DataFrame:
    """Out-of-order pairs with at least one row in this batch."""
    prior_keys = prior_keys.select(*batch_keys.columns)

    def matched(later: DataFrame, earlier: DataFrame) -> DataFrame:
        earlier = earlier.select(F.col("kafka_partition").alias("e_partition"),
                                 F.try_add(F.col("kafka_offset"), F.lit(1)).alias("e_next"),
                                 F.col("timestamp").alias("prev_timestamp"))
        return later.alias("l").join(earlier, (F.col("l.kafka_partition") == F.col("e_partition"))
                                     & (F.col("l.kafka_offset") == F.col("e_next"))
                                     & (F.col("l.timestamp") < F.col("prev_timestamp")), "inner")

    # New rows against all, and old rows against new ones: old pairs are not built again.
    pairs = matched(batch_keys, prior_keys.unionByName(batch_keys)).unionByName(matched(prior_keys, batch_keys))
    pairs = pairs.alias("l")
    return pairs.select(F.lit("A7").alias("anomaly_type"), F.lit("KAFK").alias("source"),
                        F.col("l.kafka_partition").alias("kafka_partition"),
                        F.col("l.kafka_offset").alias("kafka_offset"), F.col("l.timestamp").alias("timestamp"),
                        "prev_timestamp", F.col("l.atm_id").alias("atm_id"),
                        F.col("l.correlation_id").alias("correlation_id"))


def places_so_far(found: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The ids of a batch with all places they were seen at, in it or earlier.  Of
    the history only the folders of these ids are read."""
    slot = F.pmod(F.xxhash64("correlation_id"), F.lit(ID_SLOTS)).cast("int")
    found = found.withColumn("slot", slot)
    slots = [r.slot for r in found.select("slot").distinct().collect()]
    before = _read(found.sparkSession, root, "places").filter(F.col("slot").isin(slots) & (F.col(BATCH) < batch_id)).drop(BATCH)
    before = before.join(found.select("correlation_id"), ["correlation_id"], "left_semi")
    return before.unionByName(found).groupBy("slot", "correlation_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("places")))).alias("places"))


def update_incidents(spark: SparkSession, root: str, batch_id: int, earlier: int, seen: DataFrame) -> None:
    """Bring the state that incidents are read from up to date with a batch, whose
    detections are stored and whose rows with a correlation id are ``seen``."""
    found = correlate.id_places(seen).persist()
    try:
        write_batch(places_so_far(found, root, batch_id).repartition("slot"), root, "places", batch_id, within=("slot",))
    finally:
        found.unpersist()
    # A set that no id has any more does no harm: its ids now have a larger one with the same members.
    sets = _batch_slice(spark, root, "places", batch_id).select("places").unionByName(
        _batch_slice(spark, root, "place_sets", earlier)).distinct()
    write_batch(sets, root, "place_sets", batch_id)
    dets = detections_view(_batch_slice(spark, root, "detections", batch_id))
    write_batch(correlate.place_groups(_batch_slice(spark, root, "place_sets", batch_id), dets), root, "groups", batch_id)
    write_batch(correlate.correlate_by_time(dets, _batch_slice(spark, root, "groups", batch_id)), root, "clusters", batch_id)


def process_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    spark = batch.sparkSession
    earlier = newest_batch(spark, root, below=batch_id)
    raws = new_rows(batch)
    # Typed and quarantine writes of different feeds are independent jobs.
    run_concurrently(
        [(lambda f=feed: write_batch(fd.typed_rows(raws[f.code], f), root, posixpath.join("typed", f.table),
                                batch_id)) for feed in FEEDS]
        + [(lambda f=feed: write_batch(fd.quarantine_rows(raws[f.code], f), root,
                                  posixpath.join("quarantine", f.table), batch_id)) for feed in FEEDS])
    # Later steps read the written typed slices: typing runs once per
    # batch and their lineage starts at stored files.
    typed = {feed.code: _batch_slice(spark, root, posixpath.join("typed", feed.table), batch_id,
                                     fd.typed_rows(raws[feed.code], feed).schema) for feed in FEEDS}
    progress = None
    for feed in FEEDS:
        # What was accepted is stored by now, so no row is checked again to be counted.
        stored = typed[feed.code].agg(F.count(F.lit(1)).alias("rows_accepted"), F.max("timestamp").alias("last_event_ts"))
        counts = raws[feed.code].agg(F.count(F.lit(1)).alias("rows_read")).crossJoin(stored).select(
            F.lit(feed.code).alias("source"), "rows_read", "rows_accepted",
            (F.col("rows_read") - F.col("rows_accepted")).alias("rows_rejected"), "last_event_ts")
        progress = counts if progress is None else progress.unionByName(counts)

    keys = typed["KAFK"].select("kafka_partition", "kafka_offset", "timestamp", "atm_id", "correlation_id") \
        .filter(F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()
                & F.col("timestamp").isNotNull())
    write_batch(keys.withColumn("slot", offset_slot(F.col("kafka_offset"))), root, "kafka_keys", batch_id, within=("slot",))
    write_batch(_new_pairs(keys, earlier_keys(keys, root, batch_id)), root, "out_of_order", batch_id)
    pairs = _read(spark, root, "out_of_order").filter(F.col(BATCH) == batch_id)

    rule_types = tuple(t for t in R.DEFAULT_TYPES)
    found = None
    for code in ("ATMA", "ATMH", "TERM", "KAFK", "WINOS", "GCP"):
        part = R.source_findings(typed[code], code, rule_types)
        if part is not None:
            found = part if found is None else found.unionByName(part)
    found = found.unionByName(R.out_of_order_findings(pairs))
    write_batch(_merge_detections(_batch_slice(spark, root, "detections", earlier), _partial_detections(found)),
                root, "detections", batch_id)
    update_incidents(spark, root, batch_id, earlier, correlate.seen_ids({c: typed[c] for c in correlate.LINKED_SOURCES}))
    write_batch(progress, root, "progress", batch_id)


# ---------------------------------------------------------------------------
# running the stream
# ---------------------------------------------------------------------------

def run(spark: SparkSession, data_dir: str, root: str | None = None, max_files_per_trigger: int | None = None,
        interval: str | None = None, timeout_seconds: float | None = None) -> str:
    """Run the intake stream over ``data_dir``; returns its state folder.

    By default it takes every available file (in batches of
    ``max_files_per_trigger`` files) and stops.  With ``interval`` (such as
    ``'10 seconds'``) it keeps polling for new files until
    ``timeout_seconds`` pass (or forever when None).

    While another job runs the stream of the same state folder, this one waits,
    and then takes only what has arrived since.
    """
    prepare(spark)
    root = root or state_root(spark, data_dir)
    take_in(spark, all_feeds_stream(spark, data_dir, max_files_per_trigger), root,
            lambda df, batch_id: process_batch(df, batch_id, root), interval, timeout_seconds)
    return root


# ---------------------------------------------------------------------------
# results
# ---------------------------------------------------------------------------

def _per_source(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(f.code, i) for i, f in enumerate(FEEDS)], "source string, _order int")


def ingest_totals(spark: SparkSession, root: str) -> DataFrame:
    p = _read(spark, root, "progress", STATE_SCHEMAS["progress"])
    sums = p.groupBy("source").agg(*[F.sum(c).cast("bigint").alias(c)
                                     for c in ("rows_read", "rows_accepted", "rows_rejected")])
    return _per_source(spark).join(sums, ["source"], "left").fillna(0).orderBy("_order") \
        .select("source", "rows_read", "rows_accepted", "rows_rejected")


def progress_totals(spark: SparkSession, root: str) -> DataFrame:
    p = _read(spark, root, "progress", STATE_SCHEMAS["progress"])
    sums = p.groupBy("source").agg(F.sum("rows_read").cast("bigint").alias("rows_in"),
                                   F.max("last_event_ts").alias("last_event_ts"))
    return _per_source(spark).join(sums, ["source"], "left").fillna(0, ["rows_in"]).orderBy("_order") \
        .select("source", "rows_in", "last_event_ts")


def current_detections(spark: SparkSession, root: str) -> DataFrame:
    return detections_view(_batch_slice(spark, root, "detections", newest_batch(spark, root))).select(
        "anomaly_type", "anomaly_name", "severity", "source", "atm_id", "detection_timestamp", "event_count")


def current_incidents(spark: SparkSession, root: str, batch_id: int | None = None) -> DataFrame:
    """Incidents over all rows of the batches up to ``batch_id``, the newest by default."""
    batch_id = newest_batch(spark, root) if batch_id is None else batch_id
    noted = _read(spark, root, "places").filter(F.col(BATCH) <= batch_id)
    ids = noted.groupBy("correlation_id").agg(F.max_by("places", BATCH).alias("places"))
    groups = correlate.correlate_by_id(ids, _batch_slice(spark, root, "groups", batch_id))
    found = correlate.incidents(detections_view(_batch_slice(spark, root, "detections", batch_id)), groups,
                                _batch_slice(spark, root, "clusters", batch_id))
    return found.select("incident_id", "atm_ids", "sources", "anomaly_types", "severity", "event_count",
                        "earliest_ts", "latest_ts", "strategy")


def incident_changes(spark: SparkSession, root: str, since: int, until: int | None = None) -> DataFrame:
    """Incidents that the batches after ``since`` have opened, extended or closed.

    Extended ones have more events, sources, types or ATMs, or began earlier, than they had.  Closed ones
    were clusters in time whose detections have moved to another incident or
    apart.  A cluster goes by its number, which an earlier new cluster shifts."""
    facts = ["atm_ids", "sources", "anomaly_types", "severity", "event_count", "earliest_ts", "latest_ts"]
    old, new = (current_incidents(spark, root, b).select("incident_id", F.struct(*facts).alias(name))
                for b, name in ((since, "old"), (until, "new")))
    both = old.join(new, ["incident_id"], "full").filter(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "opened").when(F.col("new").isNull(), "closed").otherwise("extended")
    now = F.coalesce("new", "old")
    added = F.coalesce("new.event_count", F.lit(0)) - F.coalesce("old.event_count", F.lit(0))
    types = F.array_except(F.coalesce("new.anomaly_types", F.array()), F.coalesce("old.anomaly_types", F.array()))
    return both.select("incident_id", change.alias("change"), now["atm_ids"].alias("atm_ids"), now["severity"].alias("severity"),
                       types.alias("new_types"), added.alias("events_added"))


def out_of_order_pairs(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, root, "out_of_order", STATE_SCHEMAS["out_of_order"]).select(
        "kafka_partition", "kafka_offset", "timestamp", "prev_timestamp", "atm_id")


def typed_table(spark: SparkSession, root: str, code: str) -> DataFrame:
    """The typed rows a stream has appended for one feed."""
    feed = contract(code)
    schema = fd.typed_rows(fd.empty_raw(spark, feed), feed).schema
    return _read(spark, root, posixpath.join("typed", feed.table), schema).drop(BATCH)
