import datetime as dt
import os
import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens.plans import detect, ingest
from fleetlens.sources.contracts import FEEDS
from fleetlens.streaming import pipeline as S
from fleetlens.streaming import restarts
from fleetlens.streaming.owner import ClaimFile, owned
from fleetlens.streaming.runner import write_batch
from helpers import rows_of


def _land(src_dir, landing, part):
    """Copy one half of every feed table into the landing folder as its own file."""
    for feed in FEEDS:
        table = pq.read_table(os.path.join(src_dir, f"{feed.table}.parquet"))
        half = table.num_rows // 2
        piece = table.slice(0, half) if part == 0 else table.slice(half)
        pq.write_table(piece, os.path.join(landing, f"{feed.table}-{part}.parquet"))


def test_stream_equals_batch_across_restart(spark, small_dir, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    root = os.path.join(scratch, "state")
    _land(small_dir, landing, 0)
    S.run(spark, landing, root=root, max_files_per_trigger=1)
    _land(small_dir, landing, 1)
    # A second run is a restart: it resumes from the checkpoint and takes only the new files.
    S.run(spark, landing, root=root, max_files_per_trigger=1)
    S.run(spark, landing, root=root)

    assert rows_of(S.ingest_totals(spark, root)) == rows_of(ingest.ingest_counts(spark, small_dir))

    cols = ["anomaly_type", "anomaly_name", "severity", "source", "atm_id", "detection_timestamp", "event_count"]
    batch_dets = detect.detections(spark, small_dir, write=False).select(*cols)
    assert rows_of(S.current_detections(spark, root).select(*cols)) == rows_of(batch_dets)

    pairs = detect.a7_out_of_order(spark, small_dir).select(
        "kafka_partition", "kafka_offset", "timestamp", "prev_timestamp", "atm_id")
    assert rows_of(S.out_of_order_pairs(spark, root)) == rows_of(pairs)

    inc_cols = ["incident_id", "atm_ids", "sources", "anomaly_types", "severity", "event_count", "earliest_ts",
                "latest_ts", "strategy"]
    batch_inc = detect.incidents(spark, small_dir, write=False).select(*inc_cols)
    assert rows_of(S.current_incidents(spark, root)) == rows_of(batch_inc)

    progress = {r["source"]: r["rows_in"] for r in S.progress_totals(spark, root).collect()}
    assert progress == {r["source"]: r["rows_read"] for r in ingest.ingest_counts(spark, small_dir).collect()}


def test_a_batch_brings_its_files_and_not_their_rows(spark, small_dir, scratch):
    """Also files whose names hold characters that paths and patterns treat in their own way."""
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    for feed in FEEDS:
        os.makedirs(landing, exist_ok=True)
        pq.write_table(pq.read_table(os.path.join(small_dir, f"{feed.table}.parquet")), os.path.join(landing, f"{feed.table} [1] 50%25 {{a}}.parquet"))
        assert S.feed_stream(spark, landing, feed).columns == ["source", "path"]
    assert rows_of(S.ingest_totals(spark, S.run(spark, landing, root=root))) == rows_of(ingest.ingest_counts(spark, small_dir))


def test_incidents_equal_a_full_rebuild_after_every_batch(spark, small_dir, scratch):
    """Rows land in an order that lets ids grow over batches, and older rows come last."""
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "state")
    columns = S.current_incidents(spark, root).columns
    assert S.current_incidents(spark, root).count() == 0
    parts, states = 3, []
    for part in range(parts):
        for n, feed in enumerate(FEEDS):
            table = pq.read_table(os.path.join(small_dir, f"{feed.table}.parquet"))
            for folder, among in ((landing, [part]), (os.path.join(scratch, f"all-{part}"), range(part + 1))):
                os.makedirs(folder, exist_ok=True)
                # Each feed begins with another third of its rows, so the feeds of an id seldom arrive together.
                rows = [i for i in range(table.num_rows) if (parts - 1 - i * parts // table.num_rows + n) % parts in among]
                pq.write_table(table.take(rows), os.path.join(folder, f"{feed.table}-{part}.parquet" if folder == landing else f"{feed.table}.parquet"))
        S.run(spark, landing, root=root)
        states.append(rows_of(S.current_incidents(spark, root)))
        whole = detect.incidents(spark, os.path.join(scratch, f"all-{part}"), write=False)
        assert states[-1] == rows_of(whole.select(*columns))
    assert rows_of(S.current_incidents(spark, root, batch_id=1)) == states[1]

    old, new = ({r[0]: r for r in state} for state in states[1:])
    changes = {r.incident_id: r for r in S.incident_changes(spark, root, since=1).collect()}
    assert {i for i, r in changes.items() if r.change == "opened"} == new.keys() - old.keys()
    assert {i for i, r in changes.items() if r.change == "closed"} == old.keys() - new.keys()
    assert {i for i, r in changes.items() if r.change == "extended"} == {i for i in new.keys() & old.keys() if new[i] != old[i]} != set()
    count = columns.index("event_count")
    assert all(r.events_added == (new[i][count] if i in new else 0) - (old[i][count] if i in old else 0) for i, r in changes.items())


def test_two_jobs_started_together_both_return_everything(spark, small_dir, scratch):
    root = os.path.join(scratch, "state")
    with ThreadPoolExecutor(2) as pool:
        jobs = [pool.submit(lambda: rows_of(S.ingest_totals(spark, S.run(spark, small_dir, root=root)))) for _ in range(2)]
        found = [j.result() for j in jobs]
    assert found[0] == found[1] == rows_of(ingest.ingest_counts(spark, small_dir))
    assert not os.path.exists(os.path.join(root, "_owner"))


def test_the_claim_of_a_job_that_died_is_taken_over(spark, scratch):
    dead, next_one = ClaimFile(spark, scratch), ClaimFile(spark, scratch)
    assert dead.take(stale=60) and not next_one.take(stale=60)
    with pytest.raises(TimeoutError):
        with owned(spark, scratch, patience=0):
            pass
    os.utime(os.path.join(scratch, "_owner"), (0, 0))
    with owned(spark, scratch, patience=0):
        assert dead.holder() != dead.name
    assert dead.holder() is None


def test_a_batch_reads_only_the_offset_ranges_it_touches(spark, scratch):
    schema = "kafka_partition bigint, kafka_offset bigint, timestamp timestamp, atm_id string, correlation_id string"
    at = lambda s: dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s)
    keys = lambda offsets: spark.createDataFrame([(0, o, at(o % 1000), "a", None) for o in offsets], schema)
    for batch, first in enumerate(range(0, 20 * S.SLOT_OFFSETS, S.SLOT_OFFSETS)):
        own = keys(range(first, first + 3))
        write_batch(own.withColumn("slot", S.offset_slot(F.col("kafka_offset"))), scratch, "kafka_keys", batch, within=("slot",))
    late = S.earlier_keys(keys([S.SLOT_OFFSETS - 1, 5 * S.SLOT_OFFSETS + 3]), scratch, 20)
    assert {r.kafka_offset // S.SLOT_OFFSETS for r in late.collect()} == {1, 5}
    assert late.select(F.regexp_extract(F.input_file_name(), "batch_id=([0-9]+)", 1)).distinct().count() == 2


def test_restart_loops_do_not_depend_on_batches(spark, scratch):
    """Made-up starts over three days, landed one day at a time in shuffled order."""
    rnd = random.Random(1)
    columns = restarts.contract("TERM").columns
    known = {"log_level": "INFO", "service_name": "s", "event_type": "STARTUP", "message": "m"}
    starts = [(rnd.choice(["p", "q", None]), rnd.choice(["c1", "c2", None]), d * 86400 + rnd.randrange(0, 86400, 200)) for d in range(3) for _ in range(260)]
    starts += [("p", "c1", 86300), ("p", "c2", 86400 + 200), ("p", "c2", 86400 + 200)]
    stamp = lambda s: (dt.datetime(2026, 3, 1) + dt.timedelta(seconds=s))
    rows = [{**dict.fromkeys(columns), **{c: "x" for c in restarts.contract("TERM").required}, **known, "pod_name": p, "container_id": c,
             "timestamp": stamp(s).strftime("%Y-%m-%dT%H:%M:%S.000Z")} for p, c, s in starts]
    whole = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], restarts.contract("TERM").raw_schema)
    root, landing = os.path.join(scratch, "state"), os.path.join(scratch, "landing")
    for day in ("01", "02", "03"):
        whole.where(f"timestamp like '2026-03-{day}%'").repartition(3).write.parquet(os.path.join(landing, f"service_log-{day}.parquet"))
        restarts.run(spark, landing, root, max_files_per_trigger=2)
    want = []
    for pod in "pq":
        runs = []
        for s, c in sorted({(s, c or "") for p, c, s in starts if p == pod}):
            if runs and s - runs[-1][-1][0] <= 300:
                runs[-1].append((s, c))
            else:
                runs.append([(s, c)])
        want += [(pod, stamp(r[0][0]), stamp(r[-1][0]), len(r), tuple(sorted({c for _, c in r} - {""}))) for r in runs if len({c for _, c in r} - {""}) > 1]
    assert len(want) > 20 and rows_of(restarts.current_loops(spark, root)) == sorted(want, key=repr)
    assert restarts.late_starts(spark, root) == 0
    whole.where("timestamp like '2026-03-01T0%' and pod_name = 'p'").limit(1).write.parquet(os.path.join(landing, "service_log-late.parquet"))
    restarts.run(spark, landing, root)
    assert restarts.late_starts(spark, root) == 1 and rows_of(restarts.current_loops(spark, root)) == sorted(want, key=repr)
