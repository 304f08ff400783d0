"""Landed files, export and replay.  All records are made up for the tests."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from fleetlens.functions.text import repaired_instant
from fleetlens.plans import ingest, outliers, reports
from fleetlens.session import prepare
from fleetlens.sources import export, landing
from fleetlens.sources.contracts import FEEDS, contract
from fleetlens.sources.replay import Quarantine, replay
from helpers import rows_of

METRIC = {"timestamp": "2026-03-01T08:00:00Z", "metric_name": "m", "metric_type": "gauge", "metric_value": "3.0", "service_name": "a, \"b\"\nc"}


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_csv_columns_are_bound_by_the_header_of_their_file(spark, scratch):
    prepare(spark)
    write(scratch, "service_metrics-1.csv", 'timestamp,metric_name,metric_type,metric_value,service_name\n2026-03-01T08:00:00Z,m,gauge,1,"x\ny"\n')
    write(scratch, "service_metrics 2.csv", "service_name,extra,metric_value,metric_type,metric_name,timestamp\nz,?,2,gauge,m,2026-03-01T09:00:00Z\n")
    write(scratch, "service_metrics-3.csv", "service_name,timestamp\n")
    records = landing.landed_records(spark, scratch, "PROM", "csv")
    assert {(r.timestamp[11:13], r.metric_value, r.service_name, r.surplus_keys) for r in records.collect()} == {
        ("08", "1", "x\ny", ""), ("09", "2", "z", "extra")}
    assert set(records.select("missing_keys").distinct().collect()) == {("pod_name,container_id,label_area,label_env,help_text,_anomaly",)}


def test_json_records_keep_their_own_keys(spark, scratch):
    prepare(spark)
    records = [METRIC, {**METRIC, "pod_name": None, "zone": {"a": 1}}, {**METRIC, "metric_value": 3.0}, {"metric_name": "m"}]
    write(scratch, "service_metrics.json/part-1", json.dumps(records[:2]))
    write(scratch, "service_metrics.json/part-2", json.dumps(records[2:], indent=1))
    write(scratch, "service_metrics.jsonl", "\n".join([*map(json.dumps, records), "", "no json"]))
    for form, broken in (("json_array", 0), ("json_lines", 1)):
        rows = landing.landed_records(spark, scratch, "PROM", form)
        assert rows.where("metric_value = '3.0'").count() == 3 and rows.where("metric_name is null").count() == broken
        shapes = {(r.missing_keys.count(","), r.surplus_keys): (r.rows_read, r.rows_accepted, r.typed_values) for r in landing.shape_report(rows, "PROM").collect()}
        want = {(5, ""): (2, 2, 10), (4, "zone"): (1, 1, 5), (9, ""): (1, 0, 0)}
        assert shapes == (want | {(10, ""): (1, 0, 0)} if broken else want)
    assert landing.landed_records(spark, scratch, "GCP", "csv").count() == 0


def test_an_export_gives_every_text_back_or_raises(spark, scratch):
    texts = ['a,"b"', "back\\slash", "line\nbreak\r\n", "  padded ", "", None, " null ", "é'#", '"', "\\"]
    rows = spark.createDataFrame([(a, b) for a in texts for b in texts], "a string, b string")
    back = export.export_checked(rows, os.path.join(scratch, "out"))
    assert sorted(tuple(x or "" for x in r) for r in back.collect()) == sorted((a or "", b or "") for a in texts for b in texts)
    changed = rows.withColumn("b", F.when((F.col("a") == "\\") & (F.col("b") == "\\"), "/").otherwise(F.col("b")))
    with pytest.raises(export.ExportDiffers, match="1 rows are missing from the export and 1 others"):
        export.require_same_rows(changed, back)
    with pytest.raises(export.ExportDiffers):
        export.require_same_rows(rows, back.unionByName(back.limit(1)))


def test_the_export_job_returns_the_accepted_raw_rows(spark, small_dir, scratch):
    for _ in range(2):  # a rerun replaces the files
        found = ingest.export_staged(spark, small_dir, scratch)
    counts = {r.source: r.rows_accepted for r in ingest.ingest_counts(spark, small_dir).collect()}
    assert {r.source: r["count"] for r in found.groupBy("source").count().collect()} == counts
    assert found.where("exists(fields, x -> x is null)").count() == 0


def test_only_known_time_forms_are_repaired(spark):
    prepare(spark)
    at = lambda *x: dt.datetime(2026, 3, 5, *x)
    want = {"2026-03-05 08:00:00": at(8), " 2026-03-05 08:00:00.250+02:00 ": at(6, 0, 0, 250000), "05/03/2026 08:00": at(8), "05/03/2026 08:00:09": at(8, 0, 9),
            "31/02/2026 08:00": None, "2026-02-30 08:00:00": None, "2026-03-05T08:00:00": None, "05/03/26 08:00": None, "05/03/2026 08:00Z": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", repaired_instant("t").alias("at"))
    assert {r.t: r["at"] for r in rows.collect()} == want


def test_replayed_rows_move_once_from_quarantine_to_the_typed_table(spark, scratch, monkeypatch):
    data, out = os.path.join(scratch, "data"), os.path.join(scratch, "out")
    feed = contract("PROM")
    rows = [METRIC, {**METRIC, "timestamp": "2026-03-01 08:00:00"}, {**METRIC, "timestamp": "01/03/2026 09:30"}, {**METRIC, "timestamp": "01/03/2026 09:30"},
            {**METRIC, "timestamp": "soon"}, {**METRIC, "timestamp": "2026-03-01 08:00:00", "service_name": None}, {**METRIC, "timestamp": None}]
    spark.createDataFrame([tuple(r.get(c) for c in feed.columns) for r in rows], feed.raw_schema).write.parquet(f"{data}/service_metrics.parquet")
    ingest.ingest_feeds(spark, data, out, export=False)
    quarantine, typed = Quarantine(spark, out), lambda: ingest.read_typed_table(spark, out, "PROM")
    assert (quarantine.rows().count(), typed().count()) == (6, 1)
    with monkeypatch.context() as m:  # a run that ends before its outputs are made valid
        m.setattr(Quarantine, "commit", lambda self, folder: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            replay(quarantine)
    assert (quarantine.rows().count(), typed().count()) == (6, 1)
    found = rows_of(replay(quarantine))
    assert [r[3] for r in found].count(True) == 3 and len(found) == 6
    assert (quarantine.rows().count(), typed().count()) == (3, 4)
    assert typed().where("timestamp = '2026-03-01 09:30:00' and metric_value = 3 and event_date = '2026-03-01'").count() == 2
    assert replay(quarantine).where("replayed").count() == 0
    assert (quarantine.rows().count(), typed().count()) == (3, 4)


def test_no_rows_of_an_earlier_input_come_back(spark, small_dir, scratch):
    """A day and a source that the input no longer has."""
    for feed in FEEDS:
        rows = spark.read.parquet(os.path.join(small_dir, f"{feed.table}.parquet"))
        if feed.code == "WINOS":
            rows.write.parquet(os.path.join(scratch, "hosts", f"{feed.table}.parquet"))
        rows.where("timestamp not like '2026-03-05%'").write.parquet(os.path.join(scratch, "gap", f"{feed.table}.parquet"))
    assert reports.atm_daily(spark, small_dir, "2026-03-05").count() > 0
    assert reports.atm_daily(spark, os.path.join(scratch, "gap"), "2026-03-05").count() == 0
    assert outliers.outlier_scores(spark, small_dir, "a:b c/1").select("source").distinct().count() == 4
    assert {r.source for r in outliers.outlier_scores(spark, os.path.join(scratch, "hosts"), "a:b c/1").select("source").distinct().collect()} == {"WINOS"}
