"""Extreme but valid values, missing feeds and other layouts of the same input."""

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F
from fleetlens.operators import quality, rules
from fleetlens.plans import advice, ingest, outliers, reports
from fleetlens.sources.contracts import FEEDS, contract
from fleetlens.sources.feeds import read_json_feed
from fleetlens.streaming import pipeline
from helpers import rows_of


def test_largest_offset_has_no_successor(spark):
    # Made up: two messages of one partition out of order, and the last possible offset.
    rows = [(0, 1, "2026-03-01 10:00:00"), (0, 2, "2026-03-01 09:00:00"), (0, 2**63 - 1, "2026-03-01 08:00:00")]
    txn = spark.createDataFrame([(p, o, t, "ATM-XX-0001", "c") for p, o, t in rows],
                                "kafka_partition bigint, kafka_offset bigint, timestamp string, atm_id string, correlation_id string")
    found = rules.out_of_order(txn.withColumn("timestamp", F.to_timestamp("timestamp"))).collect()
    assert [r.kafka_offset for r in found] == [2]


def test_alert_is_one_line_whatever_field_breaks_it(spark):
    found = spark.createDataFrame([("A1", "ATMA", None, "ATM\n1", "a\r\nb")],
                                  "anomaly_type string, source string, timestamp timestamp, atm_id string, description string")
    assert len(rules.alert_messages(found).first().message.splitlines()) == 1


def test_memory_total_of_zero_stops_nothing(spark):
    feed = contract("WINOS")
    raw = {c: None for c in feed.columns} | {"memory_usage_percent": 50.0, "memory_used_mb": 1.0, "memory_total_mb": 0.0}
    numeric = {"memory_usage_percent", "memory_used_mb", "memory_total_mb", "cpu_usage_percent"}
    schema = ", ".join(f"{c} {'double' if c in numeric else 'string'}" for c in feed.columns)
    typed = spark.createDataFrame([tuple(raw[c] for c in feed.columns)], schema)
    assert quality.contract_violations(typed, feed).where("rule = 'consistency'").count() == 0


def test_json_lines_and_json_arrays_are_read_whole(spark, scratch):
    rows = [{"timestamp": f"2026-03-01T00:00:0{i}Z", "atm_id": f"ATM-{i}"} for i in range(5)]
    with open(os.path.join(scratch, "lines.json"), "w") as f:
        f.write("\n".join(map(json.dumps, rows)))
    with open(os.path.join(scratch, "array.json"), "w") as f:
        json.dump(rows, f, indent=1)
    found = read_json_feed(spark, scratch, "ATMA")
    assert sorted(r.atm_id for r in found.collect()) == sorted(2 * [r["atm_id"] for r in rows])


def test_export_keeps_padded_text(spark, small_dir, scratch):
    feed = contract("ATMA")
    data = os.path.join(scratch, "data")
    raw = spark.read.parquet(os.path.join(small_dir, "app_log.parquet"))
    raw.withColumn("message", F.lit("  padded text  ")).write.parquet(os.path.join(data, "app_log.parquet"))
    ingest.ingest_feeds(spark, data, os.path.join(scratch, "out"))
    read = (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .csv(os.path.join(scratch, "out", "staged", feed.table)))
    assert {r.message for r in read.select("message").distinct().collect()} == {"  padded text  "}
    assert ingest.read_typed_table(spark, os.path.join(scratch, "out"), "KAFK").count() == 0


def test_stream_takes_folder_tables_and_feeds_that_come_later(spark, small_dir, scratch):
    data, root = os.path.join(scratch, "data"), os.path.join(scratch, "state")
    copy = lambda feed: (spark.read.parquet(os.path.join(small_dir, f"{feed.table}.parquet")).repartition(2)
                         .write.parquet(os.path.join(data, f"{feed.table}.parquet")))
    copy(contract("ATMA"))
    pipeline.run(spark, data, root)
    assert pipeline.out_of_order_pairs(spark, root).count() == 0
    for feed in FEEDS:
        if feed.code != "ATMA":
            copy(feed)
    pipeline.run(spark, data, root)
    assert rows_of(pipeline.ingest_totals(spark, root)) == rows_of(ingest.ingest_counts(spark, small_dir))


def test_remedy_of_one_type(spark, small_dir):
    assert [r.anomaly_type for r in advice.remedy_lookup(spark, small_dir).collect()] == ["A1"]
    assert advice.remedy_lookup(spark, small_dir, " a1").count() == advice.remedy_lookup(spark, small_dir, None).count() == 0


def test_predictions_follow_the_decision_value(spark, small_dir):
    rows = outliers.forest_predict(spark, small_dir).toPandas()
    assert ((rows.anomaly_score < 0) == (rows.prediction == -1)).all()
    assert all(0.02 <= s <= 0.1 for s in (rows.prediction == -1).groupby(rows.source).mean())


def test_record_shapes_are_counted_per_record(spark):
    feed = contract("ATMA")
    whole = {c: "x" for c in feed.columns}
    short = {c: "x" for c in feed.columns if c != "message"}
    lines = [json.dumps(r) for r in (whole, whole, short, whole | {"extra": 1})] + ["not json"]
    shapes = quality.json_keys(spark.createDataFrame([(x,) for x in lines], "value string"))
    got = {(tuple(r.missing_keys), tuple(r.surplus_keys)): r.records for r in quality.schema_drift(shapes, feed).collect()}
    assert got == {((), ()): 2, (("message",), ()): 1, ((), ("extra",)): 1, (tuple(sorted(feed.columns)), ()): 1}
    rows = spark.createDataFrame([("x", None), ("x", "y"), ("x", "y")], "timestamp string, atm_id string")
    assert sorted(len(r["keys"]) for r in quality.row_keys(rows).collect()) == [1, 2, 2]


def test_a_report_day_must_be_a_real_date(spark, small_dir):
    for bad in ("2026-02-30", "05/03/2026", "20260305", "today"):
        with pytest.raises(ValueError):
            reports.day_scope(spark, small_dir, bad)
    day = reports.day_scope(spark, small_dir, " 2026-03-05 ").toPandas().set_index(["report", "item", "detail"])
    assert day.index.is_unique
    raw = spark.read.parquet(os.path.join(small_dir, "app_log.parquet"))
    errors = raw.where("timestamp like '2026-03-05T%' and trim(event_type) in ('ERROR', 'TIMEOUT', 'NETWORK_DISCONNECT')").count()
    assert day.value["fleet_summary", "app_errors", ""] == errors == day.xs("errors", level="detail").value.sum()


def test_out_of_order_pairs_across_blocks_in_one_read(spark, scratch, capsys):
    """Repeated offsets, gaps, block borders and the ends of the number range."""
    rnd, top = random.Random(3), 2**63
    near = [o + d for o in (0, rules.OFFSET_BLOCK, -rules.OFFSET_BLOCK) for d in range(-4, 5)] + [top - 1, top - 2, -top, 1 - top, None]
    at = lambda: rnd.choice([None, *[dt.datetime(2026, 3, 1, 0, 0, s) for s in range(6)]])
    rows = [(rnd.choice([0, 1, None]), rnd.choice(near), at(), "a", "c") for _ in range(400)]
    path = os.path.join(scratch, "messages")
    spark.createDataFrame(rows, "kafka_partition bigint, kafka_offset bigint, timestamp timestamp, atm_id string, correlation_id string").write.parquet(path)
    pairs = rules.out_of_order(spark.read.parquet(path))
    known = [r for r in rows if None not in r[:3]]
    want = sorted((p, o, t, u) for p, o, t, *_ in known for q, n, u, *_ in known if p == q and n + 1 == o and t < u)
    assert want and sorted(tuple(r) for r in pairs.select("kafka_partition", "kafka_offset", "timestamp", "prev_timestamp").collect()) == want
    capsys.readouterr()
    pairs.explain()
    assert capsys.readouterr().out.count("FileScan") == 1


def test_rules_do_not_parse_texts_again(spark, scratch, capsys):
    path = os.path.join(scratch, "texts")
    spark.createDataFrame([("1",), ("x",)], "a string").write.parquet(path)
    typed = spark.read.parquet(path).select(F.regexp_replace("a", "x", "2").alias("a"))
    kept = rules.behind_typing(typed).filter("a = '1' or a = '2' or length(a) > 3").select("a")
    assert sorted(r.a for r in kept.collect()) == ["1", "2"]
    capsys.readouterr()
    kept.explain()
    assert capsys.readouterr().out.count("regexp_replace") == 1
