import datetime as dt

from pyspark.sql import functions as F

from fleetlens.plans import ingest
from fleetlens.sources import feeds as fd
from fleetlens.sources.contracts import FEEDS, contract


def _raw(spark, code, rows):
    feed = contract(code)
    full = [tuple(r.get(c) for c in feed.columns) for r in rows]
    return spark.createDataFrame(full, feed.raw_schema), feed


GOOD = {"timestamp": "2026-03-01T08:00:00Z", "metric_name": "m", "metric_type": "gauge", "metric_value": "1.5",
        "service_name": "svc"}


def test_validation_and_typing_of_odd_rows(spark):
    from fleetlens.session import prepare
    prepare(spark)
    # Made-up service metric rows: one good, then odd values in required and optional fields.
    rows = [
        GOOD,
        {**GOOD, "metric_value": " 2e3 ", "pod_name": "NULL"},
        {**GOOD, "metric_value": "abc"},
        {**GOOD, "metric_value": "None"},
        {**GOOD, "metric_value": ""},
        {**GOOD, "service_name": None},
        {**GOOD, "timestamp": "NULL"},
        {**GOOD, "timestamp": "2026-03-01 08:00:00"},
        {**GOOD, "timestamp": "2026-03-01T08:00:00.000Z"},
        {**GOOD, "metric_value": "NaN"},
    ]
    raw, feed = _raw(spark, "PROM", rows)
    typed = fd.typed_rows(raw, feed).select("metric_value", "pod_name", "timestamp").collect()
    assert [r["metric_value"] for r in typed] == [1.5, 2000.0, None, 1.5, None]
    assert typed[1]["pod_name"] is None
    assert all(r["timestamp"] == dt.datetime(2026, 3, 1, 8, 0) for r in typed)
    q = {(tuple(r["missing_fields"]), r["bad_timestamp"]) for r in fd.quarantine_rows(raw, feed).collect()}
    assert q == {(("metric_value",), False), (("service_name",), False), ((), True)}
    counts = fd.ingest_counts(raw, feed).collect()[0]
    assert (counts["rows_read"], counts["rows_accepted"], counts["rows_rejected"]) == (10, 5, 5)


def test_counts_reconcile_with_typed_and_quarantine(spark, small_dir):
    counts = {r["source"]: r for r in ingest.ingest_counts(spark, small_dir).collect()}
    quarantined = {r["source"]: r["n"] for r in
                   ingest.quarantine_rows(spark, small_dir).groupBy("source").agg(F.count("*").alias("n")).collect()}
    for feed in FEEDS:
        c = counts[feed.code]
        assert c["rows_read"] == c["rows_accepted"] + c["rows_rejected"]
        assert ingest.read_feed(spark, small_dir, feed.code).count() == c["rows_accepted"]
        assert quarantined.get(feed.code, 0) == c["rows_rejected"]


def test_parse_event_times_forms(spark):
    from fleetlens.functions.text import parse_instant
    from fleetlens.session import prepare
    prepare(spark)
    texts = ["2026-03-01T08:00:00Z", "2026-03-01 08:00:00", "2026-03-01T08:00:00.250+02:00",
             "2026-03-01T08:00:00", "01/03/2026 08:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "raw string").select(parse_instant("raw").alias("ts"))
    got = [r["ts"] for r in df.collect()]
    assert got == [dt.datetime(2026, 3, 1, 8), dt.datetime(2026, 3, 1, 8),
                   dt.datetime(2026, 3, 1, 6, 0, 0, 250000), dt.datetime(2026, 3, 1, 8), None, None]


def test_usual_and_odd_times_pass_the_same_check(spark):
    from fleetlens.functions.text import is_valid_timestamp_text
    # Made-up time texts; the removed parts may also stand inside the first 19 characters.
    texts = {"2026-03-01T08:00:00.250+02:00": True, "2026Z-03-01T08:00:00": True, "0999-03-01T08:00:00": True,
             "2026-02-30T08:00:00Z": False, "2026-03-01T24:00:00Z": False, "2026-03-01 08:00:00": False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "raw string").select("raw", is_valid_timestamp_text("raw").alias("ok"))
    assert {r["raw"]: r["ok"] for r in df.collect()} == texts


def test_generated_code_of_wide_feeds_is_short_enough_to_be_compiled(spark):
    from fleetlens.session import prepare
    # The JVM interprets methods of more than 8000 bytes.
    assert int(prepare(spark).conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_texts_are_typed_with_white_space_around_them(spark):
    from fleetlens.session import prepare
    prepare(spark)
    feed = contract("PROM")
    # Made-up texts: value -> number, time and text it stands for.
    at = dt.datetime(2026, 3, 1, 8)
    texts = {" 5\t": (5.0, None, " 5\t"), "\x0b-.5e1\n": (-5.0, None, "\x0b-.5e1\n"), "\tNone ": (None, None, None),
             "\n2026-03-01T10:00:00+02:00 ": (None, at, "\n2026-03-01T10:00:00+02:00 "), " ": (None, None, None),
             "Nonesuch": (None, None, "Nonesuch"), "1d": (None, None, "1d"), "1e999": (None, None, "1e999")}
    raw = spark.createDataFrame([(t,) for t in texts], "v string").select(*[F.col("v").alias(c) for c in feed.columns])
    typed = fd.type_rows(raw, feed)
    assert [(r["metric_value"], r["timestamp"], r["metric_name"]) for r in typed.collect()] == list(texts.values())
    # One trim for each text column at most, and none for numbers and times.
    plan = typed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") <= sum(t == "string" for _, t in feed.fields)


def test_rows_of_a_day_are_found_whatever_their_offset(spark, scratch):
    from fleetlens.session import prepare
    feed = contract("PROM")
    # Made-up rows: time text -> whether it lies on 5 March in UTC.
    texts = {"2026-03-05T00:00:00Z": True, " 2026-03-05T12:00:00": False, "2026-03-04T23:30:00-01:00": True,
             "2026-03-06T00:30:00+01:00": True, "2026-03-05T23:30:00-01:00": False, "2026-03-05T00:30:00+01:00": False,
             "2026-03-15T00:00:00Z": False}
    rows = [tuple(t if c == "timestamp" else "1" for c in feed.columns) for t in texts]
    spark.createDataFrame(rows, feed.raw_schema).write.parquet(f"{scratch}/{feed.table}.parquet")
    data = fd.FleetData(prepare(spark), scratch)
    day = dt.date(2026, 3, 5)
    found = data.typed_on("PROM", day)
    assert found.count() == sum(texts.values())
    assert found.exceptAll(data.typed("PROM").filter(F.col("event_date") == F.lit(day))).count() == 0
    assert data.typed_on("PROM", dt.date.max).count() == 0
