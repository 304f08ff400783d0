import os

from pyspark.sql import functions as F

from fleetlens.plans import outliers, reports
from helpers import rows_of


def test_daily_facts_ignore_repeats_and_redo_one_day(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    for name in ("app_log", "hardware_log", "txn_metrics", "host_metrics"):
        rows = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        rows.unionByName(rows.limit(40)).write.parquet(os.path.join(data, f"{name}.parquet"))
    once = rows_of(reports.atm_daily(spark, small_dir))
    assert rows_of(reports.atm_daily(spark, data)) == once
    day = rows_of(reports.atm_daily(spark, data, "2026-03-05"))
    assert day == [r for r in once if str(r[1]) == "2026-03-05"] != []
    typed = spark.read.parquet(os.path.join(small_dir, "txn_metrics.parquet")).distinct() \
        .where("trim(atm_id) like 'ATM-%' and timestamp like '2026-03-05T%'")
    assert sum(r[5] for r in day) == typed.count()


def test_refit_uses_only_new_rows(spark, small_dir):
    scores = outliers.forest_refit(spark, small_dir, "2026-03-20")
    assert scores.select(F.min("timestamp") >= "2026-03-20").first()[0]
    assert scores.select("source").distinct().count() == 4
