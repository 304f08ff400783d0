"""Route lines of a mixed staging folder to feeds by their exact key set.

Each line is a JSON object.  Its sorted key set is compared with each feed's
field list (the planted-tag field ``_anomaly`` may be present or not); a line
that matches no feed, or is not a JSON object, is ``broken``.  The key sets of
the feeds form a table of a handful of rows, broadcast to every task.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.contracts import FEEDS

BROKEN = "broken"
OPTIONAL_KEYS = ("_anomaly",)


def feed_key_sets(spark: SparkSession) -> DataFrame:
    """(feed, keys) for every accepted key set of every feed."""
    rows = []
    for feed in FEEDS:
        full = sorted(feed.columns)
        rows.append((feed.code, full))
        core = sorted(c for c in feed.columns if c not in OPTIONAL_KEYS)
        if core != full:
            rows.append((feed.code, core))
    return spark.createDataFrame(rows, "feed string, keys array<string>")


def route_lines(lines: DataFrame, spark: SparkSession) -> DataFrame:
    """(feed, line) for each ``value`` line; ``feed`` is a code or 'broken'."""
    parsed = lines.select(F.col("value").alias("line"),
                          F.from_json("value", "map<string,string>").alias("m"))
    keyed = parsed.withColumn("keys", F.when(F.col("m").isNotNull(), F.array_sort(F.map_keys("m"))))
    routed = keyed.join(F.broadcast(feed_key_sets(spark)), ["keys"], "left")
    return routed.select(F.coalesce("feed", F.lit(BROKEN)).alias("feed"), "line")


def route_by_schema(spark: SparkSession, staging_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route every line under ``staging_dir``; with ``out_dir`` the lines are
    also written as text, one folder per feed (``feed=<code>``)."""
    routed = route_lines(spark.read.text(staging_dir), spark)
    if out_dir:
        routed.write.mode("overwrite").partitionBy("feed").text(posixpath.join(out_dir, "routed"))
    return routed
