"""Quality jobs over the seven feeds: type violations, schema drift and
documented value rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.operators import quality as Q
from fleetlens.plans.context import Fleet
from fleetlens.sources.contracts import FEEDS
from fleetlens.sources.feeds import table_path


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def type_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present values that do not fit their field's type, per feed and field."""
    f = Fleet(spark, data_dir)
    return _union([Q.type_violations(f.raw(feed.code), feed) for feed in FEEDS])


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing rows per (feed, documented rule, field) over typed rows."""
    f = Fleet(spark, data_dir)
    return _union([Q.contract_violations(f.typed(feed.code), feed) for feed in FEEDS])


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and surplus keys of each feed's records, counted by shape.

    The part files of a feed may have different columns; all are read."""
    f = Fleet(spark, data_dir)
    return _union([Q.schema_drift(Q.row_keys(
        spark.read.option("mergeSchema", True).parquet(table_path(data_dir, feed.table)) if f.exists(feed.code)
        else f.raw(feed.code)), feed) for feed in FEEDS])
