"""Distributed global ranking.

``row_number()`` over a window without ``partitionBy`` moves every row into a
single task.  :func:`global_rank` instead range-partitions the rows on the
ordering, numbers rows inside each range and adds the row count of all
earlier ranges (a table with one row per range, broadcast).  The range
assignment is pinned with a reliable checkpoint so both branches see the
same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import ensure_checkpoint_dir


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based BIGINT rank following ``order`` (ties take consecutive
    numbers in an arbitrary but fixed order)."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ordered.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    ranked = local.join(F.broadcast(offsets), ["_part"], "inner")
    return ranked.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")) \
        .drop("_part", "_local", "_offset")
