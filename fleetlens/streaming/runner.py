"""Running a stream with state tables of its own.

The state of a stream is a folder of tables.  Every micro-batch writes partitions
``batch_id=<n>`` of them and reads only what earlier batches wrote, so a batch that is
replayed after a failure rewrites exactly its own partitions.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from fleetlens.session import path_is_missing
from fleetlens.streaming.owner import owned

BATCH = "batch_id"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, within: tuple[str, ...] = ()) -> None:
    """Write a batch's rows to a state table, filed by the columns ``within`` first."""
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*within, BATCH).parquet(posixpath.join(root, name)))


def read_state(spark: SparkSession, root: str, name: str, schema: str | StructType) -> DataFrame:
    """A state table with a known schema, since a batch without rows leaves no
    file to take it from; empty when no batch has written it yet."""
    known = spark.createDataFrame([], schema).withColumn(BATCH, F.lit(None).cast("bigint"))
    try:
        return spark.read.schema(known.schema).parquet(posixpath.join(root, name))
    except AnalysisException as e:
        if not path_is_missing(e):
            raise
        return known


def take_in(spark: SparkSession, stream: DataFrame, root: str, process: Callable[[DataFrame, int], None],
            interval: str | None = None, timeout_seconds: float | None = None) -> None:
    """Hand every micro-batch of ``stream`` to ``process`` while owning the state
    in ``root``: until all present input is taken, or with an ``interval`` until
    ``timeout_seconds`` pass.  Raises if the stream was stopped before its end."""
    with owned(spark, root):
        writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", posixpath.join(root, "_checkpoint"))
        query = (writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start()
        if interval and timeout_seconds is not None:
            query.awaitTermination(timeout_seconds)
            query.stop()
            return
        query.awaitTermination()
        if _last_number(spark, root, "offsets") != _last_number(spark, root, "commits"):
            raise RuntimeError(f"the stream with state in {root} was stopped before it had taken in everything")


def _last_number(spark: SparkSession, root: str, log: str) -> int:
    """The newest batch in one of the stream's two logs: those begun and those done."""
    path = spark._jvm.org.apache.hadoop.fs.Path(posixpath.join(root, "_checkpoint", log))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n) for n in names if n.isdigit()), default=-1)
