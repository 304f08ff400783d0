"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import posixpath
import sys
import types
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir, prepare

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def session(spark: SparkSession) -> SparkSession:
    """Pin the session settings, with Arrow batches bounded by bytes as well
    as by rows, so that long texts cannot swell a Python worker."""
    prepare(spark)
    spark.conf.set(BATCH_BYTES, str(4 << 20))
    return spark


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return session(spark).read.parquet(posixpath.join(folder, f"{name}.parquet"))


def scratch(spark: SparkSession, name: str) -> str:
    """A new folder on the storage that all executors share."""
    return posixpath.join(ensure_checkpoint_dir(spark), "llm", f"{name}-{uuid.uuid4().hex}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back: the lineage ends
    there, lost executors cost nothing already written, and later plans know
    the measured size and read only the columns they need."""
    spark = df.sparkSession
    path = scratch(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def worker_cache(name: str, make):
    """An object that a Python worker keeps for its next tasks, until another is
    asked for: what one operator has learnt does not take memory from the next.

    Functions are shipped to the workers by value, so a module variable would
    start afresh in every task."""
    kept = sys.modules.setdefault("_fleetlens_worker", types.ModuleType("_fleetlens_worker")).__dict__
    if kept.get("name") != name:
        kept["value"] = None
        kept["value"], kept["name"] = make(), name
    return kept["value"]


def filesystem(path: str):
    """The file system of a path or URI on shared storage, and the path in it."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def write_file(path: str, parts) -> int:
    """Write a new file from byte strings; returns its size.  Names are never
    reused, so a task that runs twice cannot disturb a finished file."""
    where, inner = filesystem(path)
    where.create_dir(posixpath.dirname(inner), recursive=True)
    with where.open_output_stream(inner, compression=None) as out:
        return sum(out.write(p) for p in parts)


def file_rows(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """One task for each of a list of files."""
    return spark.createDataFrame(rows, schema).repartition(max(1, len(rows)))
