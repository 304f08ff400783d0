"""Stored result tables under the store folder (see :mod:`fleetlens.session`).

* ``replace``: write a new version of a table, so reruns never accumulate rows;
* ``replace_partition``: the same for the rows with one value of a column, also
  when no such row is left;
* ``append``: add a batch to an append-only log table;
* ``read`` and ``read_log``: the table as of now.

Every write goes to a folder of its own and is then listed in a small version log, so
readers never see a half-written set, jobs may run side by side, and a frame that was
read or returned earlier keeps its files while others replace the table.  Folders of
versions that nobody reads any more are left for the operator to remove.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.sql import DataFrame, DataFrameReader, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from fleetlens.session import path_is_missing, store_path

#: ``part`` and ``value`` name the column and value that a version is limited to.
VERSIONS = "version bigint, folder string, part string, value string, schema string"


def table_location(spark: SparkSession, name: str) -> str:
    return store_path(spark, "tables", name)


def _versions(spark: SparkSession, name: str) -> list[Row]:
    """The version log of a table, oldest first."""
    log = posixpath.join(table_location(spark, name), "_versions")
    try:
        rows = spark.read.schema(VERSIONS).option("recursiveFileLookup", "true").parquet(log).collect()
    except AnalysisException as e:
        if not path_is_missing(e):
            raise
        return []
    return sorted(rows, key=lambda r: (r.version, r.folder or ""))


def _folder(spark: SparkSession, name: str, version: Row) -> str:
    return posixpath.join(table_location(spark, name), version.folder or f"v={version.version}")


def _write(df: DataFrame, name: str, partition_by: tuple[str, ...], part: str | None = None, value: str | None = None) -> DataFrame:
    spark, run = df.sparkSession, uuid.uuid4().hex
    known = _versions(spark, name)
    new = Row(version=known[-1].version + 1 if known else 0, folder=posixpath.join("_data", run), part=part, value=value, schema=df.schema.json())
    path = _folder(spark, name, new)
    df.write.partitionBy(*partition_by).parquet(path)
    # Listed only now that the data has committed; in a folder of its own, as another job may do the same.
    spark.createDataFrame([new], VERSIONS).coalesce(1).write.parquet(posixpath.join(table_location(spark, name), "_versions", run))
    return _read_version(spark, name, new)


def _read_version(spark: SparkSession, name: str, version: Row) -> DataFrame:
    """Read a version with the schema and column order it was written with, so
    partition values such as '2026-03-05' stay text instead of being inferred as dates."""
    path = _folder(spark, name, version)
    if version.schema is None:
        return spark.read.parquet(path)
    schema = StructType.fromJson(json.loads(version.schema))
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace(df: DataFrame, name: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace a table, which ``df`` may read itself, and return the new rows."""
    return _write(df, name, partition_by)


def replace_partition(df: DataFrame, name: str, column: str, value: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the rows of a table whose ``column`` has ``value``, and return
    them.  All rows of ``df`` have it; if there are none, none are left."""
    return _write(df, name, partition_by, column, value)


def append(df: DataFrame, name: str) -> DataFrame:
    """Add rows to a log table and return all of it."""
    path = table_location(df.sparkSession, name)
    df.write.parquet(posixpath.join(path, f"batch={uuid.uuid4().hex}"))
    return read_log(df.sparkSession, name)


def read_log(spark: SparkSession, name: str) -> DataFrame | None:
    """All rows of a log table, or None when nothing is stored."""
    return _read_plain(spark.read.option("recursiveFileLookup", "true"), table_location(spark, name))


def _read_plain(reader: DataFrameReader, path: str) -> DataFrame | None:
    try:
        return reader.parquet(path)
    except AnalysisException as e:
        if not path_is_missing(e):
            raise
        return None


def read(spark: SparkSession, name: str) -> DataFrame | None:
    """The rows of a table as of now, or None when nothing is stored."""
    known = _versions(spark, name)
    if not known:
        # Stored before tables had versions, if at all.
        return _read_plain(spark.read, table_location(spark, name))
    whole = max((i for i, v in enumerate(known) if v.part is None), default=None)
    newest = {(v.part, v.value): v for v in known[(whole or 0):] if v.part is not None}
    out = None if whole is None else _read_version(spark, name, known[whole])
    if whole is not None:
        for part, value in newest:
            out = out.filter(~F.col(part).cast("string").eqNullSafe(F.lit(value)))
    for version in newest.values():
        rows = _read_version(spark, name, version)
        out = rows if out is None else out.unionByName(rows)
    return out
