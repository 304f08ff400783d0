"""Intake of landed files, record by record.

Files lie in one folder, named for their feed and format: ``<table>*.csv`` with a
header line, ``<table>*.json`` with one array of records each, and
``<table>*.jsonl`` with one record per line.  A name may also be a folder of files.

Senders add and drop fields without notice.  So each record is read with the keys
that it really has: a missing one means NULL, and an unknown one is ignored but
reported.  CSV columns are bound by the header of their own file.  A line or file
that is no JSON record has no keys at all, and is rejected like any record that
lacks its required fields.
"""

from __future__ import annotations

import csv
import posixpath
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from fleetlens.session import path_is_missing
from fleetlens.sources import feeds as fd
from fleetlens.sources.contracts import FeedContract, contract
from fleetlens.sources.export import read_csv

FORMATS = {"csv": "csv", "json_array": "json", "json_lines": "jsonl"}
#: How a record differs from its feed's field list: names joined by commas.
MISSING_KEYS, SURPLUS_KEYS = "missing_keys", "surplus_keys"


def _names(keys: Column) -> Column:
    return F.array_join(keys, ",")


def csv_records(spark: SparkSession, path: str, feed: FeedContract | str) -> DataFrame:
    """Records of CSV files.  Files with equal headers are read together."""
    feed = contract(feed) if isinstance(feed, str) else feed
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line"),
        F.col("_metadata.file_block_start").alias("block"))
    headers = (lines.where("block = 0").groupBy("file").agg(F.min_by("value", "line").alias("header"))
               .groupBy("header").agg(F.collect_list("file").alias("files")).collect())
    out = _no_records(spark, feed)
    for r in headers:
        names = next(csv.reader([r.header.rstrip("\r")]), [])
        # A repeated name keeps its first column; the others get names that no feed has.
        unique = [n if n not in names[:i] else f"{n}#{i}" for i, n in enumerate(names)]
        schema = StructType([StructField(n, StringType()) for n in unique])
        rows = read_csv(spark, [unquote(f) for f in sorted(r.files)], schema)
        missing, surplus = [n for n in feed.columns if n not in names], sorted(set(unique) - set(feed.columns))
        out = out.unionByName(fd.project_contract(rows, feed).withColumns(
            {MISSING_KEYS: F.lit(",".join(missing)), SURPLUS_KEYS: F.lit(",".join(surplus))}))
    return out


def json_records(spark: SparkSession, path: str, feed: FeedContract | str, arrays: bool) -> DataFrame:
    """Records of JSON files: one array in each file, or one record on each line.
    Numbers and nested values become the text that stands in the file."""
    feed = contract(feed) if isinstance(feed, str) else feed
    text = spark.read.text(path, wholetext=arrays)
    if arrays:
        found = F.from_json("value", "array<map<string,string>>")
        record = text.select(F.explode(F.coalesce(found, F.array(F.lit(None).cast("map<string,string>")))).alias("record"))
    else:
        record = text.where(F.btrim("value") != "").select(F.from_json("value", "map<string,string>").alias("record"))
    keys = F.coalesce(F.map_keys("record"), F.array().cast("array<string>"))
    wanted = F.array(*map(F.lit, feed.columns))
    rows = record.withColumn("keys", keys)
    return rows.select(*[F.col("record")[n].alias(n) for n in feed.columns],
                       _names(F.array_except(wanted, "keys")).alias(MISSING_KEYS),
                       _names(F.array_sort(F.array_except("keys", wanted))).alias(SURPLUS_KEYS))


def _no_records(spark: SparkSession, feed: FeedContract) -> DataFrame:
    return fd.empty_raw(spark, feed).withColumns({MISSING_KEYS: F.lit(""), SURPLUS_KEYS: F.lit("")})


def landed_records(spark: SparkSession, folder: str, feed: FeedContract | str, form: str) -> DataFrame:
    """Raw rows of one feed that landed in one format, with what each record lacks or adds."""
    feed = contract(feed) if isinstance(feed, str) else feed
    path = posixpath.join(folder, f"{feed.table}*.{FORMATS[form]}")
    try:
        return csv_records(spark, path, feed) if form == "csv" else json_records(spark, path, feed, form == "json_array")
    except AnalysisException as e:
        if not path_is_missing(e):
            raise
        return _no_records(spark, feed)


def shape_report(records: DataFrame, feed: FeedContract | str) -> DataFrame:
    """Rows read and accepted, and values left after typing, for each set of
    missing and surplus keys."""
    feed = contract(feed) if isinstance(feed, str) else feed
    shape = [MISSING_KEYS, SURPLUS_KEYS]
    accepted = records.withColumn("_accepted", fd.passes_checks(feed))
    typed = fd.type_rows(accepted, feed, keep=(*shape, "_accepted"))
    values = sum(F.col(n).isNotNull().cast("bigint") for n in feed.columns)
    return typed.groupBy(*shape).agg(
        F.count("*").alias("rows_read"), F.count_if("_accepted").alias("rows_accepted"),
        F.coalesce(F.sum(F.when(F.col("_accepted"), values)), F.lit(0)).cast("bigint").alias("typed_values"))


def landing_intake(spark: SparkSession, folder: str, feeds: tuple[FeedContract, ...]) -> DataFrame:
    """The shape report of every feed and format that landed in ``folder``."""
    out = None
    for feed in feeds:
        for form in FORMATS:
            part = shape_report(landed_records(spark, folder, feed, form), feed).select(
                F.lit(feed.code).alias("source"), F.lit(form).alias("format"), MISSING_KEYS, SURPLUS_KEYS,
                "rows_read", "rows_accepted", "typed_values")
            out = part if out is None else out.unionByName(part)
    return out
