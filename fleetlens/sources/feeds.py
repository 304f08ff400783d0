"""Typed readers for the seven raw feeds.

A raw feed row passes two checks before it is accepted:

1. every required field is present: not NULL, not exactly empty and not
   text that trims to ``None`` (blanks, zero and the other null tokens pass);
2. the timestamp text, with every ``Z`` and ``.000`` removed, starts with a
   real ``yyyy-MM-ddTHH:mm:ss``.

Accepted rows are then cleaned: null tokens become NULL, numbers are cast
with failures giving NULL (never a rejection), the timestamp is parsed as an
instant and ``event_date`` is its UTC date.  Rejected rows go to quarantine
with the names of the failing fields.  Repeated rows are kept everywhere: a
re-delivery is data, not an error.

The expressions of a feed are the same for every job, and building them takes
seconds for all feeds together, so a process builds them once and keeps them.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetlens.functions import text as T
from fleetlens.session import path_is_missing
from fleetlens.sources.contracts import (
    BIGINT, DOUBLE, FEEDS, TIMESTAMP, FeedContract, contract,
)

MISSING = "_missing"
BAD_TS = "_bad_ts"


# ---------------------------------------------------------------------------
# reading raw text
# ---------------------------------------------------------------------------

def table_path(data_dir: str, table: str) -> str:
    return posixpath.join(data_dir, f"{table}.parquet")


@cache
def _text_column(name: str, present: bool) -> Column:
    return (F.col(name) if present else F.lit(None)).cast("string").alias(name)


def project_contract(df: DataFrame, feed: FeedContract) -> DataFrame:
    """Keep the contract's columns in order as text, drop extras and fill
    absent ones with NULL."""
    present = set(df.columns)
    return df.select(*[_text_column(n, n in present) for n in feed.columns])


def read_raw(spark: SparkSession, data_dir: str, feed: FeedContract | str) -> DataFrame:
    """Raw rows of a feed stored as Parquet text columns under ``data_dir``."""
    feed = contract(feed) if isinstance(feed, str) else feed
    return project_contract(spark.read.parquet(table_path(data_dir, feed.table)), feed)


def read_json_feed(spark: SparkSession, path: str, feed: FeedContract | str) -> DataFrame:
    """Raw rows from JSON files: each holds JSON lines or one JSON array.

    Files of JSON lines are split among tasks; only those with a line that
    opens an array are read as one document each."""
    feed = contract(feed) if isinstance(feed, str) else feed
    lines = spark.read.text(path)
    name = F.col("_metadata.file_path")
    arrays = {r.f for r in lines.where(F.ltrim("value").startswith("[")).select(name.alias("f")).distinct().collect()}
    others = {r.f for r in lines.select(name.alias("f")).distinct().collect()} - arrays
    out = empty_raw(spark, feed)
    for files, whole in ((arrays, True), (others, False)):
        if files:
            df = (spark.read.schema(feed.raw_schema).option("multiLine", whole)
                  .option("primitivesAsString", True).json(sorted(files)))
            out = out.unionByName(project_contract(df, feed))
    return out


def empty_raw(spark: SparkSession, feed: FeedContract) -> DataFrame:
    return spark.createDataFrame([], feed.raw_schema)


# ---------------------------------------------------------------------------
# validation and typing
# ---------------------------------------------------------------------------

@cache
def missing_fields(feed: FeedContract) -> Column:
    """Required fields that are missing, in the feed's column order."""
    return F.array_compact(F.array(*[
        F.when(T.is_missing_required(n), F.lit(n)) for n in feed.columns if n in feed.required
    ]))


@cache
def bad_timestamp() -> Column:
    """True when a timestamp is present but fails the time check."""
    return ~T.is_missing_required("timestamp") & ~T.is_valid_timestamp_text("timestamp")


def validate(raw: DataFrame, feed: FeedContract) -> DataFrame:
    """Add the rejection reasons ``_missing`` and ``_bad_ts`` to raw rows."""
    return raw.withColumns({MISSING: missing_fields(feed), BAD_TS: bad_timestamp()})


def is_accepted() -> Column:
    return (F.size(F.col(MISSING)) == 0) & ~F.col(BAD_TS)


@cache
def passes_checks(feed: FeedContract) -> Column:
    """Both checks as one plain predicate over the raw columns.

    Same answer as :func:`is_accepted` after :func:`validate`, but without
    the array of failing names, so the filter stays in generated code.
    """
    ok = ~bad_timestamp()
    for n in feed.columns:
        if n in feed.required:
            ok = ok & ~T.is_missing_required(n)
    return ok


@cache
def _typing_steps(feed: FeedContract) -> tuple[list[Column], list[Column]]:
    """The columns of the two projections of :func:`type_rows`."""
    typed = {BIGINT: T.to_bigint, DOUBLE: T.decimal_text_to_double, TIMESTAMP: T.parse_instant}
    return ([typed.get(t, T.normalise_null)(n).alias(n) for n, t in feed.fields],
            [(T.finite(F.col(n)).alias(n) if t == DOUBLE else F.col(n)) for n, t in feed.fields]
            + [F.to_date("timestamp").alias("event_date")])


def type_rows(df: DataFrame, feed: FeedContract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Null tokens to NULL, casts, instant parsing and the UTC ``event_date``;
    the columns ``keep`` follow as they are.

    Two projections, so that a number is cast once and not for each test of
    the result.  No null token is a number or a time, so only texts are
    compared with the tokens.
    """
    cast, finite = _typing_steps(feed)
    return df.select(*cast, *keep).select(*finite, *keep)


def accepted_raw(raw: DataFrame, feed: FeedContract) -> DataFrame:
    """Raw text of the rows that pass both checks."""
    return raw.filter(passes_checks(feed)).select(*feed.columns)


def typed_rows(raw: DataFrame, feed: FeedContract) -> DataFrame:
    """The typed table of a feed: accepted rows, cleaned and cast."""
    return type_rows(accepted_raw(raw, feed), feed)


def quarantine_rows(raw: DataFrame, feed: FeedContract) -> DataFrame:
    """Rejected rows with their reasons and original text as JSON."""
    checked = validate(raw.filter(~passes_checks(feed)), feed)
    return checked.select(
        F.lit(feed.code).alias("source"),
        F.col(MISSING).alias("missing_fields"),
        F.col(BAD_TS).alias("bad_timestamp"),
        F.to_json(F.struct(*feed.columns)).alias("raw"),
    )


def ingest_counts(raw: DataFrame, feed: FeedContract) -> DataFrame:
    """rows_read, rows_accepted and rows_rejected of one feed in one pass."""
    checked = validate(raw, feed)
    return checked.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(is_accepted()).alias("rows_accepted"),
    ).select(
        F.lit(feed.code).alias("source"),
        F.col("rows_read").cast("bigint"),
        F.col("rows_accepted").cast("bigint"),
        (F.col("rows_read") - F.col("rows_accepted")).cast("bigint").alias("rows_rejected"),
    )


# ---------------------------------------------------------------------------
# a data folder of feeds and operator tables
# ---------------------------------------------------------------------------

class FleetData:
    """The feeds and operator tables of one data folder.

    Typed frames are lazy plans built once per instance; a feed whose table
    does not exist reads as an empty frame and is reported as absent.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._raw: dict[str, DataFrame | None] = {}
        self._typed: dict[str, DataFrame] = {}
        self._tables: dict[str, DataFrame | None] = {}

    def _load_raw(self, code: str) -> DataFrame | None:
        if code not in self._raw:
            try:
                self._raw[code] = read_raw(self.spark, self.data_dir, contract(code))
            except AnalysisException as e:
                if not path_is_missing(e):
                    raise
                self._raw[code] = None
        return self._raw[code]

    def exists(self, code: str) -> bool:
        return self._load_raw(code) is not None

    def raw(self, code: str) -> DataFrame:
        df = self._load_raw(code)
        return df if df is not None else empty_raw(self.spark, contract(code))

    def input_stamp(self, codes) -> str:
        """A text that changes when a file of these feeds is added, removed or
        rewritten.  No column of the files is read for it."""
        files = None
        for code in codes:
            if self.exists(code):
                one = self.raw(code).select(F.lit(code).alias("feed"), "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
                files = one if files is None else files.unionByName(one)
        if files is None:
            return ""
        known = F.xxhash64("feed", "file_path", "file_size", "file_modification_time")
        found = files.distinct().agg(F.count(F.lit(1)), F.bit_xor(known)).first()
        return f"{found[0]} files {found[1]}"

    def typed(self, code: str) -> DataFrame:
        if code not in self._typed:
            feed = contract(code)
            self._typed[code] = typed_rows(self.raw(code), feed)
        return self._typed[code]

    def typed_on(self, code: str, day: dt.date) -> DataFrame:
        """The typed rows of one UTC date.

        A time text names its date, or with an offset perhaps the day before or
        after, so other rows are left out before their texts are typed."""
        named = [F.col("timestamp").contains((day + dt.timedelta(days=d)).isoformat()) for d in (0, -1, 1)
                 if 1 <= day.toordinal() + d <= dt.date.max.toordinal()]
        rows = self.raw(code).filter(reduce(Column.__or__, named))
        return typed_rows(rows, contract(code)).filter(F.col("event_date") == F.lit(day))

    def table(self, name: str) -> DataFrame | None:
        """An operator table such as ``feedback_votes``; None when absent."""
        if name not in self._tables:
            try:
                self._tables[name] = self.spark.read.parquet(table_path(self.data_dir, name))
            except AnalysisException as e:
                if not path_is_missing(e):
                    raise
                self._tables[name] = None
        return self._tables[name]


def all_feeds() -> tuple[FeedContract, ...]:
    return FEEDS
