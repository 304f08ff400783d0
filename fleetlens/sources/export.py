"""Headed CSV files that give every text back as it was.

A field with a comma, quote or line break stands in double quotes, and quotes
inside it are doubled; blanks, backslashes and null tokens are ordinary text.
NULL is written as an empty field, which reads back as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CSV = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n", "nullValue": "", "emptyValue": "",
       "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


class ExportDiffers(ValueError):
    """Exported files do not hold the rows that were to be exported."""


def write_csv(rows: DataFrame, path: str, compression: str = "none") -> None:
    """Write text columns as headed CSV files, replacing an earlier export."""
    rows.write.mode("overwrite").options(**CSV, compression=compression).csv(path)


def read_csv(spark: SparkSession, path: str | list[str], schema: StructType) -> DataFrame:
    """Read such files.  Fields may hold line breaks, so one task reads a file."""
    return spark.read.options(**CSV, multiLine=True).schema(schema).csv(path)


def text_fields(rows: DataFrame) -> Column:
    """All columns of a row as one array of texts, NULL as empty text."""
    return F.transform(F.array(*rows.columns), lambda v: F.coalesce(v, F.lit("")))


def require_same_rows(expected: DataFrame, found: DataFrame) -> None:
    """Raise unless both tables hold the same rows equally often, in any order.

    Only digests of rows are shuffled, after each task has counted its own."""
    def counts(rows: DataFrame, sign: int) -> DataFrame:
        digest = F.sha2(F.to_json(text_fields(rows)), 256).alias("digest")
        return rows.select(digest).groupBy("digest").agg((F.count("*") * sign).alias("n"))

    surplus = counts(expected, 1).unionByName(counts(found, -1)).groupBy("digest").agg(F.sum("n").alias("n")).filter("n <> 0")
    lost, new = surplus.agg(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).first()
    if lost or new:
        raise ExportDiffers(f"{lost} rows are missing from the export and {new} others are in it")


def export_checked(rows: DataFrame, path: str) -> DataFrame:
    """Export text rows, read the files back and return what they hold, or raise
    if it differs from ``rows`` in any field."""
    write_csv(rows, path)
    back = read_csv(rows.sparkSession, path, rows.schema)
    require_same_rows(rows, back)
    return back
