"""Removal of lines that many documents share, such as menus and licence notes.

Lines are compared without white space at their ends and with A-Z in lower case.
A line found in at least ``documents`` documents goes from all of them; the other
lines stay as they are, in their order.  Everything is DataFrame work.

A null text counts as empty, and an empty text is one empty line.  Lines shorter
than ``least_chars`` are never dropped.  A line that a document repeats counts once
for it; rows that repeat a document count as documents of their own.  An
empty table gives an empty result.  Other columns are ignored.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import session, stored

BLANKS = " \t\n\v\f\r"


def line_texts(text: Column) -> Column:
    """What is compared of each line."""
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.transform(F.split(lower, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)))


def digest(text) -> Column:
    """The first 16 bytes of a SHA-256."""
    return F.unhex(F.substring(F.sha2(F.col(text).cast("binary"), 256), 1, 32))


def shared_lines(docs: DataFrame, documents: int = 10, least_chars: int = 1, text_col: str = "text") -> DataFrame:
    """(digest, n): the lines found in at least so many documents."""
    lines = docs.select(F.explode(F.array_distinct(line_texts(F.coalesce(text_col, F.lit(""))))).alias("line"))
    return (lines.where(F.char_length("line") >= least_chars).groupBy(digest("line").alias("digest"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= documents))


def without_positions(rows: DataFrame) -> DataFrame:
    """``rows`` with ``kept``: their ``lines`` without those at the sorted positions
    ``dropped``.  The lines between two of them are taken as one slice, so the
    work grows with the lines and not with lines times drops.  Both arrays are
    columns of their own, as Spark would compute an expression again for each slice."""
    edges = F.concat(F.array(F.lit(-1)), "dropped", F.array(F.size("lines")))
    between = F.transform(F.sequence(F.lit(0), F.size("dropped")),
                          lambda i: F.slice("lines", F.col("edges")[i] + 2, F.col("edges")[i + 1] - F.col("edges")[i] - 1))
    return rows.withColumn("edges", edges).withColumn("kept", F.array_join(F.flatten(between), "\n"))


def drop_shared_lines(docs: DataFrame, documents: int = 10, least_chars: int = 1, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, n_lines, n_dropped, kept) of every row; ``kept`` is the text that is left."""
    session(docs.sparkSession)
    shared = stored(shared_lines(docs, documents, least_chars, text_col), "shared-lines")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Rows with equal id and text lose the same lines, so both together name a row.
    rows = rows.select(F.struct("id", digest("text").alias("digest")).alias("row"), "text")
    lines = rows.select("row", F.posexplode(line_texts(F.col("text"))).alias("position", "line"))
    # A line that a large share of the rows has is split at run time, as both sides are plain scans.
    dropped = (lines.select("row", "position", digest("line").alias("digest")).join(shared, "digest", "left_semi")
               .groupBy("row").agg(F.sort_array(F.collect_set("position")).alias("dropped")))
    none = F.array().cast("array<int>")
    found = rows.join(dropped, "row", "left").select("row", F.split("text", "\n", -1).alias("lines"), F.coalesce("dropped", none).alias("dropped"))
    return without_positions(found).select("row.id", F.size("lines").cast("long").alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"), "kept")
