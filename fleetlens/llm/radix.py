"""Distributed radix sort: the place of every row in the order of integer keys.

The keys are read digit by digit, the least significant first.  Each pass is a
stable counting sort over all rows: every block of rows counts its digits, the
running totals over digits and blocks say where the rows of a block go, and each
row moves there.  After the last pass a row's place is its final rank.

A block holds a bounded number of rows, whatever the keys, so equal keys never
gather in one task.  The driver sees one count per value of a digit.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import stored


def _passes(tops: list[int], bits: int) -> list[tuple[int, int, int]]:
    """(key, shift, bits) of every pass; keys come with the most significant first.
    A key that is 0 everywhere needs none, but rows need one pass to get places."""
    out = []
    for key in reversed(range(len(tops))):
        if width := tops[key].bit_length():
            each = math.ceil(width / math.ceil(width / bits))
            out += [(key, shift, each) for shift in range(0, width, each)]
    return out or [(0, 0, 1)]


def sorted_places(rows: DataFrame, keys: list[str], bits: int = 12, block_rows: int = 1 << 20) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in ascending order of ``keys``:
    integer columns without nulls or negative values.  Rows with equal keys get
    places next to each other."""
    count, *tops = rows.agg(F.count("*"), *[F.max(k) for k in keys]).first()
    if not count:
        return rows.withColumn("place", F.lit(0).cast("long"))
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = min(block_rows, math.ceil(count / partitions))
    blocks = math.ceil(count / size)
    schema = rows.schema.add("place", "long")
    # Any order will do to begin with, so rows are dealt out evenly.
    placed = stored(rows.withColumn("place", F.lit(0).cast("long"))
                    .withColumn("block", F.pmod(F.monotonically_increasing_id(), F.lit(blocks))), "sort-0")
    for n, (key, shift, width) in enumerate(_passes(tops, bits)):
        digit = F.shiftright(keys[key], shift).bitwiseAND((1 << width) - 1).alias("digit")
        counts = stored(placed.groupBy("block", digit).agg(F.count("*").alias("n")), "digit-counts")
        earlier = F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")
        totals = np.zeros((1 << width) + 1, np.int64)
        for r in counts.groupBy("digit").agg(F.sum("n").alias("n")).collect():
            totals[r.digit + 1] = r.n
        move = _mover(keys[key], shift, np.cumsum(totals), first=n == 0)
        moved = (placed.groupBy("block").cogroup(counts.select("block", "digit", earlier.alias("earlier")).groupBy("block"))
                 .applyInArrow(move, schema))
        placed = stored(moved.withColumn("block", F.floor(F.col("place") / size)), f"sort-{n + 1}")
    return placed.drop("block")


def _mover(key: str, shift: int, starts: np.ndarray, first: bool):
    """One block's part of a pass: every row's place after it."""

    def move(rows: pa.Table, earlier: pa.Table) -> pa.Table:
        rows = rows.drop_columns("block").combine_chunks()
        if not first:
            place = rows["place"].to_numpy()
            order = np.empty(len(rows), np.int64)
            order[place - place.min()] = np.arange(len(rows))
            rows = rows.take(pa.array(order))
        digits = (rows[key].to_numpy() >> shift & len(starts) - 2).astype(np.uint16)
        next_place = starts[:-1].copy()
        next_place[earlier["digit"].to_numpy()] += earlier["earlier"].to_numpy()
        sizes = np.bincount(digits, minlength=len(next_place))
        order = np.argsort(digits, kind="stable")  # of 16-bit numbers: a counting sort
        place = np.empty(len(rows), np.int64)
        place[order] = np.arange(len(rows)) + np.repeat(next_place - (np.cumsum(sizes) - sizes), sizes)
        return rows.set_column(rows.schema.get_field_index("place"), "place", pa.array(place))

    return move
