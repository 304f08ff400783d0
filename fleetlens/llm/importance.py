"""Importance resampling: draw the documents that look most like a target set.

Every run of one to three words is a feature, hashed to one of a fixed number of
buckets.  A bucket's gain is the logarithm of how much more often the target has
it than the corpus; a document's weight is the sum of its gains.  Noise from a
Gumbel distribution, seeded by the document's id, turns the highest weights into a
draw without replacement in proportion to them.  The draw needs the ranks of all
documents, which a distributed radix sort gives.

A null or empty text has no feature and weight 0; documents with too few words
are scored but never drawn.  Ties go to the smaller id; rows with a null id come
last among them, and their noise is that of an empty id.  Repeated rows are drawn
separately.  An empty table gives an empty result, and an empty target
set prefers rare features.  Columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import session, stored
from .radix import sorted_places
from .words import word_lists

BUCKETS = 10_000
RUN = 3


def features(text: str | None, buckets: int = BUCKETS) -> Iterator[np.ndarray]:
    """The buckets of all runs of one to three words, repeats included."""
    before: list[bytes] = []
    for words in word_lists(text):
        old, words = len(before), before + words
        spaced = [b" " + w for w in words]
        hashes = list(map(crc32, words))
        found = hashes[old:]
        for length in range(1, RUN):  # each run goes on from the checksum of the one a word shorter
            hashes = list(map(crc32, spaced[length:], hashes))
            found += hashes[max(0, old - length):]
        yield np.array(found, np.uint32) % buckets
        before = words[1 - RUN:]


def bucket_counts(docs: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often each bucket occurs in all texts."""

    def run(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            found = [part for text in batch["text"].to_pylist() for part in features(text, buckets)]
            if found:
                total += np.bincount(np.concatenate(found), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = docs.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for r in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[r.bucket] = r.n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n))))
                     for a, b in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def noise(doc_id, seed: int) -> int:
    """A thousandfold Gumbel variate that depends on the id alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight, score) of every row."""

    def run(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                n = weight = 0
                for part in features(text, len(gain)):
                    n += len(part)
                    weight += int(gain[part].sum())
                # A text of w words has w + (w - 1) + (w - 2) runs.
                words = n // RUN + 1 if n >= RUN else (n + 1) // 2
                rows.append((words, n, weight, weight + noise(doc_id, seed)))
            yield pa.record_batch([batch["id"], *(pa.array([r[c] for r in rows], pa.int64()) for c in range(4))],
                                  ["id", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, n_features long, weight long, score long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; ``rank`` is null
    for those not drawn.  ``percent`` of the documents with at least
    ``least_words`` words are drawn.  Ids must be integers."""
    session(docs.sparkSession)
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    rows = stored(scored(docs, gain, seed, id_col, text_col), "importance")
    able = rows.where(F.col("n_words") >= least_words)
    count, top, low, high = able.agg(F.count("*"), F.max("score"), F.min("id"), F.max("id")).first()
    low, high = (low or 0) >> 32, (high or 0) >> 32
    # Ids are two keys, as the distance between two of them may pass 63 bits.
    keys = {"_score": F.lit(top or 0) - F.col("score"), "_upper": F.coalesce(F.shiftright("id", 32) - low, F.lit(high - low + 1)),
            "_lower": F.coalesce(F.col("id").bitwiseAND(F.lit(0xFFFFFFFF)), F.lit(0))}
    ranked = sorted_places(able.withColumns(keys), list(keys))
    rank = F.when(F.col("place") < percent * count // 100, F.col("place") + 1)
    out = ["id", "n_features", "weight", "score"]
    rest = rows.where(F.col("n_words") < least_words)
    return ranked.select(*out, rank.alias("rank")).unionByName(rest.select(*out, F.lit(None).cast("long").alias("rank")))
