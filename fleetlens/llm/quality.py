"""Text quality by compression against two dictionaries.

One Zstandard dictionary is built from text labelled good, one from text
labelled bad.  A text that reads like good text compresses better with the
first.  The difference of the two compressed sizes, relative to the larger,
and the compressed size relative to the text give a calibrated probability.
Texts are compressed in blocks, so the dictionaries matter throughout long
texts, and every text is read whole.

A null text counts as empty and gets a score like any other.  Labels that are
null, or of rows without text, are not learnt from.  Without labels of both
kinds every score is the known share of good rows, or 0.5.  Repeated rows get
equal scores; columns other than the id and the text are ignored.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import session, stored, worker_cache

BLOCK = 2048
DICTIONARY = 64 << 10
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary),
                                    write_content_size=False, write_dict_id=False)


def features(text: str | None, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> list[float]:
    """The normalised size difference and the logarithm of the compression ratio, with their squares and product."""
    data = (text or "").encode()
    blocks = [data[a:b] for a, b in pairwise([*range(0, len(data), BLOCK), len(data)])] or [b""]
    by_good = sum(len(good.compress(b)) for b in blocks)
    by_bad = sum(len(bad.compress(b)) for b in blocks)
    gain = (by_bad - by_good) / max(by_good, by_bad)
    ratio = math.log(by_good / max(len(data), 1))
    return [1.0, gain, ratio, gain * gain, ratio * ratio, gain * ratio]


def _sample_blocks(texts: list[str], each: int = 4) -> list[bytes]:
    """At most ``each`` blocks of a text, spread over it, so no long text dominates."""
    out = []
    for text in texts:
        data = text.encode()
        step = max(BLOCK, len(data) // each + 1)
        out += [data[i:i + BLOCK] for i in range(0, len(data), step)]
    return out


def _logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray, rounds: int = 30) -> np.ndarray:
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        grad = x.T @ (w * (y - p)) - 1e-3 * beta
        beta = beta + np.linalg.solve((x * (w * p * (1 - p) + 1e-9)[:, None]).T @ x + 1e-3 * np.eye(len(beta)), grad)
    return beta


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 3000, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality") -> QualityModel:
    """Learn from ``docs`` with a label 0 or 1 in ``labels``.

    The model needs few examples: it is fitted on at most ``per_class`` labelled
    rows of each class, picked by a hash of their id.  Half of them build the
    dictionaries, the others calibrate the score.  Rows that repeat an id count once.
    """
    spark = session(docs.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    known = known.where("id is not null and label in (0, 1)")
    totals = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        share = totals.get(1, 0) / max(sum(totals.values()), 1) if totals else 0.5
        return QualityModel(b"", b"", (min(max(share, 0.01), 0.99),))
    order = F.xxhash64("id", F.lit("quality"))
    picked = [known.where(F.col("label") == k).orderBy(order, "id").limit(per_class).collect() for k in (0, 1)]
    # At most 2 * per_class ids, so this side is small whatever the size of the corpus.
    chosen = spark.createDataFrame([tuple(r) for rows in picked for r in rows], known.schema).distinct()
    rows = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
                  .join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text"))
                  .select("text", "label", (order % 2 == 0).alias("build")), "quality-sample")
    blocks = {k: [] for k in (0, 1)}
    cut = rows.where("build").mapInArrow(_cut, "label int, block binary")
    for r in cut.collect():
        blocks[r.label].append(bytes(r.block))
    good, bad = (_dictionary(sorted(blocks[k])) for k in (1, 0))
    found = rows.where("not build").mapInArrow(_features_of(good, bad), "label int, x array<double>").collect()
    if len({r.label for r in found}) < 2:
        return QualityModel(good, bad, (0.0, 10.0, 0.0, 0.0, 0.0, 0.0))
    x, y = np.array([r.x for r in found]), np.array([r.label for r in found])
    mean = {k: totals[k] / max((y == k).sum(), 1) for k in (0, 1)}  # back to the true share of each class
    w = np.where(y == 1, mean[1], mean[0])
    return QualityModel(good, bad, tuple(_logistic(x, y, w / w.mean())))


def _dictionary(blocks: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples to rank their segments: the newest text itself serves
        return b"".join(blocks)[-DICTIONARY:] or b"\n" * 8


def _cut(batches):
    for batch in batches:
        labels, out = [], []
        for text, label in zip(batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True):
            own = _sample_blocks([text])
            out += own
            labels += [label] * len(own)
        yield pa.record_batch([pa.array(labels, pa.int32()), pa.array(out, pa.binary())], ["label", "block"])


def _features_of(good: bytes, bad: bytes):
    def run(batches):
        g, b = _compressor(good), _compressor(bad)
        for batch in batches:
            x = [features(t, g, b) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["label"], pa.array(x, pa.list_(pa.float64()))], ["label", "x"])

    return run


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row; score is the probability that a text is good."""
    session(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    if len(model.weights) == 1:
        return rows.select("id", F.lit(model.weights[0]).alias("score"))
    weights = np.array(model.weights)

    def run(batches):
        good, bad = worker_cache(f"quality-{hash(model)}", lambda: (_compressor(model.good), _compressor(model.bad)))
        for batch in batches:
            x = np.array([features(t, good, bad) for t in batch["text"].to_pylist()]).reshape(-1, len(weights))
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            yield pa.record_batch([batch["id"], pa.array(p)], ["id", "score"])

    return rows.mapInArrow(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double")
