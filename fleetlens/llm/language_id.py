"""Language identification with a small convolutional network over bytes.

Bytes are embedded, filters of several widths slide over a window of fixed
length, each filter keeps its highest response and a softmax turns the
responses into languages.  The network is trained in NumPy on labelled text.
A text of any length is cut into windows that cover all of it; the score is the
mean probability over its bytes.

A text that is null, empty or without any letter is ``und`` with score 0.  So
is every text when no language can be learnt.  Repeated rows get equal results;
columns other than the id and the text are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import session, stored, worker_cache

UNKNOWN = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
LETTER = regex.compile(r"\p{L}")


@dataclass(frozen=True)
class LanguageModel:
    """``filters[w]`` has the shape (w, 256, FILTERS): the response of each
    filter to each byte at each of its places, embedding included."""

    languages: tuple[str, ...]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def windows(data: bytes) -> np.ndarray:
    """All of ``data`` in rows of WINDOW bytes; the last row is filled with zeros."""
    rows = max(1, -(-len(data) // WINDOW))
    x = np.zeros(rows * WINDOW, np.uint8)
    x[:len(data)] = np.frombuffer(data, np.uint8)
    return x.reshape(rows, WINDOW)


def train(x: np.ndarray, y: np.ndarray, languages: tuple[str, ...], steps: int = 700, batch: int = 96,
          rate: float = 0.004, seed: int = 7) -> LanguageModel:
    """Adam on the cross-entropy; the gradient of a filter flows only through
    the place of its highest response."""
    rng = np.random.default_rng(seed)
    p = {"e": rng.normal(0, 0.5, (256, EMBEDDING)), "o": rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))),
         "b": np.zeros(FILTERS * len(WIDTHS)), "c": np.zeros(len(languages))}
    p |= {w: rng.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS)) for w in WIDTHS}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    p["e"][0] = 0
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, steps + 1):
        i = rng.integers(0, len(x), batch)
        xb, yb = x[i], y[i]
        grad = {k: np.zeros_like(v) for k, v in p.items()}
        pooled, patches = [], []
        for w in WIDTHS:
            places = np.lib.stride_tricks.sliding_window_view(xb, w, axis=1)
            seen = p["e"][places].reshape(batch, -1, w * EMBEDDING)
            z = seen @ p[w]
            at = z.argmax(1)
            pooled.append(np.take_along_axis(z, at[:, None], 1)[:, 0])
            patches.append((places[np.arange(batch)[:, None], at], seen[np.arange(batch)[:, None], at]))
        h = np.concatenate(pooled, 1) + p["b"]
        active = np.maximum(h, 0)
        logit = active @ p["o"] + p["c"]
        q = np.exp(logit - logit.max(1, keepdims=True))
        q /= q.sum(1, keepdims=True)
        q[np.arange(batch), yb] -= 1
        q /= batch
        grad["o"], grad["c"] = active.T @ q, q.sum(0)
        gh = (q @ p["o"].T) * (h > 0)
        grad["b"] = gh.sum(0)
        for k, w in enumerate(WIDTHS):
            g = gh[:, k * FILTERS:(k + 1) * FILTERS]
            places, seen = patches[k]
            grad[w] = np.einsum("bf,bfd->df", g, seen)
            ge = np.einsum("bf,df->bfd", g, p[w]).reshape(-1, EMBEDDING)
            np.add.at(grad["e"], places.reshape(-1), ge)
        grad["e"][0] = 0
        now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for k in p:
            first[k] += 0.1 * (grad[k] - first[k])
            second[k] += 0.01 * (grad[k] ** 2 - second[k])
            p[k] -= now * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-7)
    merged = {w: np.einsum("be,wef->wbf", p["e"], p[w].reshape(w, EMBEDDING, FILTERS)) for w in WIDTHS}
    return LanguageModel(languages, merged, p["b"], p["o"], p["c"])


class Predictor:
    """The trained network with the responses to two neighbouring bytes summed
    beforehand, so a filter of width 4 costs two table rows a byte."""

    def __init__(self, model: LanguageModel):
        self.model, self.tables = model, {}
        for w, f in model.filters.items():
            pairs = [(f[j][:, None] + f[j + 1][None]).reshape(1 << 16, -1) for j in range(0, w - 1, 2)]
            self.tables[w] = [np.ascontiguousarray(t, np.float32) for t in (*pairs, *([f[-1]] if w % 2 else []))]

    def probabilities(self, x: np.ndarray, at_once: int = 128) -> np.ndarray:
        """Of each language (columns) for each window (rows)."""
        parts = []
        for i in range(0, len(x), at_once):
            one = x[i:i + at_once]
            two = one[:, :-1].astype(np.uint16) << 8 | one[:, 1:]
            pooled = []
            for w, tables in self.tables.items():
                n = WINDOW - w + 1
                z = tables[0].take(two[:, :n], 0)
                for j, t in enumerate(tables[1:], 1):
                    z += t.take((two if len(t) > 256 else one)[:, 2 * j:2 * j + n], 0)
                pooled.append(z.max(1))
            h = np.maximum(np.concatenate(pooled, 1) + self.model.bias, 0) @ self.model.out + self.model.out_bias
            q = np.exp(h - h.max(1, keepdims=True))
            parts.append(q / q.sum(1, keepdims=True))
        return np.concatenate(parts)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score of each text."""
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        out = [(UNKNOWN, 0.0)] * len(texts)
        if not known or not self.model.languages:
            return out
        data = [texts[i].encode() for i in known]
        rows = [windows(d) for d in data]
        q = self.probabilities(np.concatenate(rows))
        starts = np.cumsum([0, *map(len, rows)])
        weight = np.full(len(q), WINDOW, np.float64)
        weight[starts[1:] - 1] = [len(d) - WINDOW * (len(r) - 1) for d, r in zip(data, rows, strict=True)]
        mean = np.add.reduceat(q * weight[:, None], starts[:-1]) / np.array([len(d) for d in data])[:, None]
        for i, k, s in zip(known, mean.argmax(1), mean.max(1), strict=True):
            out[i] = (self.model.languages[k], float(min(s, 1.0)))
        return out


def _training_windows(batches):
    """At most 3 windows of a text, spread over it."""
    for batch in batches:
        langs, cut = [], []
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            x = windows(text.encode())
            if not LETTER.search(text):
                continue
            x = x[np.unique(np.linspace(0, len(x) - 1, 3).astype(int))]
            cut += [r.tobytes() for r in x]
            langs += [lang] * len(x)
        yield pa.record_batch([pa.array(langs, pa.string()), pa.array(cut, pa.binary())], ["lang", "bytes"])


def fit(docs: DataFrame, per_language: int = 1500, id_col: str = "doc_id", text_col: str = "text",
        lang_col: str = "lang") -> LanguageModel:
    """Learn from the rows of ``docs`` with a language.  The network needs few
    examples: at most ``per_language`` rows of each language are used, picked
    by a hash of their id; ``steps`` of training do not grow with the corpus.
    Rows that repeat an id count once."""
    spark = session(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where("id is not null and lang is not null and text is not null")
    draw = F.xxhash64("id", F.lit("language"))
    # Only the lowest hashes are ranked, about twice as many as are used, so a language of any size is a small group.
    sizes = stored(rows.groupBy("lang").agg(F.approx_count_distinct("id").alias("size")), "language-sizes")
    low = rows.select("id", "lang").join(sizes, "lang").where((draw / F.lit(2.0 ** 64) + 0.5) * F.col("size") <= 2 * per_language)
    order = Window.partitionBy("lang").orderBy(draw, "id")
    ids = low.select("id", "lang").distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    ids = ids.select("id", "lang").collect()  # at most per_language of each language
    if not ids:
        return LanguageModel((), {}, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    chosen = spark.createDataFrame([tuple(r) for r in ids], ids_schema(docs, id_col))
    sample = stored(rows.join(F.broadcast(chosen), ["id", "lang"]).groupBy("id", "lang").agg(F.min("text").alias("text")), "language-sample")
    found = sorted((r.lang, bytes(r.bytes)) for r in sample.mapInArrow(_training_windows, "lang string, bytes binary").collect())
    if not found:
        return LanguageModel((), {}, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    languages = tuple(sorted({lang for lang, _ in found}))
    x = np.frombuffer(b"".join(b for _, b in found), np.uint8).reshape(-1, WINDOW)
    return train(x, np.array([languages.index(lang) for lang, _ in found]), languages)


def ids_schema(docs: DataFrame, id_col: str) -> str:
    return f"id {docs.schema[id_col].dataType.simpleString()}, lang string"


def predict(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
            keep: bool = False) -> DataFrame:
    """(id, lang_pred, score) of every row; with ``keep`` (row, lang_pred,
    score), where ``row`` is a struct of all columns of ``docs``."""
    session(docs.sparkSession)
    name = "row" if keep else "id"
    first = F.struct("*").alias("row") if keep else F.col(id_col).alias("id")
    rows = docs.select(first, F.col(text_col).alias("text_to_read"))
    key = f"language-{hash((model.languages, model.out.tobytes()))}"

    def run(batches):
        predictor = worker_cache(key, lambda: Predictor(model))
        for batch in batches:
            found = predictor.predict(batch["text_to_read"].to_pylist())
            yield pa.record_batch([batch[name], pa.array([x for x, _ in found], pa.string()),
                                   pa.array([s for _, s in found], pa.float64())], [name, "lang_pred", "score"])

    return rows.mapInArrow(run, f"{name} {rows.schema[name].dataType.simpleString()}, lang_pred string, score double")
