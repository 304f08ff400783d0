"""Scores, networks and copy counts against plain versions written out step by
step.  All rows are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from fleetlens.llm import language_id, mixing, quality


def test_copies_equal_a_plain_poisson_inversion(spark):
    """Rates below and above the mean of one part; a source without a weight goes."""
    size = {"rare": 40, "plain": 900, "none": 60}
    docs = spark.createDataFrame([(i, f"text {i:04d}", s) for i, s in enumerate(s for s, n in size.items() for _ in range(n))],
                                 "doc_id long, text string, source string")
    weights = {"rare": 3.0, "plain": 1.0}
    rate = {s: weights.get(s, 0.0) / 4 * 1000 / n for s, n in size.items()}
    assert rate["rare"] > 2 * mixing.PART_MEAN and rate["plain"] < 1

    def inverse(mean, u):
        k, p = 0, math.exp(-mean)
        below = p
        while below < u:
            k += 1
            p *= mean / k
            below += p
        return k

    parts = {s: max(1, math.ceil(r / mixing.PART_MEAN)) for s, r in rate.items()}
    key = F.xxhash64(F.lit(42), "doc_id", "text")
    hashes = docs.select("doc_id", "source", F.transform(F.sequence(F.lit(1), F.lit(max(parts.values()))), lambda p: F.xxhash64(key, p)).alias("h"))
    want = {}
    for r in hashes.collect():
        uniform = [((h & (2**53 - 1)) + 0.5) / 2**53 for h in r.h[:parts[r.source]]]
        want[r.doc_id] = sum(inverse(rate[r.source] / parts[r.source], u) for u in uniform)
    mixed = mixing.mix(docs, weights).collect()
    assert Counter(r.doc_id for r in mixed) == +Counter(want)
    assert all(sorted(r.copy for r in mixed if r.doc_id == d) == list(range(1, n + 1)) for d, n in want.items() if d < 60)


def test_network_equals_a_direct_convolution():
    rng = np.random.default_rng(3)
    words = {"a": "der die und nicht ist", "b": "the and not is of", "c": "что это не и на"}
    texts = {k: " ".join(random.Random(k).choices(v.split(), k=400)) for k, v in words.items()}
    x = np.concatenate([language_id.windows(t.encode()) for t in texts.values()])
    y = np.concatenate([[i] * len(language_id.windows(t.encode())) for i, t in enumerate(texts.values())])
    model = language_id.train(x, y, tuple(texts), steps=60)

    def plain(window):
        pooled = []
        for width, f in model.filters.items():
            responses = [sum(f[j, window[at + j]].astype(float) for j in range(width)) for at in range(len(window) - width + 1)]
            pooled += list(np.max(responses, axis=0))
        hidden = np.maximum(np.array(pooled) + model.bias, 0)
        e = np.exp(hidden @ model.out + model.out_bias)
        return e / e.sum()

    odd = np.concatenate([x[:3], rng.integers(0, 256, (3, language_id.WINDOW), dtype=np.uint8), np.zeros((1, language_id.WINDOW), np.uint8)])
    predictor = language_id.Predictor(model)
    assert np.allclose(predictor.probabilities(odd, at_once=2), [plain(w) for w in odd], atol=1e-4)

    for text in [texts["a"][:700], texts["b"][:256], "ist", "z" * 513, texts["c"][:300]]:
        data = text.encode()
        cut = [data[i:i + language_id.WINDOW] for i in range(0, len(data), language_id.WINDOW)]
        mean = sum(len(c) * plain(c.ljust(language_id.WINDOW, b"\0")) for c in cut) / len(data)
        lang, score = predictor.predict([None, text])[1]
        assert lang == model.languages[int(mean.argmax())] and score == pytest.approx(mean.max(), abs=1e-4)


def test_quality_equals_plain_compression_calls(spark):
    rnd = random.Random(5)
    good, bad = ("the careful reader finds a clear answer in this chapter".split(), "click win $$$ free !!! now http spam 777".split())
    text = lambda words, n: " ".join(rnd.choices(words, k=n))
    rows = [(i, text(good if i % 2 else bad, rnd.randrange(5, 900))) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (902, "é" * 3000)], "doc_id long, text string")
    model = quality.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(150)], "doc_id long, quality int"))

    def size(data, dictionary):
        to_bytes = zstandard.ZstdCompressor(level=quality.LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary),
                                            write_content_size=False, write_dict_id=False).compress
        return sum(len(to_bytes(data[i:i + quality.BLOCK])) for i in range(0, max(len(data), 1), quality.BLOCK))

    found = {r.id: r.score for r in quality.score(docs, model).collect()}
    for r in docs.collect():
        data = (r.text or "").encode()
        a, b = size(data, model.good), size(data, model.bad)
        gain, ratio = (b - a) / max(a, b), math.log(a / max(len(data), 1))
        z = np.dot(model.weights, [1, gain, ratio, gain ** 2, ratio ** 2, gain * ratio])
        assert found[r.doc_id] == pytest.approx(1 / (1 + math.exp(-min(max(z, -30), 30))), abs=1e-9)
    assert min(found[i] for i in range(151, 200, 2)) > max(found[i] for i in range(150, 200, 2))
