"""Importance resampling, line removal and lexical search against plain versions
of themselves.  All texts are made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import importance, lexical, line_dedup
from fleetlens.llm.radix import sorted_places
from fleetlens.llm.words import word_lists

SCHEMA = "doc_id bigint, text string, item_id string, rank string, digest string, place bigint"
LINES = ["Menu", " menu\t", "Read more", "Imprint", "", "\x0b", "über uns", "ÜBER uns"]


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


@pytest.fixture(scope="module")
def rows():
    """Null, empty, short and long texts, shared lines, ties and repeated rows; extra columns with clashing names."""
    rnd = random.Random(11)
    vocabulary = [f"{a}{b}" for a in ("ra", "É", "lo", "7", "ti") for b in ("n", "ße", "st", "", "mo")]
    line = lambda n: " ".join(rnd.choice(vocabulary) for _ in range(n)).capitalize() + rnd.choice([".", "", "! "])
    texts = [None, "", "\n", "...", "one", "two words", "\n\n\nMenu\n", line(30000) + "\nMenu",
             *("\n".join(line(rnd.randint(1, 30)) if rnd.random() < 0.7 else rnd.choice(LINES) for _ in range(rnd.randint(1, 9)))
               for _ in range(120))]
    out = [(i * 7 - 20, t, "x", "y", "z", 3) for i, t in enumerate(texts)]
    return [*out, out[-1], out[-1], (None, out[-2][1], None, None, None, None), (None, out[-2][1], None, None, None, None), (2**63 - 1, line(40), None, None, None, 1),
            (-2**63, line(40), None, None, None, 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_words_do_not_depend_on_where_a_long_text_is_cut():
    text = "Añb c1--d " * 50
    assert [w.decode() for part in word_lists(text, at_once=7) for w in part] == words_of(text)
    assert sorted(np.concatenate(list(importance.features(text)))) == sorted(runs(text))


def runs(text):
    words = words_of(text)
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_importance_resampling_equals_a_plain_version(spark, rows, docs):
    target = ["Ran lost timo", "tist 7n " * 9, None, ""]
    s, t = Counter(f for r in rows for f in runs(r[1])), Counter(f for x in target for f in runs(x))
    total, asked = sum(s.values()), sum(t.values())
    want = []
    for doc_id, text, *_ in rows:
        found = runs(text)
        weight = sum(math.floor(1000 * math.log((t[f] + 1) * (total + 10000) / ((s[f] + 1) * (asked + 10000)))) for f in found)
        h = int(sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want.append([doc_id, len(found), weight, score, None, len(words_of(text))])
    able = sorted((w for w in want if w[5] >= 20), key=lambda w: (-w[3], w[0] is None, w[0] or 0))
    for rank, w in enumerate(able[:30 * len(able) // 100], 1):
        w[4] = rank
    found = importance.resample(docs, spark.createDataFrame([(x,) for x in target], "text string"), percent=30)
    assert found.columns == ["id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted((tuple(w[:5]) for w in want), key=str)


def test_radix_sort_gives_every_place_once(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice([0, 5, 1 << 40]), rnd.randrange(3000), i) for i in range(2000)]
    table = spark.createDataFrame(rows, "a bigint, b bigint, row bigint")
    placed = sorted(sorted_places(table, ["a", "b"], bits=5, block_rows=100).collect(), key=lambda r: r.place)
    assert [r.place for r in placed] == list(range(2000)) and {r.row for r in placed} == set(range(2000))
    assert [(r.a, r.b) for r in placed] == sorted((a, b) for a, b, _ in rows)


@pytest.mark.parametrize("least", [0, 1, 5])
def test_shared_lines_equal_a_plain_version(rows, docs, least):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    counts = Counter(k for r in rows for k in {key(x) for x in (r[1] or "").split("\n")})
    gone = {k for k, n in counts.items() if n >= 10 and len(k) >= least}
    assert len(gone) > 1
    want = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) not in gone]
        want.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    found = line_dedup.drop_shared_lines(docs, least_chars=least)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def ranked(rows, items, k):
    counts = [(r[0], Counter(words_of(r[1]))) for r in rows]
    counts = [(i, c, c.total()) for i, c in counts if c]
    n, total = len(counts), sum(c[2] for c in counts)
    df = Counter(t for _, c, _ in counts for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
    for item_id, text in items:
        scored = []
        for doc_id, c, size in counts:
            m = 75 + 25 * size * n // total
            score = sum(weight(t) * (1000000000 * c[t] // (1000 * c[t] + 12 * m)) for t in words_of(text) if c[t])
            if doc_id is not None and score > 0:
                scored.append((-score, doc_id))
        yield from ((item_id, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1))


@pytest.mark.parametrize("batch_chars", [1 << 19, 60])
def test_lexical_search_equals_all_scores(spark, rows, docs, batch_chars):
    items = [(1, "Ran É7, lost"), (2, None), (3, "?!"), (4, "menu " * 30 + "tin"), (5, "unheard of"), (None, "two WORDS lon"), (1, "Ran É7, lost"), (6, rows[40][1])]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = lexical.search(docs, table, k=7, leaf=4, batch_chars=batch_chars)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(ranked(rows, items, 7), key=str)


def test_most_pairs_are_skipped():
    rng = np.random.default_rng(4)
    counts = rng.integers(0, 40, (2000, 30)) * (rng.random((2000, 30)) < 0.1)
    sparse = lambda m: lexical.Rows((m > 0).sum(1), np.nonzero(m)[1], m[m > 0])
    asked = counts[:6]
    node = lambda m, leaf: lexical.Node(sparse(m), np.arange(len(m)), np.ones(30, np.int64), leaf)
    search, scored = lexical.Search(node(asked, 2), 3, np.ones(6, np.int64), 30), []
    plain = search.score
    search.score = lambda item, doc, ids: (scored.append(len(item.numbers) * len(doc.numbers)), plain(item, doc, ids))
    search.visit(search.items, node(counts, 16), np.arange(2000))
    products = asked @ counts.T
    assert [x.tolist() for x in search.ids] == [sorted(range(2000), key=lambda d: (-p[d], d))[:3] for p in products]
    assert sum(scored) < 0.5 * products.size


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = none.select(F.col("doc_id").alias("item_id"), "text")
    results = [importance.resample(none, none), line_dedup.drop_shared_lines(none), lexical.search(none, items)]
    some = spark.createDataFrame([(1, "a b"), (2, None)], "item_id bigint, text string")
    results += [lexical.search(none, some), lexical.search(some.withColumnRenamed("item_id", "doc_id"), items)]
    assert [r.count() for r in results] == [0] * len(results)
