"""Each corpus operator against a plain version of itself, an exact round trip
or held-out rows.  All texts are made up for the tests."""

import hashlib
import os
import random
import re
import zlib
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import (bpe, exact_dedup, language_id, mixing, near_duplicates, quality, suffix_dedup, token_codes,
                           topk, warc)
from fleetlens.llm.components import components
from fleetlens.llm.pieces import PATTERN

SCHEMA = "doc_id bigint, text string, lang string, source string, digest string, row bigint"
WORDS = {"en": "the house stands near a river and people walk there every day with their dogs".split(),
         "de": "das haus steht an einem fluss und die leute gehen dort jeden tag mit ihren hunden".split()}


def sentence(rnd, lang="en", n=60):
    return " ".join(rnd.choice(WORDS[lang]) + rnd.choice(["", "", "s", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Ordinary, null, empty, short and long texts, copies, ties and repeated rows; extra columns with clashing names."""
    rnd = random.Random(5)
    base = sentence(rnd, n=90)
    texts = [base, base.upper(), base + " end", "start " + base, None, "", "  \n", "one two", "ONE two", "1234 !!", "é😀'll don't",
             sentence(rnd, n=9000), *(sentence(rnd, lang) for lang in ("en", "de") for _ in range(12))]
    out = [(i, t, "de" if i > 23 else "en", "abc"[i % 3] if i % 7 else None, "x", 7) for i, t in enumerate(texts)]
    return [*out, out[-1], (None, base, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies(spark, rows, docs):
    lower = lambda t: "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
    groups = {}
    for r in rows:
        groups.setdefault(lower(r[1]), []).append(r[0])
    index = exact_dedup.new_index(docs)
    found = sorted((r.id if r.id is not None else -1, r.keep_id, r.group_size, bytes(r.digest)) for r in index.add(docs).collect())
    want = sorted((r[0] if r[0] is not None else -1, max(i for i in groups[lower(r[1])] if i is not None), len(groups[lower(r[1])]),
                   hashlib.sha256(lower(r[1]).encode()).digest()) for r in rows)
    assert found == want
    assert exact_dedup.drop_copies(docs).count() == len(groups)
    later = index.add(docs.withColumn("doc_id", F.col("doc_id") + 1000))
    assert later.where("kept").count() == 0 and index.table().count() == len(groups)


def test_mixing_meets_its_rates_and_repeats_itself(spark, docs):
    many = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"),
                                    F.when(F.col("id") % 10 < 8, "big").when(F.col("id") % 10 < 9, "small").alias("source"))
    mixed = mixing.mix(many, {"big": 1.0, "small": 3.0})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"big", "small"} and abs(counts["small"] / 4500 - 1) < 0.1 and abs(counts["big"] / 1500 - 1) < 0.1
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(many, {"big": 1.0, "small": 3.0}).collect()))
    assert mixing.mix(docs, copy_col=None).columns == docs.columns


def test_near_duplicates_equal_all_pairs(docs, rows):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets, root = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if x == old else x for x in root]
    want = []
    for i, r in enumerate(rows):
        ids = [s[0] for s, x in zip(rows, root, strict=True) if x == root[i] and s[0] is not None]
        want.append((r[0], len(sets[i]), min(ids, default=None)))
    found = [tuple(r) for r in near_duplicates.near_duplicates(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_one_near_duplicate_stays_where_ids_repeat(spark):
    rnd = random.Random(4)
    a, b, c, d = (sentence(rnd, n=90) for _ in range(4))
    rows = [(1, a), (2, a + " end"), (2, b), (3, c), (3, c + " end"), (4, d), (4, d), (None, d + " end"), (5, ""), (5, ""), (6, None)]
    found = near_duplicates.keep_one(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id, (r.text or "")[:50]) for r in found) == sorted(
        [(1, a[:50]), (2, b[:50]), (3, c[:50]), (4, d[:50]), (5, ""), (5, ""), (6, "")])


def test_a_chain_of_links_has_one_root(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 90)], "a bigint, b bigint")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(41)} | {(100, 90), (90, 90)}


def without_repeats(rows):
    texts = [(r[1] or "").encode() for r in rows]
    seen = {}
    for t in texts:
        for i in range(len(t) - 199):
            seen[t[i:i + 200]] = seen.get(t[i:i + 200], 0) + 1
    want = []
    for r, t in zip(rows, texts, strict=True):
        gone = set()
        for i in range(len(t) - 199):
            if seen[t[i:i + 200]] > 1:
                gone.update(range(i, i + 200))
        want.append((r[0], len(t), bytes(c for i, c in enumerate(t) if i not in gone)))
    return want


def test_repeated_passages_equal_all_strings(docs, rows):
    want = without_repeats(rows)
    found = [(r.id, r.n_bytes, bytes(r.kept)) for r in suffix_dedup.remove_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_a_passage_with_very_many_surroundings_is_not_one_group(spark, monkeypatch):
    rnd = random.Random(8)
    footer, compare, most = sentence(rnd, n=70), suffix_dedup.equal_strings, suffix_dedup.GROUP

    def bounded(parts, at, length):
        assert len(parts) <= most
        return compare(parts, at, length)

    monkeypatch.setattr(suffix_dedup, "equal_strings", bounded)
    # Some surroundings are partly alike: they share the last words before the footer.
    ends = [sentence(rnd, n=8) for _ in range(300)]
    rows = [(i, f"{sentence(rnd, n=40)} {rnd.choice(ends)} {footer} {sentence(rnd, n=40)}") for i in range(most + 300)]
    found = suffix_dedup.remove_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert sorted((r.id, r.n_bytes, bytes(r.kept)) for r in found.collect()) == without_repeats(rows)


def test_token_ids_equal_the_public_library(docs, rows):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.parse_ranks(bpe.read_ranks()), special_tokens={})
    encoded = bpe.encode(docs)
    want = sorted((r[0] or -1, known.encode_ordinary(r[1] or "")) for r in rows)
    assert sorted((r.id or -1, r.ids) for r in encoded.collect()) == want
    assert sorted((r.id or -1, r.text) for r in bpe.decode(encoded).collect()) == sorted((r[0] or -1, r[1] or "") for r in rows)


def test_stream_decoder_waits_for_whole_characters():
    tokens = {i: bytes([i]) for i in range(256)}
    stream, text = bpe.StreamDecoder(tokens), "aé€😀b"
    parts = [stream.feed([b]) for b in text.encode()]
    assert "".join(parts) == text and stream.close() == "" and all(p in ("", *text) for p in parts)


def test_token_files_read_back(docs, rows):
    files = token_codes.write_codes(docs.where("doc_id is not null"), file_tokens=2000)
    found = sorted(token_codes.read_codes(files).collect(), key=lambda r: r.start)
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.parse_ranks(bpe.read_ranks()), special_tokens={})
    start = 0
    for r, (doc_id, text) in zip(found, sorted((r[0], r[1] or "") for r in rows if r[0] is not None), strict=True):
        ids = np.array([*known.encode_ordinary(text), 2], "<u4")
        assert tuple(r) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_any_code_is_read_alone():
    ids = np.random.default_rng(1).integers(0, 1 << 20, 3000)
    ids[::3] %= 200
    codes = token_codes.unpack(b"".join(token_codes.pack(np.array([1]), np.array([len(ids)]), ids)))[2]
    assert [codes[i] for i in range(len(ids))] == ids.tolist() == codes.all().tolist()


def test_top_k_equals_all_products(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-5, 6, (300, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [1, None, 1, 1, 1, 1])]
    table = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = topk.top_k(table, table.where("vec_id % 50 = 0"), k=7, block_rows=64, query_rows=4)
    want = []
    for q in range(0, 300, 50):
        best = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(300) if i != q)[:7]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want


def test_top_k_searches_each_length_of_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = {i: rng.integers(-5, 6, 4 if i % 3 else 7) for i in range(90)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id bigint, vector array<bigint>")
    found = topk.top_k(table, table.where("vec_id < 6"), k=5, block_rows=16, query_rows=2)
    want = []
    for q in range(6):
        best = sorted((-int(v @ vectors[q]), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q]))[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == want


def test_archives_read_back(spark):
    page = "<html>" + "x" * 1200
    rows = [(1, "http://a/1", page), (2, "http://a/\n2", page), (3, None, None), (4, "u", "short"), (5, "u", "short"), (None, "u", page)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), frame_bytes=1000)
    found = {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_archives(index).collect()}
    sha = lambda t: hashlib.sha1(t.encode()).hexdigest()
    assert found == {"1": (1206, sha(page), "revisit", "2"), "2": (1206, sha(page), "response", None), "3": (0, sha(""), "response", None),
                     "4": (5, sha("short"), "response", None), "5": (5, sha("short"), "response", None), None: (1206, sha(page), "revisit", "2")}
    place = index.where("id = '4'").first()
    assert warc.read_record(place.file, place.frame, place.offset, place.length)[1] == b"short"


def test_models_tell_held_out_rows(spark, docs):
    rnd = random.Random(9)
    rows = [(i, sentence(rnd, ("en", "de")[i % 2]) if i % 4 < 2 else sentence(rnd, ("en", "de")[i % 2]).upper() + "!!", ("en", "de")[i % 2], int(i % 4 < 2))
            for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    learn, test = table.where("doc_id < 300"), table.where("doc_id >= 300")
    found = quality.score(test, quality.fit(learn, learn.select("doc_id", "quality"))).join(test.withColumnRenamed("doc_id", "id"), "id")
    assert found.where((F.col("score") >= 0.5).cast("int") == F.col("quality")).count() >= 95
    model = language_id.fit(learn)
    assert language_id.predict(test, model).join(test.withColumnRenamed("doc_id", "id"), "id").where("lang = lang_pred").count() >= 95
    odd = {r.id: (r.lang_pred, r.score) for r in language_id.predict(docs, model).collect()}
    assert odd[4] == odd[5] == odd[9] == (language_id.UNKNOWN, 0.0)


def test_documents_without_language_labels_stay(spark, docs, rows):
    found = corpus_pipeline.known_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")
    want = [r[0] for r in rows if any(c.isalpha() for c in r[1] or "")]
    assert found.columns == docs.columns and sorted((r.doc_id for r in found.collect()), key=str) == sorted(want, key=str)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    results = [exact_dedup.new_index(none).add(none), mixing.mix(none), near_duplicates.near_duplicates(none), suffix_dedup.remove_repeats(none),
               bpe.encode(none), token_codes.read_codes(token_codes.write_codes(none)), language_id.predict(none, language_id.fit(none)),
               quality.score(none, quality.fit(none, none.selectExpr("doc_id", "1 as quality"))),
               warc.read_archives(warc.write_archives(none.selectExpr("doc_id as page_id", "text as html", "text as url"))),
               topk.top_k(*[none.selectExpr("doc_id as vec_id", "array(1L) as vector")] * 2)]
    assert [r.count() for r in results] == [0] * len(results)
    assert os.environ["TOKENIZER_DIR"]
