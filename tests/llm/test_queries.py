"""What the corpus queries return for the standard tables."""

import hashlib
import zlib

import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlens.llm import bpe, mixing, queries
from fleetlens.llm.common import table
from fleetlens.llm.pieces import PATTERN


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


def test_models_hold_out_their_share_of_ids(spark, small_dir):
    truth = table(spark, small_dir, "documents").select("doc_id", "lang")
    found = queries.languages(spark, small_dir)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = found.join(truth, "doc_id").collect()
    assert len(rows) == truth.count() and all(r.held_out == (crc(r.doc_id) % 5 == 0) and 0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.lang and r.lang_pred != "und"]
    assert sum(r.lang == r.lang_pred for r in held) >= 0.9 * len(held)
    scores = queries.quality_scores(spark, small_dir)
    assert scores.columns == ["doc_id", "held_out", "score", "predicted"]
    assert all(r.held_out == (crc(r.doc_id) % 3 == 1) and r.predicted == int(r.score >= 0.5) for r in scores.collect())


def test_token_round_trip_gives_the_digests_of_the_public_library(spark, small_dir):
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=bpe.parse_ranks(bpe.read_ranks()), special_tokens={})
    found = {r.doc_id: tuple(r)[1:] for r in queries.token_round_trip(spark, small_dir).collect()}
    for doc_id, text in table(spark, small_dir, "documents").select("doc_id", "text").collect():
        ids = known.encode_ordinary(text or "")
        assert found.pop(doc_id) == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
    assert not found


def test_selection_queries_have_their_columns(spark, small_dir):
    assert queries.drawn_like_benchmark(spark, small_dir).columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert queries.shared_lines_dropped(spark, small_dir).columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    matches = queries.benchmark_matches(spark, small_dir)
    assert matches.columns == ["item_id", "rank", "doc_id", "score"] and matches.agg(F.max("rank")).first()[0] == 20


def test_the_pipeline_encodes_what_its_stages_keep(spark, small_dir):
    docs = table(spark, small_dir, "documents")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, kept, small_dir)
        assert after.columns == docs.columns and 0 < after.count() <= kept.count(), name
        kept = after.checkpoint()
    want = {r.doc_id: r.text for r in kept.collect()}
    found = corpus_pipeline.run(spark, small_dir)
    texts = bpe.decode(found, id_col="doc_id").collect()
    assert texts and all(want[r.id] == r.text for r in texts)
    assert found.count() == mixing.mix(kept, copy_col=None).count()
