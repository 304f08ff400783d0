"""The corpus operators applied to the standard tables of a data folder.

Each function takes ``(spark, folder)``, reads whole tables and returns the
whole result of its operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (bpe, exact_dedup, importance, language_id, lexical, line_dedup, mixing, near_duplicates, quality, suffix_dedup,
               token_codes, topk, warc)
from .common import table


def remainder(column: str, n: int):
    """CRC-32 of an id in decimal, modulo n: which rows a model may learn from."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % n


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all equal texts."""
    docs = table(spark, folder, "documents")
    found = exact_dedup.new_index(docs).add(docs)
    return found.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from learning."""
    docs, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.coalesce(remainder("doc_id", 3) == 1, F.lit(False))
    model = quality.fit(docs.where(~held_out), labels.where(~held_out))
    return (quality.score(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector, in steps of 1/1024."""
    whole = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * 1024))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table(spark, folder, "embeddings").where(F.coalesce(finite, F.lit(False))).select("vec_id", whole.alias("vector"))
    found = topk.top_k(rows, rows.where("vec_id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives and read back from them."""
    found = warc.read_archives(warc.write_archives(table(spark, folder, "pages")))
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return bpe.round_trip(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents with small sources lifted and large ones thinned out, in random order."""
    return mixing.mix(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document written as directly addressable codes and read back."""
    return token_codes.read_codes(token_codes.write_codes(table(spark, folder, "documents"))).withColumnRenamed("id", "doc_id")


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the ids is held out from learning."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(False))
    model = language_id.fit(docs.where(~held_out))
    return (language_id.predict(docs, model).withColumnRenamed("id", "doc_id")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-duplicate group of every document."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages that occur elsewhere."""
    found = suffix_dedup.remove_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"])
    return found.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def drawn_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The twentieth of the documents that is drawn for its likeness to the benchmark texts."""
    found = importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def shared_lines_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the lines that ten or more documents have."""
    found = line_dedup.drop_shared_lines(table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    found = lexical.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select("item_id", "rank", F.col("id").alias("doc_id"), "score")
