"""Exact deduplication against a persistent digest index.

The index is a table bucketed and sorted by digest.  New documents are reduced
to one row per digest, merged with the index bucket by bucket (the index
is neither shuffled nor sorted again) and the digests not seen before are
appended.  Everything is DataFrame work; texts never leave the scan.

Texts are equal when they are identical after lower-casing A-Z only; a null
text counts as empty.  Of equal texts the row with the largest id stays, unless
an earlier batch already put the text into the index: then that earlier row
stays and all new ones are copies, also when the same batch is delivered again.  Rows with a null id rank lowest.  Rows that
repeat id and text are indistinguishable: all of them carry ``kept``, and
``drop_copies`` returns one of them.  An empty table gives an empty result.
Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import string
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import scratch, session, stored


def digest(text) -> F.Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lower.cast("binary"), 256))


class DigestIndex:
    """A table of (digest, keep_id), one row per distinct text ever added.

    ``path`` is a folder on shared storage; opening a folder that already holds
    an index continues it.  ``buckets`` must stay the same for one folder;
    choose it so that a bucket fits a task (about 100 million digests).
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64, id_type: str = "bigint"):
        self.spark, self.path, self.buckets = session(spark), path, buckets
        self.name = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(f"CREATE TABLE {self.name} (digest BINARY, keep_id {id_type}) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Add a batch and return (id, keep_id, group_size, kept, digest) for
        each of its rows; ``group_size`` counts the equal texts of the batch."""
        batch = stored(docs.select(F.col(id_col).alias("id"), digest(F.col(text_col)).alias("digest")), "digests")
        groups = stored(batch.groupBy("digest").agg(F.max("id").alias("last_id"), F.count("*").alias("group_size")),
                        "digest-groups")
        known = self.table().withColumn("known", F.lit(True))
        owners = stored(groups.join(known.hint("merge"), "digest", "left")
                        .select("digest", F.when(F.col("known"), F.col("keep_id")).otherwise(F.col("last_id")).alias("keep_id"),
                                "group_size", F.col("known").isNull().alias("new")), "digest-owners")
        (owners.where("new").select("digest", "keep_id")
         .repartition(self.buckets, "digest").sortWithinPartitions("digest")
         .write.insertInto(self.name))
        self.spark.catalog.refreshTable(self.name)
        # Both sides are plain scans here, so a digest that a large share of the rows has is split at run time.
        return (batch.join(owners, "digest")
                .select("id", "keep_id", "group_size", (F.col("new") & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"), "digest"))


def new_index(docs: DataFrame, id_col: str = "doc_id") -> DigestIndex:
    """An index of its own for one corpus, on the session's shared storage."""
    spark = docs.sparkSession
    return DigestIndex(spark, scratch(spark, "digest-index"), id_type=docs.schema[id_col].dataType.simpleString())


def drop_copies(docs: DataFrame, index: DigestIndex | None = None, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The documents whose text is new to the index, one row per text, with
    all their columns.  The join is keyed by digest and id together, so a text
    with very many copies does not gather in one task."""
    index = index or new_index(docs, id_col)
    owners = (index.add(docs, id_col, text_col).where("kept").select(F.struct("digest", "id").alias("owner")).distinct())
    rows = docs.select(F.struct("*").alias("row"),
                       F.struct(digest(F.col(text_col)).alias("digest"), F.col(id_col).alias("id")).alias("owner"))
    return rows.join(owners, "owner").dropDuplicates(["owner"]).select("row.*")
