"""Exact top-k search by inner product with sorted lists per dimension.

For each dimension the candidates of a block are listed by that component.  A
query reads all lists from the end that helps it most, scores each vector when
it first appears, and stops as soon as the best score that an unread vector
could still have is below its k-th best score (Fagin's threshold algorithm).
Nothing is approximated.

Candidates are cut into blocks of bounded size, and so are the queries; each
pair of blocks is one task's work, and the best of a query over all blocks are
its result.  A query is searched among the vectors of its own length.  Vectors
that are null or empty, or hold null or non-finite components, take no part.  Ties go
to the smaller id; a row never answers for its own id.  An empty table gives an
empty result.  Rows that repeat an id count as separate candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import session, stored


class SortedLists:
    """The candidates of one block with their lists."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(self.vectors, axis=0, kind="stable").T.copy()
        self.sorted = np.take_along_axis(self.vectors, self.lists.T, 0).T.copy()

    def search(self, query: np.ndarray, own: int, k: int, step: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best.  Lists are read ``step`` places at a
        time; a vector is scored once, at its first appearance."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        weights = query[used]
        seen = np.zeros(n, bool)
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        depth, down = 0, weights > 0
        if not len(used):  # all scores are 0
            used, weights, down = np.array([0]), np.array([0]), np.array([True])
        while depth < n:
            end = min(n, depth + step)
            part = np.concatenate([self.lists[used[down], n - end:n - depth].ravel(), self.lists[used[~down], depth:end].ravel()])
            part = np.unique(part[~seen[part]])
            seen[part] = True
            best = np.concatenate([best, part])
            scores = np.concatenate([scores, self.vectors[part] @ query])
            keep = self.ids[best] != own
            best, scores = best[keep], scores[keep]
            order = np.lexsort((best, -scores))[:k]
            best, scores = best[order], scores[order]
            depth, step = end, step * 2
            edge = np.where(down, self.sorted[used, n - end], self.sorted[used, end - 1])
            if len(best) == k and int(edge @ weights) < scores[-1]:
                break
        return self.ids[best], scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 8192, query_rows: int = 2048,
          id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """(query_id, rank, id, score) with ranks from 1.  Both tables have an
    integer id and an array of integers; products must fit 64 bits."""
    session(vectors.sparkSession)

    def clean(df):
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<bigint>").alias("vector"))
        return rows.where("id is not null and vector is not null and size(vector) > 0 and not exists(vector, x -> x is null)")

    items, asked = stored(clean(vectors), "vectors"), stored(clean(queries), "queries")
    items, asked = (x.withColumn("length", F.size("vector")) for x in (items, asked))
    cuts = lambda rows, most, name: rows.groupBy("length").agg(F.ceil(F.count("*") / most).cast("int").alias(name))
    # One row for each length that both tables have.
    sizes = F.broadcast(stored(cuts(items, block_rows, "blocks").join(cuts(asked, query_rows, "groups"), "length"), "lengths"))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    # Dealt by their place in the stored table, so that rows which repeat an id spread as well.
    left = (items.withColumn("place", F.monotonically_increasing_id()).join(sizes, "length")
            .withColumn("block", F.pmod(F.xxhash64("place"), "blocks").cast("int")).withColumn("group", spread("groups"))
            .select("id", "vector", "length", "block", "group"))
    right = (asked.join(sizes, "length").withColumn("group", F.pmod(F.xxhash64("id", "vector", F.lit("query")), "groups").cast("int"))
             .withColumn("block", spread("blocks")).select("id", "vector", "length", "block", "group"))

    def search(candidates: pa.Table, own: pa.Table) -> pa.Table:
        out = []
        if len(candidates) and len(own):
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1)
            lists = SortedLists(candidates["id"].to_numpy(), matrix(candidates))
            for query_id, query in zip(own["id"].to_pylist(), matrix(own), strict=True):
                ids, scores = lists.search(query, query_id, k)
                out += [(query_id, i, s) for i, s in zip(ids.tolist(), scores.tolist(), strict=True)]
        return pa.table([pa.array([x[c] for x in out], pa.int64()) for c in range(3)], ["query_id", "id", "score"])

    found = (left.groupBy("length", "block", "group").cogroup(right.groupBy("length", "block", "group"))
             .applyInArrow(search, "query_id long, id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
