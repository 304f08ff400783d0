"""Isolation Forest on Spark (Liu, Ting and Zhou, ICDM 2008).

Fitting:

1. Count the rows and set the sample size psi = min(``max_samples``, n).
2. Every row picks its trees by a seeded hash of its key and the tree, so the draw
   does not depend on partitioning (``rand()`` would).  About twice as many rows
   as a tree needs pass.
3. Each tree takes the psi of them with the smallest hashes.
4. ``groupBy(tree).applyInPandas`` grows one tree per group: a random
   non-constant feature and a uniform cut per node, down to depth
   ceil(log2 psi).  Each tree has at most 2 psi - 1 nodes.

Scoring broadcasts the node table (bounded by trees x nodes) and walks all
trees for a whole Arrow batch at once with NumPy in ``mapInPandas``.  The raw
score is -2^(-mean path / c(psi)); the decision value subtracts its
``contamination`` quantile over the training rows, so negative means outlier.
"""

from __future__ import annotations

import math
import posixpath
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from fleetlens.session import ensure_checkpoint_dir

EULER_GAMMA = 0.5772156649015329
NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left_child int, right_child int, "
               "size bigint, depth int")
SCORED_AT_ONCE = 256


def average_path_length(n: np.ndarray | float) -> np.ndarray:
    """c(n): mean path length of an unsuccessful search in a BST of n items."""
    n = np.asarray(n, dtype=np.float64)
    out = np.zeros_like(n)
    two = n == 2
    big = n > 2
    out[two] = 1.0
    m = n[big]
    out[big] = 2.0 * (np.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m
    return out


@dataclass
class ForestModel:
    nodes: pd.DataFrame
    psi: int
    offset: float
    n_features: int
    feature_names: list[str]
    n_trees: int
    contamination: float
    seed: int

    def arrays(self):
        """Dense (trees x nodes) arrays for vectorised traversal."""
        t = self.n_trees
        width = int(self.nodes["node"].max()) + 1 if len(self.nodes) else 1
        feature = np.full((t, width), -1, dtype=np.int64)
        threshold = np.zeros((t, width))
        left = np.zeros((t, width), dtype=np.int64)
        right = np.zeros((t, width), dtype=np.int64)
        size = np.zeros((t, width))
        depth = np.zeros((t, width))
        nd = self.nodes
        ti, ni = nd["tree"].to_numpy(), nd["node"].to_numpy()
        feature[ti, ni] = nd["feature"].to_numpy()
        threshold[ti, ni] = nd["threshold"].to_numpy()
        left[ti, ni] = nd["left_child"].to_numpy()
        right[ti, ni] = nd["right_child"].to_numpy()
        size[ti, ni] = nd["size"].to_numpy()
        depth[ti, ni] = nd["depth"].to_numpy()
        return feature, threshold, left, right, size, depth


def _grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree; returns node rows (node, feature, threshold,
    left, right, size, depth)."""
    rows = []
    stack = [(np.arange(len(x)), 0, 0)]
    next_id = 1
    pending = {}
    while stack:
        idx, depth, node = stack.pop()
        sub = x[idx]
        feature, thr, left, right = -1, 0.0, -1, -1
        if depth < max_depth and len(idx) > 1:
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            candidates = np.flatnonzero(hi > lo)
            if len(candidates):
                feature = int(rng.choice(candidates))
                thr = float(rng.uniform(lo[feature], hi[feature]))
                goes_left = sub[:, feature] <= thr
                left, right = next_id, next_id + 1
                next_id += 2
                stack.append((idx[~goes_left], depth + 1, right))
                stack.append((idx[goes_left], depth + 1, left))
        pending[node] = (node, feature, thr, left, right, len(idx), depth)
    for node in sorted(pending):
        rows.append(pending[node])
    return rows


def _fit_trees(psi: int, seed: int, n_features: int):
    max_depth = int(math.ceil(math.log2(max(psi, 2))))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        pdf = pdf.sort_values("prio", kind="stable")
        x = np.stack(pdf["features"].to_numpy()).astype(np.float64) if len(pdf) else \
            np.zeros((0, n_features))
        rng = np.random.default_rng([seed, tree])
        rows = _grow_tree(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left_child", "right_child", "size",
                                          "depth"])
        out.insert(0, "tree", tree)
        return out.astype({"tree": "int32", "node": "int32", "feature": "int32", "left_child": "int32",
                           "right_child": "int32", "size": "int64", "depth": "int32"})
    return fit


def fit(features: DataFrame, n_trees: int = 100, contamination: float = 0.05, seed: int = 42,
        max_samples: int = 256, feature_names: list[str] | None = None) -> tuple[ForestModel, DataFrame]:
    """Fit a forest on ``features`` (columns ``features`` ARRAY<DOUBLE> and
    ``row_key`` BIGINT) and return it with the training rows scored.

    The returned frame carries a ``raw_score`` column and is checkpointed,
    so the Python scoring pass runs once even though the offset needs a
    second look at the scores.
    """
    spark = features.sparkSession
    # The feature rows are read by the count, the pool draw and the scoring
    # pass; a reliable checkpoint computes them once and cuts the lineage.
    ensure_checkpoint_dir(spark)
    features = features.checkpoint(eager=True)
    n = features.count()
    first = features.select(F.size("features").alias("d")).limit(1).collect()
    n_features = int(first[0]["d"]) if first else 0
    psi = int(min(max_samples, n)) if n else 0
    if n == 0:
        empty = pd.DataFrame(columns=["tree", "node", "feature", "threshold", "left_child", "right_child",
                                      "size", "depth"])
        return ForestModel(empty, 0, 0.0, n_features, feature_names or [], n_trees, contamination,
                           seed), features.withColumn("raw_score", F.lit(None).cast("double"))
    # Every row picks its trees by a seeded hash; about twice as many rows as a
    # tree needs pass, and the lowest hashes of them make its sample.
    draw = (F.abs(F.xxhash64("row_key", "tree", F.lit(seed))) % F.lit(1_000_000_007)) / F.lit(1_000_000_007.0)
    every = F.explode(F.sequence(F.lit(0), F.lit(n_trees - 1)))
    # A plain filter runs in generated code, unlike a function over an array of trees.
    per_tree = features.select("row_key", "features", every.alias("tree")).withColumn("prio", draw).filter(F.col("prio") < F.lit(min(1.0, 2.0 * psi / n)))
    w = Window.partitionBy("tree").orderBy("prio", "row_key")
    sample = per_tree.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") <= psi).drop("_n")
    nodes = sample.groupBy("tree").applyInPandas(_fit_trees(psi, seed, n_features), NODE_SCHEMA)
    nodes_pd = nodes.toPandas()
    model = ForestModel(nodes_pd, psi, 0.0, n_features, feature_names or [], n_trees, contamination, seed)
    scored = raw_scores(features, model).checkpoint(eager=True)
    # The offset lies between the score at the contamination rank and the next higher one.
    edge = scored.agg(F.percentile_approx("raw_score", F.lit(contamination), F.lit(100000)).alias("q")).first()["q"]
    above = scored.where(F.col("raw_score") > F.lit(edge)).agg(F.min("raw_score").alias("q")).first()["q"]
    model.offset = float(edge if above is None else (edge + above) / 2)
    return model, scored


def raw_scores(features: DataFrame, model: ForestModel, out_col: str = "raw_score") -> DataFrame:
    """Append ``-2^(-mean path / c(psi))`` for every row (higher is more normal)."""
    feature, threshold, left, right, size, depth = model.arrays()
    leaf_extra = average_path_length(size)
    denom = float(average_path_length(np.array([model.psi]))[0]) or 1.0
    n_trees = feature.shape[0]
    steps = int(depth.max()) if depth.size else 0
    schema = StructType(list(features.schema.fields) + [StructField(out_col, DoubleType(), True)])

    # All trees in flat arrays.  A leaf leads back to itself, so every row takes the same number of steps.
    width = feature.shape[1]
    roots = np.arange(n_trees)[:, None] * width
    leaf, itself = feature < 0, roots + np.arange(width)
    feature, threshold = np.where(leaf, 0, feature).ravel(), threshold.ravel()
    children = np.stack([np.where(leaf, itself, roots + right), np.where(leaf, itself, roots + left)], axis=-1).ravel()
    path_length = (depth + leaf_extra).ravel()

    def paths(x: np.ndarray) -> np.ndarray:
        values, start = x.ravel(), np.arange(len(x))[None, :] * x.shape[1]
        node = np.repeat(roots, len(x), axis=1)
        for _ in range(steps):
            goes_left = values.take(start + feature.take(node)) <= threshold.take(node)
            node = children.take(2 * node + goes_left)
        return path_length.take(node)

    def score_batches(batches):
        for pdf in batches:
            if len(pdf) == 0:
                pdf[out_col] = pd.Series(dtype="float64")
                yield pdf
                continue
            x = np.stack(pdf["features"].to_numpy()).astype(np.float64)
            # Few rows at a time, so that the nodes of all trees stay in the processor's cache.
            found = np.concatenate([paths(x[i:i + SCORED_AT_ONCE]) for i in range(0, len(x), SCORED_AT_ONCE)], axis=1)
            pdf[out_col] = -np.power(2.0, -found.mean(axis=0) / denom)
            yield pdf

    return features.mapInPandas(score_batches, schema)


def decision_scores(features: DataFrame, model: ForestModel) -> DataFrame:
    """Decision value per row: raw score minus the fitted offset (< 0 = outlier)."""
    return raw_scores(features, model).withColumn("anomaly_score", F.col("raw_score") - F.lit(model.offset))


def flagged_by_two(features: DataFrame, first: ForestModel, second: ForestModel) -> tuple[float, float, float]:
    """Percent of the rows that each of two models calls outliers, and percent
    that only one of them does."""
    both = raw_scores(raw_scores(features, first, "_first"), second, "_second")
    a, b = F.col("_first") < F.lit(first.offset), F.col("_second") < F.lit(second.offset)
    percent = lambda found: F.count_if(found) * 100.0 / F.count("*")
    return tuple(both.agg(percent(a).alias("a"), percent(b).alias("b"), percent(a != b).alias("c")).first())


# ---------------------------------------------------------------------------
# saving and loading as plain data files
# ---------------------------------------------------------------------------

def save(model: ForestModel, spark: SparkSession, path: str) -> None:
    """Write the node table and the model's metadata as Parquet."""
    nodes = spark.createDataFrame(model.nodes, NODE_SCHEMA) if len(model.nodes) else \
        spark.createDataFrame([], NODE_SCHEMA)
    nodes.coalesce(1).write.mode("overwrite").parquet(posixpath.join(path, "nodes"))
    meta = spark.createDataFrame(
        [(model.psi, model.offset, model.n_features, model.feature_names, model.n_trees, model.contamination,
          model.seed)],
        "psi int, offset double, n_features int, feature_names array<string>, n_trees int, "
        "contamination double, seed int")
    meta.coalesce(1).write.mode("overwrite").parquet(posixpath.join(path, "meta"))


def load(spark: SparkSession, path: str) -> ForestModel:
    meta = spark.read.parquet(posixpath.join(path, "meta")).collect()[0]
    nodes = spark.read.parquet(posixpath.join(path, "nodes")).toPandas()
    return ForestModel(nodes, int(meta["psi"]), float(meta["offset"]), int(meta["n_features"]),
                       list(meta["feature_names"] or []), int(meta["n_trees"]), float(meta["contamination"]),
                       int(meta["seed"]))
