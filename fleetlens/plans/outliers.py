"""Outlier jobs: features, forest fitting and scoring, model reload, summary
and the anomaly class taxonomy that scoring extends."""

from __future__ import annotations

import datetime as dt
import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import round_whole
from fleetlens.operators import advice, features as feat, forest
from fleetlens.plans.context import Fleet
from fleetlens.session import fresh_path, run_concurrently, store_path
from fleetlens.sources import store

SCORE_COLUMNS = ["source", "timestamp", "atm_id", "anomaly_score", "is_anomaly", "model_version"]
SCORE_RUNS = "model_version string, input string, run string, row_count bigint, written_at timestamp"


def today_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")


def source_features(fleet: Fleet, source: str, since: dt.date | None = None) -> DataFrame:
    rows = fleet.typed(source)
    return feat.metric_features(rows if since is None else rows.filter(F.col("event_date") >= F.lit(since)), source, pin=fleet.pin)


def metric_features(spark: SparkSession, data_dir: str, source: str = "KAFK") -> DataFrame:
    """Unscaled feature rows of one metric source (KAFK, WINOS, GCP or PROM)."""
    return source_features(Fleet(spark, data_dir), source).select("source", "timestamp", "atm_id", "features")


def pivot_features(spark: SparkSession, data_dir: str, by: str = "row") -> DataFrame:
    """Service metrics pivoted wide, per row or per pod scrape."""
    return feat.pivot_features(Fleet(spark, data_dir).typed("PROM"), by)


def feature_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts per scoring feature before filling."""
    fleet = Fleet(spark, data_dir)
    return feat.feature_null_profile(fleet.typed_map(("KAFK", "WINOS", "GCP")))


def _score_source(fleet: Fleet, source: str, version: str, since: dt.date | None = None) -> DataFrame | None:
    rows = source_features(fleet, source, since)
    if not rows.limit(1).collect():
        return None
    model, scored = forest.fit(rows)
    decision = F.col("raw_score") - F.lit(model.offset)
    return scored.select("source", "timestamp", "atm_id", decision.alias("anomaly_score"),
                         F.when(decision < 0, 1).otherwise(0).cast("int").alias("is_anomaly"),
                         F.lit(version).alias("model_version"))


def score_all(fleet: Fleet, version: str, sources=feat.SCORED_SOURCES, since: dt.date | None = None) -> DataFrame | None:
    """Fit and score every source, on the rows from day ``since`` on if given; the per-source fits are independent, so
    their jobs run concurrently."""
    sources = list(sources)
    parts: dict[str, DataFrame | None] = {}

    def fit_one(source: str) -> None:
        parts[source] = _score_source(fleet, source, version, since)

    run_concurrently([(lambda s=source: fit_one(s)) for source in sources])
    out = None
    for source in sources:
        part = parts[source]
        if part is not None:
            out = part if out is None else out.unionByName(part)
    return out


def no_scores(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "source string, timestamp timestamp, atm_id string, anomaly_score double, "
                                     "is_anomaly int, model_version string")


def outlier_scores(spark: SparkSession, data_dir: str, model_version: str | None = None,
                   write: bool = True) -> DataFrame:
    """Fit a forest per metric source, score its rows and store the scores,
    replacing those of the same model version; register an outlier
    class for each source with outliers."""
    fleet = Fleet(spark, data_dir)
    version = model_version or today_version()
    scores = score_all(fleet, version)
    if scores is None:
        scores = no_scores(spark)
    if not write:
        return scores
    current = store_scores(fleet, scores, version)
    refresh_taxonomy(fleet, current)
    return current


def store_scores(fleet: Fleet, scores: DataFrame, version: str) -> DataFrame:
    """Replace the stored scores of a model version.  A source that has no rows
    any more leaves no scores behind.

    Once they are written, a log tells which input they are of."""
    stamp, run = fleet.input_stamp(feat.SCORED_SOURCES), uuid.uuid4().hex
    current = store.replace_partition(scores.withColumn("run", F.lit(run)), "scores", "model_version", version, ("source",))
    done = fleet.spark.createDataFrame([(version, stamp, run, current.count(), fleet.run_ts)], SCORE_RUNS)
    store.append(done, "score_runs")
    return current.select(*SCORE_COLUMNS)


def stored_scores(fleet: Fleet, version: str) -> DataFrame | None:
    """The stored scores of a model version if they are complete and of the very
    files that ``fleet`` reads."""
    runs = store.read_log(fleet.spark, "score_runs")
    if runs is None:
        return None
    of_input = (F.col("model_version") == version) & (F.col("input") == fleet.input_stamp(feat.SCORED_SOURCES))
    last = runs.filter(of_input).orderBy(F.desc("written_at")).first()
    if last is None or not last.row_count:
        return None
    kept = store.read(fleet.spark, "scores").filter((F.col("model_version") == version) & (F.col("run") == last.run))
    # Another run may have replaced them since.
    return kept.select(*SCORE_COLUMNS) if kept.count() == last.row_count else None


def current_scores(fleet: Fleet, model_version: str | None = None) -> DataFrame:
    """The scores of ``fleet``: the stored ones, or new ones that are then stored."""
    version = model_version or today_version()
    found = stored_scores(fleet, version)
    if found is not None:
        return found
    scores = score_all(fleet, version)
    return store_scores(fleet, no_scores(fleet.spark) if scores is None else scores, version)


def refresh_taxonomy(fleet: Fleet, scores: DataFrame | None) -> DataFrame:
    """Upsert the static classes and add outlier classes; writes a new version."""
    spark = fleet.spark
    remedies = fleet.table("remedy_rules")
    if remedies is None:
        remedies = spark.createDataFrame([], "anomaly_type string, root_cause string")
    seed = advice.static_classes(remedies)
    discovered = advice.outlier_classes(scores) if scores is not None else seed.limit(0).drop("description") \
        .withColumn("description", F.lit(None).cast("string"))
    old = store.read(spark, "taxonomy")
    new = advice.upsert_taxonomy(old, seed, discovered, fleet.run_ts)
    return store.replace(new, "taxonomy")


def taxonomy_refresh(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    """The anomaly class table after seeding and adding outlier classes."""
    fleet = Fleet(spark, data_dir)
    return refresh_taxonomy(fleet, current_scores(fleet, model_version))


def taxonomy_list(spark: SparkSession, data_dir: str, method: str | None = None) -> DataFrame:
    """Anomaly classes ranked by discovery method then type, with counts."""
    return advice.taxonomy_list(taxonomy_refresh(spark, data_dir), method)


def forest_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scored metric row labelled -1 (outlier) or 1 (normal), next to
    its decision value, for which lower is stranger."""
    scores = current_scores(Fleet(spark, data_dir))
    return scores.select("source", "timestamp", "atm_id", "anomaly_score",
                         F.when(F.col("anomaly_score") < 0, -1).otherwise(1).cast("int").alias("prediction"))


def outlier_summary(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    """Rows scored, outliers and flagged percent per source and overall, for
    the latest model version."""
    scores = current_scores(Fleet(spark, data_dir), model_version)
    latest = scores.agg(F.max("model_version").alias("v"))
    rows = scores.join(latest, scores["model_version"] == latest["v"], "left_semi")
    g = rows.rollup("source").agg(F.count(F.lit(1)).cast("bigint").alias("rows_scored"),
                                  F.sum("is_anomaly").cast("bigint").alias("outliers"))
    return g.crossJoin(latest).select(
        F.coalesce("source", F.lit("ALL")).alias("source"), "rows_scored", "outliers",
        round_whole(F.col("outliers") * 100.0 / F.col("rows_scored")).alias("flagged_pct"),
        F.col("v").alias("model_version"))


def forest_refit(spark: SparkSession, data_dir: str, since: str | None = None, new_days: int = 7) -> DataFrame:
    """Refit each source's model on newly arrived rows alone and score them.

    New are the rows from the date ``since`` on; by default those of the last
    ``new_days`` days of the transaction stream."""
    fleet = Fleet(spark, data_dir)
    if since is None:
        newest = fleet.typed("KAFK").agg(F.max("event_date")).first()[0]
        start = newest and newest - dt.timedelta(days=new_days - 1)
    else:
        start = dt.date.fromisoformat(since)
    scores = score_all(fleet, "refit", since=start)
    return no_scores(spark) if scores is None else scores


def forest_reload(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit per source, save each model as data files, reload and rescore.

    Both scores come from the same rows; the reloaded model gives exactly
    the freshly fitted scores."""
    fleet = Fleet(spark, data_dir)
    model_dir = model_dir or fresh_path(spark, "models")
    parts: dict[str, DataFrame] = {}

    def reload_one(source: str) -> None:
        rows = source_features(fleet, source)
        if not rows.limit(1).collect():
            return
        model, scored = forest.fit(rows)
        path = f"{model_dir}/{source}"
        forest.save(model, spark, path)
        loaded = forest.load(spark, path)
        both = forest.raw_scores(scored.withColumn("anomaly_score_saved", F.col("raw_score") - F.lit(model.offset))
                                 .drop("raw_score"), loaded, "raw_loaded")
        part = both.select("source", "timestamp", "atm_id", "anomaly_score_saved",
                           (F.col("raw_loaded") - F.lit(loaded.offset)).alias("anomaly_score_loaded"))
        parts[source] = part.withColumn("is_anomaly", F.when(F.col("anomaly_score_loaded") < 0, 1).otherwise(0).cast("int"))

    run_concurrently([lambda s=source: reload_one(s) for source in feat.SCORED_SOURCES])
    out = None
    for source in feat.SCORED_SOURCES:
        if source in parts:
            out = parts[source] if out is None else out.unionByName(parts[source])
    if out is None:
        return spark.createDataFrame([], "source string, timestamp timestamp, atm_id string, "
                                         "anomaly_score_saved double, anomaly_score_loaded double, is_anomaly int")
    return out


def model_path(spark: SparkSession, source: str, version: str) -> str:
    """Where the store keeps a source's model of that version."""
    return store_path(spark, "models", source, quote(version, safe=" "))


def outlier_drift(spark: SparkSession, data_dir: str, cutoff: str = "2026-03-16T00:00:00Z") -> DataFrame:
    """How a model fitted before ``cutoff`` judges the rows that came since, next
    to one fitted on those alone.  Both models stay in the store."""
    fleet = Fleet(spark, data_dir)
    is_old = F.coalesce(F.col("timestamp") < F.lit(cutoff).cast("timestamp"), F.lit(False))
    names, results = ("until", "since"), {}

    def compare(source: str) -> None:
        # Both parts are counted, fitted and scored, and their texts need typing only once.
        rows = fleet.pin(source_features(fleet, source))
        parts = (rows.filter(is_old), rows.filter(~is_old))
        sizes = [p.count() for p in parts]
        flagged = (None,) * 3
        if all(sizes):
            for name, part in zip(names, parts, strict=True):
                forest.save(forest.fit(part)[0], spark, model_path(spark, source, f"{name} {cutoff}"))
            old, new = (forest.load(spark, model_path(spark, source, f"{name} {cutoff}")) for name in names)
            flagged = forest.flagged_by_two(parts[1], old, new)
        results[source] = (source, *sizes, *flagged)

    run_concurrently([lambda s=source: compare(s) for source in feat.SCORED_SOURCES])
    return spark.createDataFrame([results[s] for s in feat.SCORED_SOURCES], "source string, old_rows bigint, new_rows bigint, "
                                 "old_model_pct double, refit_pct double, disagree_pct double")
