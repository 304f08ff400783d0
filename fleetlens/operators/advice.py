"""Remedies, operator feedback, actions and the anomaly class taxonomy.

Submissions (votes and actions) arrive unvalidated; they are validated in
bulk and appended to append-only logs.  The remedy rule table is a static
dimension of one row per anomaly type, so joins against it are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.numbers import round_half_up, round_whole
from fleetlens.functions.ranking import global_rank
from fleetlens.functions.text import stripped
from fleetlens.operators.detections import severity_rank
from fleetlens.operators.rules import ANOMALY_NAMES, DEFAULT_TYPES, RULES, SEVERITIES

VOTES = ["like", "dislike"]
ACTION_ROLES = ["manager", "ops"]
UNKNOWN_TYPE_CONFIDENCE = 0.5
VOTE_WEIGHT = "0.15"
VOTE_DAMPING = 4
CONFIDENCE_FLOOR = "0.10"
CONFIDENCE_CEILING = "0.99"


def accepted_votes(votes: DataFrame, remedies: DataFrame) -> DataFrame:
    """Votes that are exactly 'like' or 'dislike' on a known anomaly type."""
    known = (remedies.select("anomaly_type").distinct())
    ok = votes.filter(F.col("vote").isin(VOTES)).join(known, ["anomaly_type"], "left_semi")
    return ok.select("id", "anomaly_type", F.coalesce("atm_id", F.lit("")).alias("atm_id"), "vote",
                     "user_role", "created_at")


def vote_counts(accepted: DataFrame) -> DataFrame:
    return accepted.groupBy("anomaly_type").agg(
        F.count_if(F.col("vote") == "like").cast("bigint").alias("likes"),
        F.count_if(F.col("vote") == "dislike").cast("bigint").alias("dislikes"))


def adjusted_confidence(votes: DataFrame, remedies: DataFrame) -> DataFrame:
    """Base confidence moved by votes, damped, clamped to [0.10, 0.99] and
    rounded half up to two decimals, computed in decimal arithmetic."""
    counts = vote_counts(accepted_votes(votes, remedies))
    r = (remedies.select("anomaly_type", "confidence_base"))
    joined = r.join(counts, ["anomaly_type"], "left").fillna(0, ["likes", "dislikes"])
    base = F.col("confidence_base").cast("decimal(20,10)")
    delta = (F.lit(VOTE_WEIGHT).cast("decimal(4,2)") * (F.col("likes") - F.col("dislikes")).cast("decimal(20,0)")
             / (F.col("likes") + F.col("dislikes") + VOTE_DAMPING).cast("decimal(20,0)"))
    raw = base + delta
    clamped = F.least(F.greatest(raw, F.lit(CONFIDENCE_FLOOR).cast("decimal(4,2)")),
                      F.lit(CONFIDENCE_CEILING).cast("decimal(4,2)"))
    return joined.select("anomaly_type", "likes", "dislikes", "confidence_base",
                         F.round(clamped, 2).cast("double").alias("confidence"))


def recommendations(dets: DataFrame, remedies: DataFrame, confidence: DataFrame) -> DataFrame:
    """One remedy per (anomaly type, ATM) with detections, ranked."""
    pick = F.struct(severity_rank().alias("s"), F.col("source").alias("b"))
    per_pair = dets.groupBy("anomaly_type", "atm_id").agg(
        F.min_by(F.struct("severity", "source"), pick).alias("p"))
    r = (remedies.select("anomaly_type", "name", "root_cause", "steps", "explanation")
                    .join(confidence.select("anomaly_type", "confidence"), ["anomaly_type"], "left"))
    joined = per_pair.join(r, ["anomaly_type"], "inner").select(
        "anomaly_type", "atm_id", F.col("p.severity").alias("severity"), F.col("p.source").alias("source"),
        "name", "root_cause", "steps", "explanation",
        F.coalesce("confidence", F.lit(UNKNOWN_TYPE_CONFIDENCE)).alias("confidence"))
    ranked = global_rank(joined, [F.col("confidence").desc(), severity_rank().asc(),
                                  F.col("anomaly_type").asc(), F.col("atm_id").asc()])
    return ranked.select("rank", "anomaly_type", "atm_id", "severity", "source", "name", "root_cause", "steps",
                         "explanation", "confidence")


def next_actions(recs: DataFrame, n: int = 2) -> DataFrame:
    return recs.filter(F.col("rank") <= n).select(
        "rank", "anomaly_type", "atm_id", F.try_element_at("steps", F.lit(1)).alias("first_step"),
        F.substring("root_cause", 1, 100).alias("root_cause_short"))


def newest(df: DataFrame, n: int) -> DataFrame:
    """Top ``n`` rows by (created_at, id) descending, numbered from 1."""
    top = df.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc()).limit(n)
    w = Window.orderBy(F.col("created_at").desc_nulls_last(), F.col("id").desc())
    return top.withColumn("rank", F.row_number().over(w).cast("bigint"))


def feedback_history(accepted: DataFrame, n: int = 20) -> DataFrame:
    return newest(accepted, n).select("rank", "id", "anomaly_type", "atm_id", "vote", "user_role",
                                      "created_at")


def approval_band(pct: Column) -> Column:
    return F.when(pct >= 60, F.lit("high")).when(pct >= 40, F.lit("mid")).otherwise(F.lit("low"))


def feedback_stats(accepted: DataFrame) -> DataFrame:
    c = vote_counts(accepted)
    pct = round_whole(F.col("likes") * 100.0 / (F.col("likes") + F.col("dislikes")))
    return c.select("anomaly_type", "likes", "dislikes", pct.alias("approval_pct")) \
        .withColumn("band", approval_band(F.col("approval_pct")))


def accepted_actions(actions: DataFrame) -> DataFrame:
    """Actions by a 'manager' or 'ops' with a label; text fields trimmed."""
    def clean(c: str) -> Column:
        return F.coalesce(stripped(c), F.lit("")).alias(c)
    ok = actions.filter(F.col("user_role").isin(ACTION_ROLES)
                        & (F.coalesce(stripped("action_label"), F.lit("")) != ""))
    return ok.select("id", clean("anomaly_type"), clean("anomaly_name"), clean("atm_id"), clean("action_label"),
                     clean("notes"), "user_role", "username", "created_at")


def recent_actions(accepted: DataFrame, n: int = 20) -> DataFrame:
    return newest(accepted, n).select("rank", "id", "anomaly_type", "atm_id", "action_label", "user_role",
                                      "created_at")


# ---------------------------------------------------------------------------
# taxonomy of anomaly classes
# ---------------------------------------------------------------------------

TAXONOMY_COLUMNS = ["anomaly_type", "anomaly_name", "severity", "source", "discovery_method", "description",
                    "registered_at"]


def static_classes(remedies: DataFrame | None) -> DataFrame:
    """The six default rule classes, with the feeds each one reads."""
    spark = remedies.sparkSession
    rows = []
    for t in DEFAULT_TYPES:
        sources = ", ".join(sorted({r.source for r in RULES if r.anomaly_type == t}))
        rows.append((t, ANOMALY_NAMES[t], SEVERITIES[t], sources, "static"))
    seed = spark.createDataFrame(rows, "anomaly_type string, anomaly_name string, severity string, "
                                       "source string, discovery_method string")
    causes = (remedies.select("anomaly_type", F.col("root_cause").alias("description")))
    return seed.join(causes, ["anomaly_type"], "left")


def outlier_classes(scores: DataFrame) -> DataFrame:
    """'ML-<source>' for every source that has at least one outlier."""
    flagged = scores.groupBy("source").agg(F.sum("is_anomaly").alias("n"), F.max("model_version").alias("v")) \
        .filter(F.col("n") > 0)
    return flagged.select(
        F.concat(F.lit("ML-"), F.col("source")).alias("anomaly_type"),
        F.concat(F.lit("Outliers in "), F.col("source")).alias("anomaly_name"),
        F.lit("WARNING").alias("severity"), F.col("source"), F.lit("dynamic").alias("discovery_method"),
        F.concat(F.col("n").cast("string"), F.lit(" outliers flagged by model "), F.col("v")).alias("description"))


def upsert_taxonomy(old: DataFrame | None, seed: DataFrame, discovered: DataFrame,
                    now: dt.datetime) -> DataFrame:
    """Seed rows replace same-type rows; discovered rows are added only when
    absent.  ``registered_at`` keeps the time a type was first written."""
    now_col = F.lit(now).cast("timestamp")
    if old is None:
        old = seed.sparkSession.createDataFrame(
            [], "anomaly_type string, anomaly_name string, severity string, source string, "
                "discovery_method string, description string, registered_at timestamp")
    first_seen = old.select("anomaly_type", F.col("registered_at").alias("_first"))
    seeded = seed.join(first_seen, ["anomaly_type"], "left").withColumn(
        "registered_at", F.coalesce("_first", now_col)).select(*TAXONOMY_COLUMNS)
    kept = old.join(seed.select("anomaly_type"), ["anomaly_type"], "left_anti").select(*TAXONOMY_COLUMNS)
    base = kept.unionByName(seeded)
    new = discovered.join(base.select("anomaly_type"), ["anomaly_type"], "left_anti") \
        .withColumn("registered_at", now_col).select(*TAXONOMY_COLUMNS)
    return base.unionByName(new)


def taxonomy_list(taxonomy: DataFrame, method: str | None = None) -> DataFrame:
    """Classes ranked by (discovery_method, anomaly_type); the catalogue is
    bounded by the rule families and scored sources, so plain windows fit."""
    t = taxonomy if method is None else taxonomy.filter(F.col("discovery_method") == method)
    w = Window.orderBy("discovery_method", "anomaly_type")
    return t.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "anomaly_type", "severity", "discovery_method",
        F.count(F.lit(1)).over(Window.partitionBy("discovery_method")).cast("bigint").alias("method_count"))


def confidence_band(c: Column) -> Column:
    return F.when(c >= 0.80, F.lit("high")).when(c >= 0.60, F.lit("mid")).otherwise(F.lit("low"))


def anomaly_breakdown(dets: DataFrame, confidence: DataFrame) -> DataFrame:
    """Per anomaly type: detection groups, ATMs affected and a confidence band."""
    real_atm = F.when(F.col("atm_id") != "N/A", F.col("atm_id"))
    per_type = dets.groupBy("anomaly_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.max(F.when(F.col("severity") == "CRITICAL", 1).otherwise(0)).alias("crit"),
        F.count_distinct(real_atm).cast("bigint").alias("atm_count"))
    # Only the two smallest ATM ids are named; a group limit keeps that per
    # type before any list is built, however many ATMs a type touches.
    smallest = dets.filter(F.col("atm_id") != "N/A").select("anomaly_type", "atm_id").distinct() \
        .withColumn("_n", F.row_number().over(Window.partitionBy("anomaly_type").orderBy("atm_id"))) \
        .filter(F.col("_n") <= 2).groupBy("anomaly_type").agg(F.array_sort(F.collect_list("atm_id")).alias("atms"))
    per_type = per_type.join(smallest, ["anomaly_type"], "left").withColumn(
        "atms", F.coalesce("atms", F.array().cast("array<string>")))
    first_two = F.array_join(F.slice("atms", 1, 2), ", ")
    label = F.when(F.col("atm_count") > 2, F.concat(first_two, F.lit(" +"), (F.col("atm_count") - 2)
                                                     .cast("string"), F.lit(" more"))).otherwise(first_two)
    joined = per_type.join((confidence.select("anomaly_type", "confidence")), ["anomaly_type"], "left")
    w = Window.orderBy(F.col("crit").desc(), F.col("groups").desc(), F.col("anomaly_type").asc())
    return joined.select(
        F.row_number().over(w).cast("bigint").alias("rank"), "anomaly_type",
        F.when(F.col("crit") == 1, F.lit("CRITICAL")).otherwise(F.lit("WARNING")).alias("severity"),
        "groups", "atm_count", label.alias("atms_label"), "confidence",
        F.when(F.col("confidence").isNull(), F.lit("low")).otherwise(confidence_band(F.col("confidence")))
        .alias("band"))


def mean_confidence(recs: DataFrame) -> Column:
    return round_half_up(F.avg("confidence"), 2)
