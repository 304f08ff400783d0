"""Advice jobs: operator votes, remedy confidence, recommendations, actions,
the per-type breakdown and the data-flow overview."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.numbers import round_half_up
from fleetlens.operators import advice as A
from fleetlens.plans.context import Fleet
from fleetlens.sources import store
from fleetlens.sources.contracts import CODES

VOTES_SCHEMA = ("id bigint, anomaly_type string, atm_id string, vote string, user_role string, "
                "created_at timestamp")
REMEDY_SCHEMA = ("anomaly_type string, name string, confidence_base double, root_cause string, "
                 "steps array<string>, explanation string")
ACTIONS_SCHEMA = ("id bigint, anomaly_type string, anomaly_name string, atm_id string, action_label string, "
                  "notes string, user_role string, username string, created_at timestamp")


def d(c) -> Column:
    """A value as DOUBLE."""
    return F.lit(c).cast("double")


def _table(fleet: Fleet, name: str, schema: str) -> DataFrame:
    df = fleet.table(name)
    return df if df is not None else fleet.spark.createDataFrame([], schema)


def votes(fleet: Fleet) -> DataFrame:
    return _table(fleet, "feedback_votes", VOTES_SCHEMA)


def remedies(fleet: Fleet) -> DataFrame:
    return _table(fleet, "remedy_rules", REMEDY_SCHEMA)


def actions(fleet: Fleet) -> DataFrame:
    return _table(fleet, "operator_actions", ACTIONS_SCHEMA)


def fleet_confidence(fleet: Fleet) -> DataFrame:
    return fleet._memo("confidence", lambda: A.adjusted_confidence(votes(fleet), remedies(fleet)))


def fleet_recommendations(fleet: Fleet) -> DataFrame:
    return fleet._memo("recommendations", lambda: A.recommendations(
        fleet.detections(), remedies(fleet), fleet_confidence(fleet)))


def record_feedback(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Accepted votes of the submitted batch, appended to the feedback log."""
    f = Fleet(spark, data_dir)
    accepted = A.accepted_votes(votes(f), remedies(f))
    if write:
        store.append(accepted, "feedback")
    return accepted


def adjusted_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each remedy's base confidence moved by votes, damped and clamped."""
    return fleet_confidence(Fleet(spark, data_dir))


def recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A remedy per (anomaly type, ATM) with detections, ranked by confidence."""
    return fleet_recommendations(Fleet(spark, data_dir))


def next_actions(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """First remedy step and short root cause of the top recommendations."""
    return A.next_actions(fleet_recommendations(Fleet(spark, data_dir)), n)


def feedback_history(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest accepted votes."""
    f = Fleet(spark, data_dir)
    return A.feedback_history(A.accepted_votes(votes(f), remedies(f)), n)


def feedback_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, dislikes and approval percent per anomaly type."""
    f = Fleet(spark, data_dir)
    return A.feedback_stats(A.accepted_votes(votes(f), remedies(f)))


def record_actions(spark: SparkSession, data_dir: str, write: bool = True) -> DataFrame:
    """Accepted, trimmed operator actions, appended to the action log."""
    accepted = A.accepted_actions(actions(Fleet(spark, data_dir)))
    if write:
        store.append(accepted, "actions")
    return accepted


def recent_actions(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` newest accepted operator actions."""
    return A.recent_actions(A.accepted_actions(actions(Fleet(spark, data_dir))), n)


def anomaly_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per anomaly type: detection groups, ATMs affected, confidence band."""
    f = Fleet(spark, data_dir)
    return A.anomaly_breakdown(f.detections(), fleet_confidence(f))


def flow_overview(spark: SparkSession, data_dir: str, model_version: str | None = None) -> DataFrame:
    """Five stages of the flow in one table: sources, detections, outliers,
    incidents and recommendations."""
    from fleetlens.plans.outliers import current_scores

    f = Fleet(spark, data_dir)
    none = F.lit(None).cast("double")

    per_source = None
    for code in CODES:
        part = f.typed(code).agg(F.count(F.lit(1)).alias("n"))
        per_source = part if per_source is None else per_source.unionByName(part)
    sources = per_source.agg(F.count_if(F.col("n") > 0).alias("a"), F.sum("n").alias("b")).select(
        F.lit("sources").alias("stage"), d(F.col("a")), d(F.col("b")), none, F.lit(None).cast("string"))

    dets = f.detections().agg(F.count(F.lit(1)).alias("a"), F.count_distinct("anomaly_type").alias("b"),
                              F.count_distinct("atm_id").alias("c")).select(
        F.lit("detections"), d(F.col("a")), d(F.col("b")), d(F.col("c")), F.lit(None).cast("string"))

    outl = current_scores(f, model_version).agg(F.count(F.lit(1)).alias("a"), F.coalesce(F.sum("is_anomaly"), F.lit(0)).alias("b")).select(
        F.lit("outliers"), d(F.col("a")), d(F.col("b")), none,
        F.when(F.col("b") > F.col("a") * 0.10, F.lit("high")).otherwise(F.lit("normal")))

    inc = f.incidents()
    inc_atms = inc.select(F.explode("atm_ids").alias("atm")).agg(F.count_distinct("atm").alias("c"))
    incs = inc.agg(F.count(F.lit(1)).alias("a"), F.count_distinct("strategy").alias("b")).crossJoin(inc_atms) \
        .select(F.lit("incidents"), d(F.col("a")), d(F.col("b")), d(F.col("c")), F.lit(None).cast("string"))

    recs = fleet_recommendations(f).agg(F.count(F.lit(1)).alias("a"),
                                        round_half_up(F.avg("confidence"), 2).alias("b")).select(
        F.lit("recommendations"), d(F.col("a")), F.col("b"), none, F.lit(None).cast("string"))

    cols = ["stage", "value1", "value2", "value3", "level"]
    out = None
    for part in (sources, dets, outl, incs, recs):
        part = part.toDF(*cols)
        out = part if out is None else out.union(part)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) stating what the vote
# and action jobs return; the tests compare the jobs with it.
# ---------------------------------------------------------------------------

ACCEPTED_VOTES_SQL = """
SELECT id, anomaly_type, coalesce(atm_id, '') AS atm_id, vote, user_role, CAST(created_at AS TIMESTAMP) AS created_at
FROM feedback_votes
WHERE vote IN ('like', 'dislike') AND anomaly_type IN (SELECT anomaly_type FROM remedy_rules)
"""

ADJUSTED_CONFIDENCE_SQL = f"""
WITH acc AS ({ACCEPTED_VOTES_SQL}),
c AS (SELECT anomaly_type, count(*) FILTER (WHERE vote = 'like') AS likes,
             count(*) FILTER (WHERE vote = 'dislike') AS dislikes FROM acc GROUP BY anomaly_type),
j AS (SELECT r.anomaly_type, CAST(coalesce(c.likes, 0) AS BIGINT) AS likes,
             CAST(coalesce(c.dislikes, 0) AS BIGINT) AS dislikes, r.confidence_base
      FROM remedy_rules r LEFT JOIN c USING (anomaly_type))
SELECT anomaly_type, likes, dislikes, confidence_base,
       floor(least(greatest(confidence_base + 0.15 * (likes - dislikes) / (likes + dislikes + 4), 0.10), 0.99)
             * 100 + 0.5 + 1e-9) / 100 AS confidence
FROM j
"""

FEEDBACK_STATS_SQL = f"""
WITH acc AS ({ACCEPTED_VOTES_SQL}),
c AS (SELECT anomaly_type, CAST(count(*) FILTER (WHERE vote = 'like') AS BIGINT) AS likes,
             CAST(count(*) FILTER (WHERE vote = 'dislike') AS BIGINT) AS dislikes FROM acc GROUP BY anomaly_type)
SELECT anomaly_type, likes, dislikes,
       CAST(floor(100.0 * likes / (likes + dislikes) + 0.5 + 1e-9) AS BIGINT) AS approval_pct,
       CASE WHEN floor(100.0 * likes / (likes + dislikes) + 0.5 + 1e-9) >= 60 THEN 'high'
            WHEN floor(100.0 * likes / (likes + dislikes) + 0.5 + 1e-9) >= 40 THEN 'mid' ELSE 'low' END AS band
FROM c
"""

FEEDBACK_HISTORY_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS BIGINT) AS rank,
         id, anomaly_type, atm_id, vote, user_role, created_at
  FROM ({ACCEPTED_VOTES_SQL})) WHERE rank <= 20
"""

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

ACCEPTED_ACTIONS_SQL = f"""
SELECT id, coalesce(trim(anomaly_type, {_WS}), '') AS anomaly_type,
       coalesce(trim(anomaly_name, {_WS}), '') AS anomaly_name, coalesce(trim(atm_id, {_WS}), '') AS atm_id,
       coalesce(trim(action_label, {_WS}), '') AS action_label, coalesce(trim(notes, {_WS}), '') AS notes,
       user_role, username, CAST(created_at AS TIMESTAMP) AS created_at
FROM operator_actions
WHERE user_role IN ('manager', 'ops') AND coalesce(trim(action_label, {_WS}), '') <> ''
"""

RECENT_ACTIONS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS BIGINT) AS rank,
         id, anomaly_type, atm_id, action_label, user_role, created_at
  FROM ({ACCEPTED_ACTIONS_SQL})) WHERE rank <= 20
"""


def remedy_lookup(spark: SparkSession, data_dir: str, anomaly_type: str | None = "A1") -> DataFrame:
    """The remedy of one anomaly type with its vote-adjusted confidence; no
    row for a type without a rule.  The type is compared as exact text."""
    fleet = Fleet(spark, data_dir)
    rule = remedies(fleet).where(F.col("anomaly_type") == F.lit(anomaly_type).cast("string"))
    return rule.join(fleet_confidence(fleet).select("anomaly_type", "confidence"), ["anomaly_type"]).select(
        "anomaly_type", "name", "root_cause", "steps", "explanation", "confidence")
