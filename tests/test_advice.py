import os

import duckdb
import pytest

from fleetlens.plans import advice
from helpers import duck_rows, rows_of

CASES = [
    (advice.record_feedback, advice.ACCEPTED_VOTES_SQL),
    (advice.adjusted_confidence, advice.ADJUSTED_CONFIDENCE_SQL),
    (advice.feedback_stats, advice.FEEDBACK_STATS_SQL),
    (advice.feedback_history, advice.FEEDBACK_HISTORY_SQL),
    (advice.record_actions, advice.ACCEPTED_ACTIONS_SQL),
    (advice.recent_actions, advice.RECENT_ACTIONS_SQL),
]


def _duck(folder):
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in ("feedback_votes", "remedy_rules", "operator_actions"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    path = os.path.join(data_root, folder)
    assert rows_of(job(spark, path)) == duck_rows(_duck(path), sql)


def test_confidence_rounds_half_up_in_decimal(spark):
    from fleetlens.operators.advice import adjusted_confidence
    remedies = spark.createDataFrame([("X", 0.575), ("Y", 0.98), ("Z", 0.05)],
                                     "anomaly_type string, confidence_base double")
    # Made-up votes: X gets 2 likes (0.575 + 0.15*2/6 = 0.625), Y many likes (clamped), Z none (floor).
    votes = spark.createDataFrame(
        [(1, "X", None, "like", "ops", None), (2, "X", None, "like", "ops", None)]
        + [(10 + i, "Y", None, "like", "ops", None) for i in range(8)]
        + [(30, "X", None, "Like", "ops", None), (31, "W", None, "like", "ops", None)],
        "id bigint, anomaly_type string, atm_id string, vote string, user_role string, created_at timestamp")
    got = {r["anomaly_type"]: (r["likes"], r["confidence"]) for r in adjusted_confidence(votes, remedies).collect()}
    assert got == {"X": (2, 0.63), "Y": (8, 0.99), "Z": (0, 0.10)}
