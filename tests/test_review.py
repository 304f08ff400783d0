"""Evidence, history and review jobs against brute force.  All rows are made up."""

import datetime as dt
import random

import pytest

from fleetlens.operators import evidence
from helpers import rows_of

T0 = dt.datetime(2026, 3, 1, 5, 58)
at = lambda s: None if s is None else T0 + dt.timedelta(seconds=s)
FOUND = "anomaly_type string, anomaly_name string, severity string, source string, timestamp timestamp, atm_id string, correlation_id string, description string"


@pytest.fixture(scope="module")
def found():
    rnd = random.Random(6)
    step = lambda: rnd.choice([None, *range(0, 90000, 100)])
    rows = [(ty, "n", "CRITICAL" if ty == "A1" else "WARNING", rnd.choice(["KAFK", "TERM", "ATMA"]), at(step()), rnd.choice(["a", "a", "b", None]),
             rnd.choice([None, None, "", *map(str, range(60))]), "d") for ty in rnd.choices(["A1", "A5", "A6"], k=700)]
    return rows + rows[:20]


def test_incidents_of_evidence_equal_a_plain_walk(spark, found):
    rows, want = [(*r[:5], r[5] or "N/A", r[6]) for r in found], []

    def incident(name, strategy, corr, members):
        times = [m[4] for m in members if m[4]]
        sets = [tuple(sorted({m[k] for m in members})) for k in (5, 3, 0)]
        return (name, strategy, corr, *sets, "CRITICAL" if any(m[2] == "CRITICAL" for m in members) else "WARNING", len(members), min(times, default=None), max(times, default=None))

    linked = set()
    for corr in {r[6] for r in rows if r[6]}:
        members = [r for r in rows if r[6] == corr]
        if len({m[3] for m in members}) > 1:
            linked.add(corr)
            want.append(incident(f"CORR-{corr}", "correlation_id", corr, members))
    for atm in {r[5] for r in rows}:
        clusters = []
        for r in sorted((r for r in rows if r[5] == atm and r[4] and r[6] not in linked), key=lambda r: r[4]):
            if clusters and r[4] - clusters[-1][0][4] <= dt.timedelta(seconds=300):
                clusters[-1].append(r)
            else:
                clusters.append([r])
        kept = [c for c in clusters if len({m[3] for m in c}) > 1]
        want += [incident(f"WIN-{atm}-{n}", "time_window", None, c) for n, c in enumerate(kept)]
    assert len({w[1] for w in want}) == 2
    table = spark.createDataFrame(found, FOUND)
    assert rows_of(evidence.evidence_incidents(table)) == sorted(want, key=repr)
