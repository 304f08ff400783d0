"""Evidence around crashes and incidents against brute force.  All rows are made up."""

import datetime as dt
import random

import pytest

from fleetlens.operators import infrastructure as I
from fleetlens.plans import outliers
from helpers import rows_of

T0 = dt.datetime(2026, 3, 1, 7, 50)
at = lambda s: None if s is None else T0 + dt.timedelta(seconds=s)


def test_postmortems_equal_brute_force(spark):
    rnd = random.Random(3)
    pods, second = ["p", "q", None], lambda: rnd.choice([None, *range(0, 9000, 450)])
    log = [(rnd.choice(pods), at(second()), rnd.choice(["a", "b", None]), rnd.choice(["STARTUP", "X", None]),
            rnd.choice(["java.lang.OutOfMemoryError", "OutOfMemoryError", "NotOutOfMemoryError", None, None, None])) for _ in range(150)]
    metrics = [(rnd.choice(pods), at(second()), "jvm_memory_used_bytes", rnd.choice(["heap", "nonheap"]), rnd.choice([None, 1.5, 2.5])) for _ in range(60)]
    cloud = [(rnd.choice(pods), at(second()), rnd.choice([None, 7, 8])) for _ in range(60)]
    service_log = spark.createDataFrame(log, "pod_name string, timestamp timestamp, atm_id string, event_type string, exception_class string")
    found = I.oom_postmortem(I.crashes(service_log), service_log,
                             spark.createDataFrame(metrics, "pod_name string, timestamp timestamp, metric_name string, label_area string, metric_value double"),
                             spark.createDataFrame(cloud, "resource_id string, timestamp timestamp, memory_usage_bytes bigint"))
    want = []
    for pod, t in {(r[0], r[1]) for r in log if r[0] and r[4] and r[4].split(".")[-1] == "OutOfMemoryError"}:
        before = lambda rows: [] if t is None else [r for r in rows if r[0] == pod and r[1] is not None and r[1] <= t]
        heap = max(((r[1], r[4]) for r in before(metrics) if r[3] == "heap" and r[4] is not None), default=(None, None))
        memory = max(((r[1], r[2]) for r in before(cloud) if r[2] is not None), default=(None, None))[1]
        start = min((r[1] for r in log if r[0] == pod and r[3] == "STARTUP" and None not in (r[1], t) and r[1] > t), default=None)
        want.append((pod, t, *heap, memory, start, tuple(sorted({r[2] for r in before(log) if r[2] and r[1] >= t - dt.timedelta(hours=1)}))))
    assert len(want) > 10 and rows_of(found) == sorted(want, key=repr)


def test_attached_findings_lie_near_a_member(spark):
    rnd = random.Random(5)
    detections = [(ty, "KAFK", atm, at(rnd.randrange(0, 3000, 50))) for ty in ("A1", "A2") for atm in ("a", "b", "c", "N/A")]
    members = [(f"i{n}", "|".join(d[:3])) for n in range(6) for d in rnd.sample(detections, 3)]
    found = [("GCP", "A4", rnd.choice("xy"), at(rnd.randrange(-500, 3500, 50))) for _ in range(80)]
    got = I.attach(spark.createDataFrame(members, "incident_id string, member string"),
                   spark.createDataFrame(detections, "anomaly_type string, source string, atm_id string, detection_timestamp timestamp"),
                   spark.createDataFrame(found, "source string, anomaly_type string, resource string, timestamp timestamp"), 100)
    want = []
    for incident in {m[0] for m in members}:
        times = [d[3] for d in detections if (incident, "|".join(d[:3])) in members and d[2] != "N/A"]
        for resource in "xy":
            near = [(min(abs((f[3] - t).total_seconds()) for t in times), f[3]) for f in found if f[2] == resource and times]
            near = [n for n in near if n[0] <= 100]
            if near:
                want.append((incident, "GCP", "A4", resource, len(near), min(n[1] for n in near), max(n[1] for n in near), min(n[0] for n in near)))
    assert want and rows_of(got) == sorted(want, key=repr)


def test_incidents_with_the_same_members_share_one_lookup(spark):
    detections = spark.createDataFrame([("A1", "KAFK", "a", at(0)), ("A2", "ATMA", "a", at(60))], "anomaly_type string, source string, atm_id string, detection_timestamp timestamp")
    found = spark.createDataFrame([("GCP", "A4", "x", at(s)) for s in (-101, -100, 10, 10, 90, 160, 161)], "source string, anomaly_type string, resource string, timestamp timestamp")
    both = ["A1|KAFK|a", "A2|ATMA|a"]
    incidents = spark.createDataFrame([(f"i{n}", both) for n in range(50)] + [("j", both[:1])], "incident_id string, members array<string>")
    sets = I.member_sets(incidents).localCheckpoint()
    assert sets.count() == 2
    want = [(f"i{n}", "GCP", "A4", "x", 5, at(-100), at(160), 10.0) for n in range(50)] + [("j", "GCP", "A4", "x", 4, at(-100), at(90), 10.0)]
    assert rows_of(I.attach_by_set(incidents, sets, detections, found, 100)) == sorted(want, key=repr)


def test_drift_compares_two_stored_models(spark, small_dir):
    rows = outliers.outlier_drift(spark, small_dir).collect()
    assert [r.source for r in rows] == ["KAFK", "WINOS", "GCP", "PROM"]
    for r in rows:
        assert r.old_rows + r.new_rows == outliers.metric_features(spark, small_dir, r.source).count()
        assert 2 <= r.refit_pct <= 10 or r.new_rows < 20
        assert abs(r.old_model_pct - r.refit_pct) <= r.disagree_pct + 1e-9 <= r.old_model_pct + r.refit_pct + 2e-9
    empty = outliers.outlier_drift(spark, small_dir, "2020-01-01T00:00:00Z").collect()
    assert {(r.old_rows, r.old_model_pct, r.refit_pct, r.disagree_pct) for r in empty} == {(0, None, None, None)}
