"""Stored outlier scores serve later jobs, but only for the input they are of."""

import os
import shutil
import threading

from fleetlens.operators import forest
from fleetlens.plans import outliers
from fleetlens.plans.context import Fleet
from helpers import rows_of


def test_scores_are_fitted_again_only_for_other_input(spark, small_dir, scratch, monkeypatch):
    feeds = os.path.join(scratch, "feeds")
    os.makedirs(feeds)
    for table in ("host_metrics", "cloud_metrics"):
        shutil.copy(os.path.join(small_dir, f"{table}.parquet"), feeds)
    fits, fit = [], outliers.score_all
    monkeypatch.setattr(outliers, "score_all", lambda *a, **k: fits.append(1) or fit(*a, **k))

    summary = rows_of(outliers.outlier_summary(spark, feeds, "kept"))
    assert {r[0] for r in summary} == {"WINOS", "GCP", "ALL"} and len(fits) == 1
    assert rows_of(outliers.outlier_summary(spark, feeds, "kept")) == summary and len(fits) == 1
    assert {r.anomaly_type for r in outliers.taxonomy_refresh(spark, feeds, "kept").collect()} >= {"ML-WINOS", "ML-GCP"} and len(fits) == 1
    assert rows_of(outliers.current_scores(Fleet(spark, feeds), "kept")) == rows_of(fit(Fleet(spark, feeds), "kept"))

    outliers.outlier_summary(spark, feeds, "other version")
    assert len(fits) == 2
    # A feed arrives: the scores of before are not those of this input.
    shutil.copy(os.path.join(small_dir, "txn_metrics.parquet"), feeds)
    assert {r.source for r in outliers.outlier_summary(spark, feeds, "kept").collect()} == {"KAFK", "WINOS", "GCP", "ALL"} and len(fits) == 3
    # Other input replaced the scores of this version, so the log's older entry no longer holds.
    outliers.outlier_scores(spark, small_dir, "kept")
    assert outliers.stored_scores(Fleet(spark, feeds), "kept") is None
    assert outliers.stored_scores(Fleet(spark, small_dir), "kept") is not None


def test_a_folder_without_metrics_has_no_scores(spark, scratch):
    assert outliers.current_scores(Fleet(spark, scratch), "none").count() == 0
    assert outliers.stored_scores(Fleet(spark, scratch), "none") is None
    assert [(r.source, r.rows_scored) for r in outliers.outlier_summary(spark, scratch, "none").collect()] in ([], [("ALL", 0)])


def test_returned_scores_outlive_a_refit_of_their_version(spark, small_dir, scratch):
    shutil.copy(os.path.join(small_dir, "cloud_metrics.parquet"), scratch)
    first = outliers.outlier_scores(spark, scratch, "again")
    outliers.outlier_scores(spark, scratch, "again")
    assert first.count() == outliers.stored_scores(Fleet(spark, scratch), "again").count() > 0


def test_drift_types_each_feed_once_and_reload_fits_side_by_side(spark, small_dir, monkeypatch):
    fit, seen = forest.fit, []

    def noted(features, **settings):
        seen.append((threading.current_thread().name, features.inputFiles()))
        return fit(features, **settings)

    monkeypatch.setattr(forest, "fit", noted)
    assert outliers.outlier_drift(spark, small_dir).count() == 4
    assert seen and not any(files for _, files in seen)
    seen.clear()
    scores = outliers.forest_reload(spark, small_dir)
    assert len({name for name, _ in seen}) == 4
    assert scores.filter("anomaly_score_saved = anomaly_score_loaded").count() == scores.count() > 0


def test_service_metrics_are_stored_before_they_are_read_twice(spark):
    from fleetlens.operators.features import metric_features
    stored = []

    def pin(rows):
        stored.append(rows.localCheckpoint())
        return stored[-1]

    rows = spark.createDataFrame([(None, "b", 2.0), (None, "a", 1.0), (None, "c", None)],
                                 "timestamp timestamp, metric_name string, metric_value double")
    found = metric_features(rows, "PROM", pin=pin)
    assert len(stored) == 1
    assert sorted(r["features"] for r in found.collect()) == [[0.0, 2.0], [1.0, 0.0]]
