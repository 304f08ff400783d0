"""Streaming jobs over a data folder.

Each job runs the intake stream (see :mod:`fleetlens.streaming.pipeline`)
until every available file is taken, then reads the state it keeps.  Running
a job again takes only files that arrived since; already committed files are
never taken twice, so every job can be called at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlens.streaming import pipeline as S


def stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """rows_read, rows_accepted and rows_rejected per source over all intake."""
    return S.ingest_totals(spark, S.run(spark, data_dir, max_files_per_trigger=max_files_per_trigger))


def stream_progress(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw rows taken in and the latest accepted event time per source."""
    return S.progress_totals(spark, S.run(spark, data_dir, max_files_per_trigger=max_files_per_trigger))


def stream_detections(spark: SparkSession, data_dir: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The detection summary kept current batch by batch."""
    return S.current_detections(spark, S.run(spark, data_dir, max_files_per_trigger=max_files_per_trigger))


def stream_incidents(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Incidents rebuilt after the newest batch."""
    return S.current_incidents(spark, S.run(spark, data_dir, max_files_per_trigger=max_files_per_trigger))


def stream_out_of_order(spark: SparkSession, data_dir: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Out-of-order message pairs found across batches."""
    return S.out_of_order_pairs(spark, S.run(spark, data_dir, max_files_per_trigger=max_files_per_trigger))
