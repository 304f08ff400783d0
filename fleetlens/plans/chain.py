"""The whole batch chain: ingest, seed taxonomy, detect, score, correlate.

Every later step reads the typed tables the ingest step wrote, so the chain
scans the raw feeds once.  Each output is written before the next step
starts; a failing step raises and leaves the earlier outputs in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fleetlens.plans.context import Fleet
from fleetlens.plans.ingest import read_typed_table, write_feed_outputs
from fleetlens.plans.outliers import no_scores, refresh_taxonomy, score_all, store_scores, today_version
from fleetlens.session import fresh_path
from fleetlens.sources import store
from fleetlens.sources.contracts import CODES


def run_batch_chain(spark: SparkSession, data_dir: str, model_version: str | None = None,
                    run_ts: dt.datetime | None = None) -> DataFrame:
    """Run the chain and report the row count of each output."""
    fleet = Fleet(spark, data_dir, run_ts=run_ts)
    out_dir = fresh_path(spark, "ingest-runs")
    write_feed_outputs(fleet, out_dir)

    staged = Fleet(spark, data_dir, run_ts=fleet.run_ts)
    for code in CODES:
        staged._typed[code] = read_typed_table(spark, out_dir, code)
    # The typed tables hold exactly the accepted rows; Parquet footers count them.
    typed_rows = sum(staged._typed[code].count() for code in CODES)

    refresh_taxonomy(staged, None)
    version = model_version or today_version()
    done: dict[str, object] = {}

    def detect() -> None:
        done["dets"] = store.replace(staged.detections(), "detections")

    def score() -> None:
        scores = score_all(staged, version)
        done["scores"] = store_scores(staged, no_scores(spark) if scores is None else scores, version)

    detect()
    score()
    dets = done["dets"]
    taxonomy = refresh_taxonomy(staged, done["scores"])
    inc = store.replace(staged.use_detections(dets).incidents(), "incidents")

    sizes = [("typed_rows", int(typed_rows)), ("detections", dets.count()), ("incidents", inc.count()),
             ("scores", done["scores"].count()), ("taxonomy", taxonomy.count())]
    return spark.createDataFrame(sizes, "output string, row_count bigint")
