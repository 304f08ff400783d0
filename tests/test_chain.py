"""The batch chain reports the same sizes as the jobs run one by one."""

import datetime as dt
import os

from fleetlens.plans import chain, detect, ingest

RUN_TS = dt.datetime(2026, 4, 1)


def test_chain_sizes_match_single_jobs(spark, data_root):
    folder = os.path.join(data_root, "odd")
    sizes = {r.output: r.row_count for r in
             chain.run_batch_chain(spark, folder, model_version="t1", run_ts=RUN_TS).collect()}
    readers = [ingest.read_txn_metrics, ingest.read_app_log, ingest.read_hardware_log, ingest.read_service_log,
               ingest.read_service_metrics, ingest.read_host_metrics, ingest.read_cloud_metrics]
    assert sizes["typed_rows"] == sum(r(spark, folder).count() for r in readers)
    assert sizes["detections"] == detect.detections(spark, folder).count()
    assert sizes["incidents"] == detect.incidents(spark, folder).count()
    assert sizes["scores"] > 0 and sizes["taxonomy"] >= 6
