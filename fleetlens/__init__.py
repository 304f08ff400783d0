"""fleetlens: ATM fleet diagnostics on Apache Spark.

The library reads the raw telemetry feeds of an ATM fleet (application,
hardware, service and transaction logs plus host, service and cloud
metrics), validates and types them, applies rule families that detect known
faults, scores metrics with a distributed isolation forest, groups detections
into incidents, ranks remedies using operator feedback and produces fleet
reports.  Everything is a DataFrame transformation, so the same logic runs in
batch jobs and in Structured Streaming micro-batches.

Layout:

* ``fleetlens.functions``  column expressions (null tokens, casts, time parsing)
* ``fleetlens.sources``    feed contracts, typed readers, quarantine, stored tables
* ``fleetlens.operators``  rules, detections, correlation, outliers, advice,
  reports and second-tier pattern jobs as DataFrame -> DataFrame functions
* ``fleetlens.plans``      runnable jobs taking ``(spark, data_dir, **params)``
* ``fleetlens.streaming``  incremental versions of ingest, detection and
  correlation
"""

__version__ = "0.1.0"
