"""Session settings and shared storage locations.

All times are UTC: feed texts without an offset are read as UTC and dates are
UTC dates, so every job pins the session time zone before it builds a plan.

Stored tables (detections, incidents, scores, models, stream state) live under
one *store* folder.  It is ``spark.fleetlens.store.dir`` when set, otherwise a
``fleetlens`` folder inside ``spark.sql.warehouse.dir``; on a cluster both
point at shared storage.  Lineage is cut with reliable checkpoints in the
folder named by ``spark.checkpoint.dir``; only when the session has none do we
set one inside the store.
"""

from __future__ import annotations

import posixpath
import sys
import uuid

from pyspark import cloudpickle

from pyspark.sql import SparkSession

STORE_CONF = "spark.fleetlens.store.dir"
#: Bytes of a Java method up to which the JVM compiles it; it interprets longer ones.
COMPILED_METHOD_BYTES = 8000


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings every fleetlens plan relies on.

    Python functions of this package that run in tasks (the forest's pandas
    UDFs) are pickled by value, so executors need no installed copy.
    """
    cloudpickle.register_pickle_by_value(sys.modules["fleetlens"])
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A feed of many columns gives one long generated method, which would run
    # interpreted; above this limit Spark generates several short ones instead.
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", str(COMPILED_METHOD_BYTES))
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def _strip_scheme(path: str) -> str:
    if path.startswith("file:") and not path.startswith("file://"):
        return path[len("file:"):]
    return path


def store_root(spark: SparkSession) -> str:
    root = spark.conf.get(STORE_CONF, None)
    if not root:
        root = posixpath.join(spark.conf.get("spark.sql.warehouse.dir"), "fleetlens")
    return _strip_scheme(root)


def store_path(spark: SparkSession, *parts: str) -> str:
    return posixpath.join(store_root(spark), *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder under the store for one run of a job."""
    return store_path(spark, *parts, uuid.uuid4().hex)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or store_path(spark, "checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir() or target


def path_is_missing(error: Exception) -> bool:
    """Whether a read failed because nothing is stored there.  Any other
    failure must be raised: a table that cannot be read is not an empty one."""
    condition = getattr(error, "getCondition", None)
    return condition is not None and condition() == "PATH_NOT_FOUND"


def run_concurrently(actions, max_workers: int = 8) -> None:
    """Run independent Spark actions (writes of different tables) as
    concurrent jobs, so the scheduler can fill idle cores with tasks of
    another table while one table's last task is still running.  Raises
    the first failure after all actions end."""
    from concurrent.futures import ThreadPoolExecutor

    actions = list(actions)
    if not actions:
        return
    with ThreadPoolExecutor(max_workers=min(max_workers, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
    for f in futures:
        f.result()
