"""Spark session defaults and the shared work folder.

Jobs write snapshots and cut lineage in the shared folder the cluster names in
`spark.checkpoint.dir`; nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

WAREHOUSE_CONF = "spark.telcolens.warehouse"
WINDOW_GROUP_LIMIT = 10_000


def ensure_job_settings(spark: SparkSession) -> None:
    """Raise optimizer thresholds the jobs rely on, in sessions not built by `build_session`.

    Only a limit on when Spark may push a per-task top-k below a shuffle; it
    changes plans, never results.
    """
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    current = spark.conf.get(key, "1000")
    if int(current) < WINDOW_GROUP_LIMIT:
        spark.conf.set(key, str(WINDOW_GROUP_LIMIT))


def session_defaults() -> dict[str, str]:
    """Settings every job relies on: ANSI-safe expressions, UTC, AQE."""
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Rank filters up to this k (the regional pool keeps 10,000) are cut per task before the shuffle.
        "spark.sql.optimizer.windowGroupLimitThreshold": str(WINDOW_GROUP_LIMIT),
    }


def build_session(master: str | None = None, app_name: str = "telcolens", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**session_defaults(), **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from `spark.checkpoint.dir`. On a cluster, jobs refuse to run without
    it. A local-mode session (one machine, so a local folder is shared by
    every executor thread) without one gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root and sc.getCheckpointDir():
        # The context's own folder is a per-application subfolder of the configured one.
        root = sc.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="telcolens-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def warehouse_dir(spark: SparkSession) -> str:
    """Root of the snapshot tables.

    `spark.telcolens.warehouse` names a lasting warehouse. Without it, the
    snapshots of one application live in its own folder under the checkpoint
    folder, so scratch runs never read each other's results.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return f"{shared_dir(spark)}/telcolens-warehouse/{spark.sparkContext.applicationId}"
