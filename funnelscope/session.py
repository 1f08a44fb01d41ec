"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast of small sides), UTC
# session time and Arrow transfer for the one Python step (model calls).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "funnelscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with ``RECOMMENDED_CONF`` plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that write intermediate or result tables put them under this folder,
    which every executor can reach.  It is read from the session.  Only a
    local-mode session (one machine, as in tests) without a setting gets a
    fresh temporary folder; on a cluster an unset folder is an error, since a
    machine-local folder is not shared.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write tables need a shared folder")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="funnelscope-"))
        d = sc.getCheckpointDir()
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared folder."""
    return f"{shared_dir(spark)}/funnelscope/{job}/{uuid.uuid4().hex}"
