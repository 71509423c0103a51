"""Session helpers: recommended settings and the shared work folder.

Jobs that must cut lineage or keep state (stream checkpoints, merged tables,
materialised numbering) write below the folder the cluster names in
`spark.checkpoint.dir`. The library reads it from the session; on a cluster
it fails with a clear message when it is missing, and only a local-mode
session without one gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for: adaptive execution re-plans joins and
# partition counts at runtime, and skewed shuffle partitions are split.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs expect (all are session-level)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, registered with the SparkContext."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
            )
        # A single-machine session has no shared storage to name: use a fresh local folder.
        folder = tempfile.mkdtemp(prefix="casefeed-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def settle(rows: DataFrame) -> DataFrame:
    """Write a result to the shared checkpoint folder, so later steps neither repeat nor lose it."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/casefeed/{job}/{uuid.uuid4().hex}"
