"""Session settings and the shared working folder used by jobs that write tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: UTC wall clock for the zone-less
# timestamps, adaptive execution for shuffle sizing and skew.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}

_local_roots: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "parcelflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, for written tables and checkpoints.

    Taken from ``spark.checkpoint.dir``. Only a local-mode session (one
    machine) may fall back to a fresh temporary folder; a cluster without the
    setting is an error, because a machine-local folder would be wrong there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    key = sc.applicationId
    if key not in _local_roots:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        _local_roots[key] = tempfile.mkdtemp(prefix="parcelflow-")
        sc.setCheckpointDir(_local_roots[key] + "/checkpoints")
    return _local_roots[key]


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the shared root (one per job run)."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
