"""Session settings and the shared work folder the jobs write their tables into."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import SparkSession

TASK_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

_LOCK = threading.Lock()
_LOCAL_FALLBACK: dict[str, str] = {}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs rely on to an existing session.

    * ``windows-31j`` (cp932) decoding of vendor bytes needs the legacy Java charset switch.
    * Skew-join handling and partition coalescing stay with adaptive execution.
    * Shuffled rows unpack to many times their size, and a history pass sorts them several times at once, so a
      task gets 16 MB of them unless the session says otherwise.
    """
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    if spark.conf.get(TASK_SIZE, None) is None:
        spark.conf.set(TASK_SIZE, "16m")
    return spark


def work_root(spark: SparkSession) -> str:
    """Folder for materialised tables and streaming checkpoints.

    Uses the cluster's shared ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without that setting gets a private temporary folder; on a
    cluster the setting is required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running formbook jobs")
    with _LOCK:
        app = sc.applicationId
        if app not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="formbook-")
            sc.setCheckpointDir(_LOCAL_FALLBACK[app] + "/rdd")
        return _LOCAL_FALLBACK[app]
