"""Raw table access and the per-run table store.

``RaceData`` reads a folder of raw Parquet feeds (one file or folder per table) and writes the
derived layers (staged tables, the runner spine) once per run into the shared work folder, so
every feature job scans the same materialised table instead of rebuilding it.
"""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formbook.session import prepare, work_root

_WRITTEN: set[str] = set()
_LOCK = threading.Lock()
_INSTANCES: dict[tuple[str, str], "RaceData"] = {}


class RaceData:
    """Raw feeds of one input folder plus the tables derived from them in this run."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = prepare(spark)
        self.source_dir = source_dir.rstrip("/")
        digest = hashlib.sha1(self.source_dir.encode()).hexdigest()[:12]
        self.root = f"{work_root(spark)}/formbook-{spark.sparkContext.applicationId}/{digest}"
        self._locks: dict[str, threading.Lock] = {}

    @classmethod
    def of(cls, spark: SparkSession, source_dir: str) -> "RaceData":
        key = (spark.sparkContext.applicationId, source_dir.rstrip("/"))
        with _LOCK:
            if key not in _INSTANCES:
                _INSTANCES[key] = cls(spark, source_dir)
            return _INSTANCES[key]

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.source_dir}/{name}.parquet")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` as Parquet under the run's folder once (full refresh), then scan it."""
        path = self.path(name)
        with _LOCK:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if path not in _WRITTEN:
                build().write.mode("overwrite").parquet(path)
                _WRITTEN.add(path)
        return self.spark.read.parquet(path)

    def export_csv(self, name: str, df: DataFrame, compression: str = "gzip") -> str:
        """Write ``df`` once per run as a headered, compressed CSV report; returns its folder."""
        path = self.path(name)
        with _LOCK:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if path not in _WRITTEN:
                df.write.mode("errorifexists").option("header", True).option("compression", compression).csv(path)
                _WRITTEN.add(path)
        return path
