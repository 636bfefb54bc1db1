"""Intermediate tables kept in the cluster's shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from formbook.session import work_root


def stored(spark: SparkSession, df: DataFrame, *by: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither repeat its work nor lose it with an executor.

    With ``by``, its last columns, each of their values gets a folder, and a filter on them skips the others.
    """
    path = f"{work_root(spark)}/llm-{uuid.uuid4().hex}"
    df.write.partitionBy(*by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
