"""Seeded samples and the race-level train/test split of the runner spine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators import sampling
from formbook.plans.features import KEY
from formbook.plans.spine import spine


def race_level_split(spark: SparkSession, source_dir: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded train/test split of runners by race, so that no race straddles the split."""
    sp = spine(spark, source_dir)
    return sp.select(*KEY, sampling.split_by_group(sp, "race_key", test_fraction, seed).alias("split"))


def sample_horses(spark: SparkSession, source_dir: str, n: int = 100, seed: int = 7) -> DataFrame:
    """Every spine row of a seeded uniform sample of horses."""
    sp = spine(spark, source_dir).select(*KEY, "horse_id", "race_date")
    return sampling.sample_entities(sp, "horse_id", n, seed).select(*KEY, "horse_id", "race_date")


def sample_runners(spark: SparkSession, source_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """A seeded sample of exactly min(n, rows) runner rows without replacement."""
    sp = spine(spark, source_dir).select(*KEY, "horse_id", "position")
    return sampling.sample_rows(sp, n, seed, KEY)
