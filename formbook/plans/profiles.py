"""Exploratory profiles of the runner and result tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators import profile
from formbook.plans.features import KEY, form_flags_of
from formbook.plans.spine import spine
from formbook.plans.staging import staged

# Numeric runner features compared pairwise, in this order.
CORRELATION_FEATURES = ["idm", "carried_weight", "body_weight", "age", "win_odds", "position"]


def _feature_columns():
    return {"idm": F.col("entry_idm"), "carried_weight": F.col("carried_weight"), "body_weight": F.col("body_weight"),
            "age": F.col("age"), "win_odds": F.col("win_odds"), "position": F.col("position")}


def describe_by_surface(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summary statistics of finish time, win odds and body weight for each surface."""
    sp = spine(spark, source_dir)
    cols = {"finish_time": F.col("finish_time"), "win_odds": F.col("win_odds"), "body_weight": F.col("body_weight")}
    return profile.describe_by(sp, ["surface"], cols)


def going_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and shares of the actual going per surface, missing going counted as a level."""
    sp = spine(spark, source_dir).filter(F.col("has_result"))
    return profile.frequency_table(sp, ["surface"], F.col("result_going"), "going").select("surface", "going", "n", "share")


def finish_time_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Equal-width histogram of staged finish times in 20 bins."""
    return profile.histogram(staged(spark, source_dir).results(), "finish_time", 20)


def null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count and rate of every staged result column by year."""
    res = staged(spark, source_dir).results()
    cols = [c for c in res.columns if c not in KEY]
    return profile.null_profile(res, cols, F.year("race_date"), "year")


def pearson_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pearson correlation of each pair of numeric runner features on pairwise-complete rows."""
    return profile.pearson_matrix(spine(spark, source_dir), _feature_columns())


def spearman_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spearman rank correlation of each pair of numeric runner features on pairwise-complete rows."""
    return profile.spearman_matrix(spine(spark, source_dir), _feature_columns(), KEY)


def chi_square_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chi-square test of independence between forecast going and the place label."""
    sp = spine(spark, source_dir).filter(F.col("has_result") & F.col("going_forecast").isNotNull())
    sp = sp.select("going_forecast", F.when(F.col("position") <= 3, 1).otherwise(0).alias("place"))
    return profile.chi_square(sp, "going_forecast", "place")


FORM_FLAGS = ["reliable", "excused", "two_of_three", "excused_two_of_three"]


def cohort_place_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place rate of runners in each form-flag cohort against the rest."""
    sp = spine(spark, source_dir)
    df = sp.filter(F.col("has_result")).join(form_flags_of(sp), KEY)
    placed = F.coalesce(F.col("position") <= 3, F.lit(False))
    aggs = []
    for f in FORM_FLAGS:
        for v in (True, False):
            cond = F.col(f) == F.lit(v)
            aggs += [F.count_if(cond).alias(f"n_{f}_{int(v)}"), F.count_if(cond & placed).alias(f"p_{f}_{int(v)}")]
    row = df.agg(*aggs)
    items = [F.struct(F.lit(f).alias("flag"), F.lit(v).alias("value"), F.col(f"n_{f}_{int(v)}").cast("long").alias("n"),
                      F.col(f"p_{f}_{int(v)}").cast("long").alias("places")) for f in FORM_FLAGS for v in (True, False)]
    out = row.select(F.explode(F.array(*items)).alias("x")).select("x.*")
    return out.withColumn("place_rate", F.when(F.col("n") > 0, F.col("places") / F.col("n")))
