"""Model inputs under one column list, whether a race is still to be run or long settled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formbook.operators.roles import CATEGORY, META, NUMBER, in_role, select_roles
from formbook.plans.conditions import race_conditions
from formbook.plans.features import KEY
from formbook.plans.models import SPLIT_DATE
from formbook.plans.spine import spine
from formbook.plans.staging import staged


def before_after_inputs_of(sp: DataFrame, conditions: DataFrame, day_before_odds: DataFrame) -> DataFrame:
    """A row per runner: races before the split date with what really happened, later ones with what was known beforehand.

    A missing value stays null rather than being taken from the other side, so no result reaches a row to score.
    """
    settled = F.coalesce(F.col("race_date") < F.lit(SPLIT_DATE).cast("date"), F.lit(False))

    def known(after: str, *before: str) -> Column:
        return F.when(settled, F.col(after)).otherwise(F.coalesce(*before))

    odds = day_before_odds.select(*KEY, F.col("win_odds").alias("early_win_odds"), F.col("place_odds").alias("early_place_odds"))
    going = conditions.select("race_key", F.col("going_forecast").alias("expected_going"), "variant_forecast", "going_actual", "variant_actual")
    return sp.join(going, "race_key", "left").join(odds, KEY, "left").select(
        *in_role(META, race_key=F.col("race_key"), horse_no=F.col("horse_no"), split=F.when(settled, "train").otherwise("score"),
                 place=F.when(F.col("position") <= 3, 1).otherwise(0)),
        *in_role(CATEGORY, surface=F.col("surface"), going=known("going_actual", "expected_going")),
        *in_role(NUMBER, variant=known("variant_actual", "variant_forecast"), distance=F.col("distance"), age=F.col("age"),
                 carried_weight=F.col("carried_weight"), idm=known("result_idm", "late_idm", "entry_idm"),
                 win_odds=known("win_odds", "late_win_odds", "early_win_odds"), place_odds=known("place_odds", "late_place_odds", "early_place_odds"),
                 body_weight=known("result_body_weight", "body_weight")))


def before_after_inputs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inputs of all runners to train on or to score, stored once per run."""
    st = staged(spark, source_dir)
    return st.data.table("before_after_inputs", lambda: before_after_inputs_of(
        spine(spark, source_dir), race_conditions(spark, source_dir), st.odds_long()))


def model_inputs(spark: SparkSession, source_dir: str, split: str) -> DataFrame:
    """What a model reads of one split (``train`` or ``score``): the same inputs in the same order for both."""
    return select_roles(before_after_inputs(spark, source_dir).filter(F.col("meta_split") == split), CATEGORY, NUMBER)
