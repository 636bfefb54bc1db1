"""The runner spine: one row per declared runner joining every staged feed.

Day-before data (entries, race cards, meeting conditions, the latest horse master) joins inner;
results and late information join left, so races not yet run still get pre-race features.
The spine is written once per run and every feature job scans it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.functions.calendar import distance_band
from formbook.operators.dedup import desc_text, keep_first
from formbook.plans.staging import VENDOR_INDICES, staged

SPINE_COLUMNS = [
    "race_key", "horse_no", "horse_id", "race_date", "start_ts", "venue", "surface", "distance", "field_size",
    "jockey_id", "trainer_id", "carried_weight", "body_weight", "going_forecast", "sex", "age", "position",
    "finish_time", "win_odds", "place_odds",
]

def start_order() -> list[Column]:
    """Start order of runners, shared by every history job: race_date, start_ts (nulls first),
    race_key, horse_no."""
    return [F.col("race_date").asc(), F.col("start_ts").asc_nulls_first(), F.col("race_key").asc(),
            F.col("horse_no").asc()]


def within_day_order() -> list[Column]:
    """Start order inside one race day."""
    return [F.col("start_ts").asc_nulls_first(), F.col("race_key").asc(), F.col("horse_no").asc()]


def build_runner_spine(entries: DataFrame, cards: DataFrame, meetings: DataFrame, latest_master: DataFrame,
                       results: DataFrame, late: DataFrame) -> DataFrame:
    """Join the staged feeds into one wide row per declared runner."""
    horse = keep_first(latest_master, ["horse_id"], desc_text("horse_name", "sire_line_code")).select(
        "horse_id", "sex", "birth_date", "sire_family")
    e = entries.select(
        "race_key", "horse_no", "horse_id", "draw", F.col("jockey_id").alias("entry_jockey_id"), "trainer_id",
        F.col("idm").alias("entry_idm"), F.col("carried_weight").alias("entry_carried_weight"), "rest_reason",
        "stable_entry_date", *VENDOR_INDICES)
    c = cards.select("race_key", "meeting_key", "venue", "race_date", "start_ts", "distance", "surface", "grade",
                     "field_size")
    m = meetings.select("meeting_key", "race_date", "turf_going", "dirt_going", "turf_variant", "dirt_variant",
                        "grass_height")
    r = results.select(
        "race_key", "horse_no", F.lit(True).alias("has_result"), "position", "finish_time", "win_odds", "place_odds",
        "anomaly", F.col("idm").alias("result_idm"), "track_variant", "interference", "last_3f",
        F.col("body_weight").alias("result_body_weight"), "prize", F.col("going").alias("result_going"),
        F.col("distance").alias("result_distance"), F.col("jockey_id").alias("result_jockey_id"),
        F.col("trainer_id").alias("result_trainer_id"))
    lt = late.select(
        "race_key", "horse_no", F.col("going").alias("late_going"), F.col("win_odds").alias("late_win_odds"),
        F.col("place_odds").alias("late_place_odds"), F.col("jockey_id").alias("late_jockey_id"),
        F.col("carried_weight").alias("late_carried_weight"), F.col("body_weight").alias("late_body_weight"),
        F.col("idm").alias("late_idm"))
    df = (
        e.join(c, "race_key", "inner")
        .join(m, ["meeting_key", "race_date"], "inner")
        .join(horse, "horse_id", "inner")
        .join(r, ["race_key", "horse_no"], "left")
        .join(lt, ["race_key", "horse_no"], "left")
    )
    meeting_going = F.when(F.col("surface") == "dirt", F.col("dirt_going")).otherwise(F.col("turf_going"))
    meeting_variant = F.when(F.col("surface") == "dirt", F.col("dirt_variant")).otherwise(F.col("turf_variant"))
    return df.select(
        "race_key", "horse_no", "horse_id", "race_date", "start_ts", "venue", "surface", "distance", "field_size",
        F.coalesce("late_jockey_id", "entry_jockey_id").alias("jockey_id"), "trainer_id",
        F.coalesce("late_carried_weight", "entry_carried_weight").alias("carried_weight"),
        F.col("late_body_weight").alias("body_weight"),
        F.coalesce("late_going", meeting_going).alias("going_forecast"),
        "sex", (F.months_between("start_ts", "birth_date") / 12).alias("age"),
        "position", "finish_time", "win_odds", "place_odds",
        # extra columns used by the feature jobs
        "meeting_key", "grade", "draw", "entry_jockey_id", "entry_idm", "rest_reason", "stable_entry_date",
        *VENDOR_INDICES, "birth_date", "sire_family",
        F.coalesce("has_result", F.lit(False)).alias("has_result"), "anomaly", "result_idm", "track_variant",
        "interference", "last_3f", "result_body_weight", "prize", "result_going", "result_distance",
        "result_jockey_id", "result_trainer_id", "late_going", "late_win_odds", "late_place_odds", "late_idm",
        meeting_going.alias("meeting_going"), meeting_variant.alias("meeting_variant"), "grass_height",
        distance_band(F.col("distance")).alias("distance_band"),
    )


def spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide runner spine of ``source_dir``, written once per run."""
    st = staged(spark, source_dir)
    return st.data.table("runner_spine", lambda: build_runner_spine(
        st.entries(), st.race_cards(), st.meetings(), st.latest_master(), st.results(), st.late_info()))


def runner_spine(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per declared runner under the before/after join rule."""
    return spine(spark, source_dir).select(*SPINE_COLUMNS)


def horse_window() -> Window:
    """Start-ordered window over each horse's runs."""
    return Window.partitionBy("horse_id").orderBy(*start_order())


def reverse_start_order() -> list[Column]:
    """Start order reversed, for passes that read later rows."""
    return [F.col("race_date").desc(), F.col("start_ts").desc_nulls_last(), F.col("race_key").desc(),
            F.col("horse_no").desc()]
