"""What the feeds had delivered by the evening before a race.

Histories by race date take every earlier result for known. Results can arrive weeks late, though, so a
model trained on such histories sees more than it will on a race day. Here a result counts from the day after
both its race and its publication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.functions.text import clean, key_of
from formbook.operators.dedup import desc_text, keep_first
from formbook.plans.features import KEY
from formbook.plans.spine import spine
from formbook.plans.staging import RACE_KEY_PARTS, staged

FILE_DATE = r"^[A-Za-z]+([0-9]{2})([0-9]{2})([0-9]{2})"


def file_date(name: Column) -> Column:
    """The date in a feed file's name: ``SED190602.txt`` is of 2 June 2019; years from 69 on are 19yy."""
    yy, month, day = (F.regexp_extract(name, FILE_DATE, k) for k in (1, 2, 3))
    return F.try_to_date(F.concat(F.when(yy >= "69", "19").otherwise("20"), yy, month, day), "yyyyMMdd")


def published_on(race_results: DataFrame) -> DataFrame:
    """``race_key, horse_no, published``: the first day on which a file held the runner's result."""
    days = race_results.select(key_of(*RACE_KEY_PARTS).alias("race_key"), clean("horse_no").alias("horse_no"), file_date(clean("file_name")).alias("day"))
    return days.dropna().groupBy(*KEY).agg(F.min("day").alias("published"))


def known_record(runs: DataFrame, who: str) -> DataFrame:
    """``who, race_date, runs, places, ran``: results known, places among them and all runs before each race date.

    ``runs`` has ``race_date``, ``placed`` and ``known_from``, the last day on which the result was still
    unknown. Totals run over a row per day, so a rider with a third of all rides stays a short table.
    """
    runs = runs.where(F.col(who).isNotNull())
    ran = runs.groupBy(who, F.col("race_date").alias("day")).agg(F.count("*").alias("ran"), F.lit(0).alias("runs"), F.lit(0).alias("places"))
    known = runs.where("known_from IS NOT NULL").groupBy(who, F.col("known_from").alias("day")).agg(
        F.lit(0).alias("ran"), F.count("*").alias("runs"), F.count_if("placed").alias("places"))
    days = ran.unionByName(known).groupBy(who, "day").agg(*(F.sum(c).alias(c) for c in ("ran", "runs", "places")))
    before = Window.partitionBy(who).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select(who, F.col("day").alias("race_date"), F.col("ran").alias("today"), *(F.coalesce(F.sum(c).over(before), F.lit(0)).cast("int").alias(c) for c in ("runs", "places", "ran")))
    return totals.where("today > 0").drop("today")


def valid_versions(horse_master: DataFrame) -> DataFrame:
    """``horse_id, horse_name, sex, after, until``: the version that holds for races after ``after`` up to ``until``."""
    versions = keep_first(horse_master, ["horse_id", "data_date"], desc_text("horse_name", "sire_line_code", "sex"))
    following = F.lead("data_date").over(Window.partitionBy("horse_id").orderBy("data_date"))
    return versions.select("horse_id", "horse_name", "sex", F.col("data_date").alias("after"), following.alias("until"))


def known_before_race_of(sp: DataFrame, race_results: DataFrame, horse_master: DataFrame) -> DataFrame:
    """A row per runner with the master version and the records that the feeds had delivered before its race date."""
    runners = sp.select(*KEY, "horse_id", "jockey_id", "trainer_id", "race_date", F.coalesce(F.col("position") <= 3, F.lit(False)).alias("placed"))
    published = F.when(F.col("published").isNotNull(), F.greatest("race_date", "published"))
    runs = runners.join(published_on(race_results), KEY, "left").withColumn("known_from", published)
    out = runners
    for role in ("horse", "jockey", "trainer"):
        record = known_record(runs, f"{role}_id").withColumnsRenamed({c: f"{role}_{c}" for c in ("runs", "places", "ran")})
        out = out.join(record, [f"{role}_id", "race_date"], "left")
    versions = valid_versions(horse_master).withColumnRenamed("horse_id", "version_of")
    holds = (F.col("horse_id") == F.col("version_of")) & (F.col("race_date") > F.col("after")) & (F.col("until").isNull() | (F.col("race_date") <= F.col("until")))
    counts = [c for role in ("horse", "jockey", "trainer") for c in (f"{role}_runs", f"{role}_places")]
    out = out.join(versions, holds, "left").withColumn("horse_pending", F.col("horse_ran") - F.col("horse_runs")).fillna(0, [*counts, "horse_pending"])
    return out.select(*KEY, "horse_name", "sex", *counts[:2], "horse_pending", *counts[2:])


def known_before_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was really known of each runner's horse, rider and trainer on the evening before its race."""
    st = staged(spark, source_dir)
    return known_before_race_of(spine(spark, source_dir), st.raw("race_results"), st.horse_master())
