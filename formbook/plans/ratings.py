"""Horse ratings: overall TrueSkill, ratings per condition, and the evenness of each field."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.operators import ratings
from formbook.plans.conditions import race_conditions_of
from formbook.plans.features import KEY
from formbook.plans.spine import spine
from formbook.plans.staging import staged
from formbook.sources.tables import RaceData


def _participants(sp: DataFrame) -> DataFrame:
    """Runners with a finishing position, ranked by position then horse number (no draws), in start order."""
    df = sp.filter(F.col("has_result") & F.col("position").isNotNull())
    rank = F.row_number().over(Window.partitionBy("race_key").orderBy("position", "horse_no"))
    # A race without a start time comes first on its day.
    at = F.concat_ws(" ", F.col("race_date").cast("string"), F.coalesce(F.col("start_ts").cast("string"), F.lit("")), "race_key")
    return df.select(*KEY, "horse_id", F.col("race_date").alias("day"), at.alias("at"), rank.alias("rank"))


def _workdir(spark: SparkSession, source_dir: str, name: str) -> str:
    return RaceData.of(spark, source_dir).path(f"{name}_{uuid.uuid4().hex}")


def skill_ratings_of(spark: SparkSession, sp: DataFrame, workdir: str, contests: int = 4000, compact_every: int = 16) -> DataFrame:
    parts = _participants(sp).withColumns({"contest": F.col("race_key"), "entity": F.col("horse_id")})
    rated = ratings.rate_contests(parts, workdir, contests, compact_every)
    return parts.join(rated, ["contest", "entity"]).select(
        *KEY, "horse_id", "mu_before", "sigma_before", "mu_after", "sigma_after",
        (F.col("mu_before") - 3 * F.col("sigma_before")).alias("conservative"))


def skill_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """TrueSkill rating of every horse before and after each race, processed in time order."""
    data = RaceData.of(spark, source_dir)
    return data.table("skill_ratings", lambda: skill_ratings_of(
        spark, spine(spark, source_dir), _workdir(spark, source_dir, "skill_rating_waves")))


def contest_quality_of(rated: DataFrame) -> DataFrame:
    """Draw probability of each field of single entrants, from sums over its runners."""
    mu, beta2 = F.col("mu_before"), ratings.BETA ** 2
    v = F.pow("sigma_before", F.lit(2)) + beta2
    s = rated.groupBy("race_key").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.sum(F.ln(v)).alias("ln_v"), F.sum(1 / v).alias("inverse"),
        F.sum(mu * mu / v).alias("squares"), F.sum(mu / v).alias("means"))
    ln_q = (F.ln("n") + (F.col("n") - 1) * F.ln(F.lit(beta2)) - F.col("ln_v") - F.ln("inverse")
            - F.col("squares") + F.col("means") * F.col("means") / F.col("inverse")) / 2
    return s.select("race_key", "n", F.when(F.col("n") == 1, 1.0).otherwise(F.exp(ln_q)).alias("quality"))


def contest_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """How evenly matched each race's field is, 0 to 1, from the runners' pre-race ratings."""
    return contest_quality_of(skill_ratings(spark, source_dir))


SCOPES = ("surface", "band", "going")


def conditional_ratings_of(spark: SparkSession, sp: DataFrame, conditions: DataFrame, workdir: str) -> DataFrame:
    parts = _participants(sp).join(sp.select(*KEY, "surface"), KEY).join(
        conditions.select("race_key", "distance_band", "going_actual"), "race_key", "left")
    scope_value = {
        "surface": F.when(F.col("surface").isin("turf", "dirt"), F.col("surface")),
        "band": F.col("distance_band"),
        "going": F.substring("going_actual", 1, 1),
    }
    items = F.array(*[F.struct(F.lit(k).alias("kind"), v.alias("value")) for k, v in scope_value.items()])
    ex = parts.select("*", F.explode(items).alias("_s")).select("*", "_s.kind", "_s.value").drop("_s")
    ex = ex.filter(F.col("value").isNotNull())
    ex = ex.withColumn("contest", F.concat_ws("|", "race_key", "kind")) \
           .withColumn("entity", F.concat_ws("|", "horse_id", "kind", "value")) \
           .withColumn("apart", F.concat_ws("|", "kind", "value"))
    rated = ratings.rate_contests(ex, workdir)
    got = ex.join(rated, ["contest", "entity"]).groupBy(*KEY).pivot("kind", list(SCOPES)).agg(F.first("mu_before"))
    base = sp.filter(F.col("has_result") & F.col("position").isNotNull()).select(*KEY)
    out = base.join(got, KEY, "left").select(*KEY, *[F.col(k).alias(f"mu_{k}") for k in SCOPES])
    mus = [F.col(f"mu_{k}") for k in SCOPES]
    n = sum(F.when(m.isNotNull(), 1).otherwise(0) for m in mus)
    total = sum(F.coalesce(m, F.lit(0.0)) for m in mus)
    return out.withColumn("aptitude", F.when(n > 0, total / n))


def conditional_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings per horse by surface, distance band and going group; today's aptitude is their mean."""
    st = staged(spark, source_dir)
    conds = race_conditions_of(st.race_cards(), st.meetings(), st.late_info(), st.results())
    return st.data.table("conditional_ratings", lambda: conditional_ratings_of(
        spark, spine(spark, source_dir), conds, _workdir(spark, source_dir, "conditional_rating_waves")))
