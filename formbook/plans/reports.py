"""Betting and evaluation reports on a stand-in market score.

The stand-in probability of a runner is a softmax of the vendor index over its race,
``p = exp(idm / 10) / sum(exp(idm_j / 10))``, over the race's runners that have an index.  Scored
runners are those with a probability and a result; ``actual`` is a place (position <= 3) and the
payout is the runner's place dividend (0 when unpaid).  Any model's probabilities can replace
the stand-in, since the report operators only take column names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.functions.calendar import distance_band, season_index
from formbook.operators import betting, contest, metrics
from formbook.operators.joins import attach_payouts
from formbook.plans.features import KEY, RACE, form_flags_of, prior_record_of
from formbook.plans.spine import spine
from formbook.plans.staging import staged

THRESHOLD = 0.5
SWEEP = [0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]


def scored_runners_of(sp: DataFrame, payouts_long: DataFrame) -> DataFrame:
    """Spine rows with the stand-in probability ``p``, ``actual`` place flag and place ``payout``."""
    df = contest.with_group_softmax(sp, RACE, F.col("entry_idm") / 10.0, "p")
    df = df.filter(F.col("p").isNotNull() & F.col("has_result"))
    df = attach_payouts(df, payouts_long)
    return df.withColumn("actual", F.coalesce(F.col("position") <= 3, F.lit(False))) \
             .withColumn("payout", F.col("place_payout"))


def scored_runners(spark: SparkSession, source_dir: str) -> DataFrame:
    st = staged(spark, source_dir)
    return scored_runners_of(spine(spark, source_dir), st.payouts_long())


def reliable_place_returns_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """What staking 100 to place on every reliable horse would have returned, by year.

    Reliable: at least five earlier runs with a place rate of 0.8 or more.  Bets are the reliable
    runners that have a result; the return is the place dividend of those that placed.
    """
    sp = spine(spark, source_dir)
    flags = form_flags_of(sp).select(*KEY, "reliable")
    bets = sp.filter(F.col("has_result")).join(flags, KEY).filter(F.col("reliable"))
    bets = attach_payouts(bets, staged(spark, source_dir).payouts_long())
    hit = F.coalesce(F.col("position") <= 3, F.lit(False))
    agg = bets.groupBy(F.year("race_date").alias("year")).agg(
        F.count(F.lit(1)).alias("bets"), F.count_if(hit).alias("hits"),
        F.sum(F.when(hit, F.col("place_payout")).otherwise(0)).cast("long").alias("payout"))
    return agg.select(
        "year", "bets", "hits", (F.col("bets") * 100).cast("long").alias("stake"), "payout",
        F.when(F.col("bets") > 0, 100.0 * F.col("hits") / F.col("bets")).otherwise(0.0).alias("hit_rate"),
        F.when(F.col("bets") > 0, F.col("payout") / F.col("bets")).otherwise(0.0).alias("payout_rate"))


def betting_stats(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Flat 100-yen place bets on every scored runner with p >= threshold."""
    return betting.betting_stats(scored_runners(spark, source_dir), "p", "actual", "payout", threshold)


def betting_report(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Betting statistics in long form for all runners and by month, season, year, band, age, grade, venue.

    The report is stored once per run and exported beside it as a gzip CSV with a header."""
    df = scored_runners(spark, source_dir)
    d = F.col("race_date")
    slices = {
        "all": F.lit("all"), "month": F.month(d), "season": season_index(d), "year": F.year(d),
        "distance": F.col("distance_band"), "age": F.floor("age").cast("int"), "grade": F.col("grade"),
        "venue": F.col("venue"),
    }
    report = betting.betting_report(df, "p", "actual", "payout", threshold, slices)
    data = staged(spark, source_dir).data
    stored = data.table(f"betting_report_{int(round(threshold * 1000))}", lambda: report)
    data.export_csv(f"betting_report_{int(round(threshold * 1000))}_csv", stored)
    return stored


def threshold_sweep(spark: SparkSession, source_dir: str) -> DataFrame:
    """Betting statistics at each confidence threshold from 0.2 to 0.9."""
    return betting.threshold_sweep(scored_runners(spark, source_dir), "p", "actual", "payout", SWEEP)


def value_bets_of(scored: DataFrame, sp: DataFrame) -> DataFrame:
    """What 100 on every runner to win returns, by how far ``p`` lies above the market's probability.

    The market's probability is the runner's share of ``1 / odds`` over all runners of the race with
    positive odds, so the bookmaker's margin falls out. ``band`` 20 holds gaps from 20 % to under 30 %.
    """
    inverse = F.when(F.col("late_win_odds") > 0, 1 / F.col("late_win_odds"))
    market = sp.select(*KEY, (inverse / F.sum(inverse).over(Window.partitionBy(RACE))).alias("market")).dropna(subset=["market"])
    edge = F.round(F.col("p") - F.col("market"), 6).cast("decimal(9,6)")  # exact at the edges of the bands
    df = scored.join(market, KEY).withColumn("band", (F.floor(edge * 10) * 10).cast("int"))
    runners = F.count(F.lit(1))
    return df.groupBy("band").agg(
        runners.alias("runners"), F.count_if(F.col("position") == 1).alias("wins"), F.avg("p").alias("mean_p"),
        F.avg("market").alias("mean_market"), (F.count_if(F.col("position") == 1) / runners).alias("win_share"),
        (runners * betting.STAKE).alias("stake"), F.sum("win_payout").cast("long").alias("payout"),
        (100.0 * F.sum("win_payout") / (runners * betting.STAKE)).alias("payout_rate"))


def value_bets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where the stand-in probability disagrees with the betting market, and what win bets return there."""
    return value_bets_of(scored_runners(spark, source_dir), spine(spark, source_dir))


def naive_baseline(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Uninformed predictors: bet on every runner, and a seeded coin flip per runner."""
    df = scored_runners(spark, source_dir)
    df = df.withColumn("_coin", betting.seeded_uniform(seed, "race_key", "horse_no") < 0.5)
    parts = []
    for name, bet in (("bet_all", F.lit(True)), ("coin_flip", F.col("_coin"))):
        agg = df.agg(*betting.stats_columns(bet, F.col("actual"), F.col("payout")), F.count(F.lit(1)).alias("_n"),
                     F.avg((bet == F.col("actual")).cast("double")).alias("accuracy"))
        parts.append(betting.finish_rates(agg, ["accuracy"]).select(F.lit(name).alias("strategy"), "*"))
    return parts[0].unionByName(parts[1])


def profit_curve(spark: SparkSession, source_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """Monthly and cumulative flat-stake profit of the place bets at the threshold."""
    t = betting.check_threshold(threshold)
    df = scored_runners(spark, source_dir).filter(F.col("p") >= t)
    monthly = df.groupBy(F.date_format("race_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("bets"),
        F.sum(F.when(F.col("actual"), F.col("payout")).otherwise(0) - 100).cast("long").alias("profit"))
    # one row per month: the running sum runs over a calendar-bounded table
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("cumulative_profit", F.sum("profit").over(w).cast("long"))


def settle_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pick bets by fixed rules on p and settle each pick as a win and as a place bet."""
    st = staged(spark, source_dir)
    df = scored_runners(spark, source_dir)
    w = Window.partitionBy(RACE).orderBy(F.col("p").desc(), F.col("horse_no").asc())
    df = df.withColumn("_pick", F.row_number().over(w)).withColumn("_next_p", F.lead("p", 1).over(w))
    first = F.col("_pick") == 1
    rules = {
        "top_pick": first,
        "clear_lead": first & (F.col("_next_p").isNull() | (F.col("p") - F.col("_next_p") > 0.25)),
        "long_shot": (F.col("p") > 0.6) & F.col("win_odds").between(50, 70),
    }
    pos = F.col("position")
    settle = {"win": (F.coalesce(pos == 1, F.lit(False)), F.col("win_payout")),
              "place": (F.coalesce(pos <= 3, F.lit(False)), F.col("place_payout"))}
    items = [F.struct(F.lit(r).alias("rule"), F.lit(b).alias("bet_type"), F.coalesce(cond, F.lit(False)).alias("bet"),
                      hit.alias("hit"), pay.alias("pay"))
             for r, cond in rules.items() for b, (hit, pay) in settle.items()]
    ex = df.select(F.explode(F.array(*items)).alias("x")).select("x.*")
    agg = ex.groupBy("rule", "bet_type").agg(
        F.count_if("bet").alias("bets"), F.count_if(F.col("bet") & F.col("hit")).alias("hits"),
        F.sum(F.when(F.col("bet") & F.col("hit"), F.col("pay")).otherwise(0)).cast("long").alias("payout"))
    return agg.select("rule", "bet_type", "bets", "hits", (F.col("bets") * 100).cast("long").alias("stake"), "payout",
                      F.when(F.col("bets") > 0, F.col("payout") / F.col("bets")).otherwise(0.0).alias("payout_rate"))


def kelly_fractions(spark: SparkSession, source_dir: str, multiplier: float = 0.2) -> DataFrame:
    """Kelly stake fraction per scored runner from p and the late win odds."""
    df = scored_runners(spark, source_dir)
    odds = F.col("late_win_odds")
    return df.select(*KEY, "p", odds.alias("odds"), betting.kelly_fraction(odds, F.col("p"), multiplier).alias("fraction"))


CONFIDENCES = (0.5, 0.65, 0.8)
MULTIPLIERS = (0.1, 0.2, 0.3)


def compounded_returns(spark: SparkSession, source_dir: str, start: float = 10_000.0) -> DataFrame:
    """Bankroll path per (confidence, Kelly multiplier), compounding fractional place bets by day."""
    df = scored_runners(spark, source_dir)
    grid = F.array(*[F.struct(F.lit(c).alias("confidence"), F.lit(m).alias("multiplier"))
                     for c in CONFIDENCES for m in MULTIPLIERS])
    ex = df.select("race_date", "p", "actual", F.col("place_odds").alias("odds"), F.explode(grid).alias("g")).select(
        "race_date", "p", "actual", "odds", "g.confidence", "g.multiplier")
    odds = F.col("odds")
    b = odds - 1
    f = F.when(odds.isNotNull() & (b > 0), F.greatest((b * F.col("p") - (1 - F.col("p"))) / b, F.lit(0.0))
               * F.col("multiplier")).otherwise(0.0)
    ex = ex.withColumn("_f", f)
    bet = (F.col("p") >= F.col("confidence")) & (F.col("_f") > 0)
    r = F.when(F.col("actual"), F.col("odds") - 1).otherwise(-1.0)
    daily = ex.groupBy("confidence", "multiplier", "race_date").agg(
        F.count_if(bet).alias("bets"), F.product(F.when(bet, 1 + F.col("_f") * r).otherwise(1.0)).alias("_growth"))
    w = Window.partitionBy("confidence", "multiplier").orderBy("race_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("confidence", "multiplier", "race_date", "bets",
                        (F.lit(start) * F.product("_growth").over(w)).alias("bankroll"))


# --------------------------------------------------------------------------- evaluation of the score

def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and log loss of p >= 0.5 against actual placing."""
    return metrics.classification_metrics(scored_runners(spark, source_dir), "actual", "p", THRESHOLD)


def confusion_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and row-normalised shares of actual versus predicted placing."""
    return metrics.confusion_matrix(scored_runners(spark, source_dir), "actual", F.col("p") >= THRESHOLD)


def roc_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """ROC points of p against actual placing, with the trapezoid area under the curve."""
    return metrics.roc_curve(scored_runners(spark, source_dir), "actual", "p")


def error_by_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Misclassification rate of p >= 0.5 per venue, surface, going, distance band and sex."""
    df = scored_runners(spark, source_dir)
    dims = {"venue": F.col("venue"), "surface": F.col("surface"), "going_forecast": F.col("going_forecast"),
            "distance_band": distance_band(F.col("distance"), "four"), "sex": F.col("sex")}
    return metrics.error_by_slice(df, "actual", F.col("p") >= THRESHOLD, dims)


def group_softmax(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-runner index scores turned into win probabilities summing to one per race."""
    sp = spine(spark, source_dir).filter(F.col("entry_idm").isNotNull())
    return contest.with_group_softmax(sp, RACE, F.col("entry_idm") / 10.0, "prob").select(*KEY, "prob")


def pick_hit_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of races where the top-scored runner wins or places, or any of the top three places."""
    sp = spine(spark, source_dir).filter(F.col("entry_idm").isNotNull() & F.col("has_result") & F.col("position").isNotNull())
    return metrics.pick_hit_rates(sp, RACE, "entry_idm", "position", "horse_no")


def ranking_ndcg(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean per-race NDCG and MAP of the index ordering against finish relevance at 1, 3, 5 and all."""
    sp = spine(spark, source_dir).filter(F.col("entry_idm").isNotNull() & F.col("has_result"))
    sp = sp.withColumn("_rel", F.coalesce(F.greatest(4 - F.col("position"), F.lit(0)), F.lit(0)))
    return metrics.ranking_metrics(sp, RACE, "_rel", "entry_idm", "horse_no")
