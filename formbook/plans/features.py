"""Runner-grain feature jobs over the runner spine.

``*_of(spine)`` builders take the wide spine and return the key plus their features, so marts can
compose them; the ``(spark, source_dir)`` jobs read the stored spine of an input folder.

History features follow the start order of the spine (race_date, start_ts nulls first, race_key,
horse_no) and only ever read earlier rows, except the jobs marked descriptive.  Horse histories
use windows partitioned by the horse (a horse's career is short).  Rider and trainer histories
use the skew-safe day-split form from :mod:`formbook.operators.history`, because a few riders
and trainers take a large share of all rides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.operators import contest, history
from formbook.operators.joins import attach_payouts
from formbook.plans.spine import reverse_start_order, spine, start_order, within_day_order
from formbook.plans.staging import staged

KEY = ["race_key", "horse_no"]
H = "horse_id"
RACE = "race_key"

# Weights of the fixed-weight lag score: least-squares weights of placing on the three previous starts.
LAG_SCORE_WEIGHTS = (0.2927557, 0.14651419, 0.10043724)

# Rest reason codes that excuse a poor run three starts ago (breaks for spells, injury or illness).
EXCUSED_REST_REASONS = ["01", "02", "03", "04", "05", "06", "07"]


def _placed(c: str | Column = "position") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c <= 3, F.lit(False))


def _won(c: str | Column = "position") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c == 1, F.lit(False))


def by_horse(sp: DataFrame) -> DataFrame:
    """One shuffle on the horse serves every (horse, context) window that follows."""
    return sp.repartition(H)


# --------------------------------------------------------------------------- labels

def runner_outcomes_of(sp: DataFrame, payouts_long: DataFrame) -> DataFrame:
    pos = F.col("position")
    df = sp.select(
        *KEY,
        F.when(pos == 1, 1).otherwise(0).alias("win"),
        F.when(pos <= 3, 1).otherwise(0).alias("place"),
        F.when(pos.isNull(), None).when(pos <= 3, 0).when(pos <= 8, 1).otherwise(2).cast("int").alias("position_class"),
        F.when(pos == 1, 10).when(pos == 2, 5).when(pos == 3, 3).otherwise(0).alias("relevance"),
    )
    return attach_payouts(df, payouts_long).select(
        *KEY, "win", "place", "position_class", "relevance", F.col("win_payout").cast("int"),
        F.col("place_payout").cast("int"))


def runner_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Win and place flags, position class, ranking relevance and payouts per runner."""
    return runner_outcomes_of(spine(spark, source_dir), staged(spark, source_dir).payouts_long())


# --------------------------------------------------------------------------- career record

def prior_record_of(sp: DataFrame) -> DataFrame:
    rec = history.prior_record(H, start_order())
    return by_horse(sp).select(*KEY, *[c.alias(n) for n, c in rec.items()])


def prior_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each horse's runs, wins, places and rates before each start."""
    return prior_record_of(spine(spark, source_dir))


def previous_starts_of(sp: DataFrame) -> DataFrame:
    lags = history.lag_features(H, start_order(), {"position": "position", "distance": "result_distance", "idm": "result_idm"}, 3)
    return by_horse(sp).select(*KEY, *[c.alias(n) for n, c in lags.items()])


def previous_starts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, distance and vendor index of the horse's previous three starts."""
    return previous_starts_of(spine(spark, source_dir))


def form_flags_of(sp: DataFrame) -> DataFrame:
    rec = history.prior_record(H, start_order())
    lags = history.lag_features(H, start_order(), {"position": "position", "interference": "interference", "rest": "rest_reason"}, 3)
    df = by_horse(sp).select(*KEY, *[c.alias(n) for n, c in {**rec, **lags}.items()])
    p = [F.col(f"position_{k}") for k in (1, 2, 3)]
    excused = F.lit(False)
    for k in (1, 2, 3):
        excused = excused | F.coalesce((p[k - 1] > 3) & (F.col(f"interference_{k}") >= 1), F.lit(False))
    excused = excused | F.coalesce(F.col("rest_3").isin(EXCUSED_REST_REASONS) & (p[2] > 3), F.lit(False))
    placed_count = sum(F.when(_placed(x), 1).otherwise(0) for x in p)
    reliable = F.coalesce((F.col("prior_runs") >= 5) & (F.col("place_rate") >= 0.8), F.lit(False))
    return df.select(
        *KEY, reliable.alias("reliable"), excused.alias("excused"), (placed_count == 2).alias("two_of_three"),
        (excused & (placed_count == 2)).alias("excused_two_of_three"),
    )


def form_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reliable, excused-poor-run, two-of-three and combined form flags per runner."""
    return form_flags_of(spine(spark, source_dir))


def win_place_streaks_of(sp: DataFrame) -> DataFrame:
    df = history.with_streaks(by_horse(sp), H, start_order(), {"win_streak": _won(), "place_streak": _placed()})
    return df.select(*KEY, "win_streak", "place_streak")


def win_place_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Consecutive wins and places a horse brings into each start."""
    return win_place_streaks_of(spine(spark, source_dir))


def days_since_previous_of(sp: DataFrame) -> DataFrame:
    ds = history.days_since(H, start_order(), "race_date", 3)
    return by_horse(sp).select(
        *KEY, *[c.alias(n) for n, c in ds.items()],
        history.change_since_last(H, start_order(), "body_weight").cast("int").alias("weight_change"),
        history.change_since_last(H, start_order(), "distance").cast("int").alias("distance_change"),
    )


def days_since_previous(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days since the previous three starts; body weight and distance change since the last."""
    return days_since_previous_of(spine(spark, source_dir))


def prior_earnings_of(sp: DataFrame) -> DataFrame:
    w = history.prior_frame(H, start_order())
    prize = F.coalesce(F.col("prize"), F.lit(0.0))
    runs = F.count(F.lit(1)).over(w)
    to_date = F.coalesce(F.sum(prize).over(w), F.lit(0.0))
    wins = F.coalesce(F.sum(F.when(_won(), 1).otherwise(0)).over(w), F.lit(0))
    win_prize = F.coalesce(F.sum(F.when(_won(), prize).otherwise(0.0)).over(w), F.lit(0.0))
    return by_horse(sp).select(
        *KEY, to_date.alias("prize_to_date"),
        F.coalesce(F.try_divide(to_date, runs), F.lit(0.0)).alias("prize_per_run"),
        F.coalesce(F.try_divide(win_prize, wins), F.lit(0.0)).alias("win_prize_per_win"),
    )


def prior_earnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prize money earned before each start, per run, and from wins per win."""
    return prior_earnings_of(spine(spark, source_dir))


def recent_place_rate_of(sp: DataFrame) -> DataFrame:
    horse = by_horse(sp).select(*KEY, "jockey_id", "race_date", "start_ts", "position",
                                history.recent_rate(H, start_order(), _placed(), 5, "fixed").alias("horse_place_rate_last5"))
    jockey = jockey_recent_rate(horse, 5)
    return jockey.select(*KEY, "horse_place_rate_last5", "jockey_place_rate_last5")


def jockey_recent_rate(df: DataFrame, n: int) -> DataFrame:
    """Rider place rate over the rider's last n earlier rides, divided by the rides found (skew-safe)."""
    J = "jockey_id"
    rides = df.filter(F.col(J).isNotNull())
    rides = history.sequence_numbers(rides, J, "race_date", within_day_order(), "_seq")
    rides = history.prior_totals(rides, J, "race_date", within_day_order(), {"_cum_places": F.when(_placed(), 1).otherwise(0)})
    rides = history.trailing_sum(rides, J, "_seq", {"_last_places": None}, {"_last_places": "_cum_places"}, n)
    found = F.least(F.col("_seq") - 1, F.lit(n))
    rides = rides.select(*KEY, F.when(found > 0, F.col("_last_places") / found).alias(f"jockey_place_rate_last{n}"))
    return df.join(rides, KEY, "left")


def recent_place_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place rate over the last five starts: horse (fixed denominator) and rider (observed count)."""
    return recent_place_rate_of(spine(spark, source_dir))


def prior_record_by_context_of(sp: DataFrame) -> DataFrame:
    cols = []
    for ctx, name in (("venue", "venue"), ("surface", "surface"), ("distance_band", "band")):
        w = Window.partitionBy(H, ctx).orderBy(*start_order()).rowsBetween(Window.unboundedPreceding, -1)
        today = F.col(ctx).isNotNull()
        runs = F.when(today, F.count(F.lit(1)).over(w)).otherwise(0)
        places = F.when(today, F.coalesce(F.sum(F.when(_placed(), 1).otherwise(0)).over(w), F.lit(0))).otherwise(0)
        cols += [runs.cast("int").alias(f"runs_same_{name}"), places.cast("int").alias(f"places_same_{name}")]
    return by_horse(sp).select(*KEY, *cols)


def prior_record_by_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earlier runs and places under today's venue, surface and distance band."""
    return prior_record_by_context_of(spine(spark, source_dir))


def trainer_strict_prior_record_of(sp: DataFrame) -> DataFrame:
    T = "trainer_id"
    ts = F.col("start_ts")
    instant = F.coalesce(F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts), F.lit(0))
    df = sp.select(*KEY, T, "race_date", "start_ts", "position")
    known = history.prior_totals(
        df.filter(F.col(T).isNotNull()), T, "race_date", within_day_order(),
        {"trainer_prior_runs": F.lit(1), "trainer_prior_wins": F.when(_won(), 1).otherwise(0),
         "trainer_prior_places": F.when(_placed(), 1).otherwise(0)},
        instant=instant,
    ).select(*KEY, "trainer_prior_runs", "trainer_prior_wins", "trainer_prior_places")
    out = df.join(known, KEY, "left")
    runs, wins, places = (F.coalesce(F.col(c), F.lit(0)).cast("int") for c in
                          ("trainer_prior_runs", "trainer_prior_wins", "trainer_prior_places"))
    return out.select(*KEY, runs.alias("trainer_prior_runs"), wins.alias("trainer_prior_wins"),
                      places.alias("trainer_prior_places"),
                      F.try_divide(places.cast("double"), runs).alias("trainer_place_rate"))


def trainer_strict_prior_record(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trainer record before each start; stablemates starting together never see each other."""
    return trainer_strict_prior_record_of(spine(spark, source_dir))


def horse_jockey_partnership_of(sp: DataFrame) -> DataFrame:
    pw = Window.partitionBy(H, "jockey_id").orderBy(*start_order()).rowsBetween(Window.unboundedPreceding, -1)
    has_j = F.col("jockey_id").isNotNull()
    runs = F.when(has_j, F.count(F.lit(1)).over(pw)).otherwise(0).cast("int")
    places = F.when(has_j, F.coalesce(F.sum(F.when(_placed(), 1).otherwise(0)).over(pw), F.lit(0))).otherwise(0).cast("int")
    last = F.lag("jockey_id", 1).over(history.entity_window(H, start_order()))
    df = by_horse(sp).select(*KEY, runs.alias("pair_runs"), places.alias("pair_places"),
                             F.coalesce(F.col("jockey_id") == last, F.lit(False)).alias("same_jockey_as_last"))
    return df.select(*KEY, "pair_runs", "pair_places",
                     F.try_divide(F.col("pair_places").cast("double"), F.col("pair_runs")).alias("pair_place_rate"),
                     (F.col("pair_runs") < 2).alias("few_together"), "same_jockey_as_last")


def horse_jockey_partnership(spark: SparkSession, source_dir: str) -> DataFrame:
    """Record of the horse with today's rider before the start, and rider continuity."""
    return horse_jockey_partnership_of(spine(spark, source_dir))


def weight_vs_history_of(sp: DataFrame) -> DataFrame:
    bw = F.col("body_weight")
    mean_all = history.prior_mean(H, start_order(), bw)
    mean_placed = history.prior_mean(H, start_order(), bw, _placed())
    df = by_horse(sp).select(*KEY, bw.alias("_bw"), mean_all.alias("_ma"), mean_placed.alias("_mp"))

    def diff(m):
        return F.when(F.col("_bw").isNotNull(), F.when(F.col(m).isNotNull(), F.col("_bw") - F.col(m)).otherwise(0.0))

    def ratio(m):
        return F.when(F.col("_bw").isNotNull(), F.when(F.col(m).isNotNull(), F.try_divide(F.col("_bw") - F.col(m), F.col(m))).otherwise(0.0))

    return df.select(*KEY, diff("_ma").alias("weight_diff_all"), ratio("_ma").alias("weight_ratio_all"),
                     diff("_mp").alias("weight_diff_placed"), ratio("_mp").alias("weight_ratio_placed"))


def weight_vs_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Today's body weight against the horse's earlier mean weight, over all and placed runs."""
    return weight_vs_history_of(spine(spark, source_dir))


def ever_placed_on_fast_track_of(sp: DataFrame) -> DataFrame:
    tv = F.col("track_variant")
    return by_horse(sp).select(
        *KEY,
        history.ever_before(H, start_order(), _placed() & (tv <= -10)).alias("placed_on_fast"),
        history.ever_before(H, start_order(), _placed() & (tv >= 10)).alias("placed_on_slow"),
    )


def ever_placed_on_fast_track(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the horse has placed before on a fast or on a slow track."""
    return ever_placed_on_fast_track_of(spine(spark, source_dir))


def form_scores_of(sp: DataFrame) -> DataFrame:
    rec = history.prior_record(H, start_order())
    lags = history.lag_features(H, start_order(), {"position": "position"}, 3)
    last5 = history.recent_rate(H, start_order(), _placed(), 5, "fixed")
    df = by_horse(sp).select(*KEY, rec["prior_runs"].alias("_runs"), rec["prior_places"].alias("_places"),
                             last5.alias("_last5"), *[c.alias(n) for n, c in lags.items()])
    career = F.coalesce(F.try_divide(F.col("_places").cast("double"), F.col("_runs")), F.lit(0.0))
    p = [F.col(f"position_{k}") for k in (1, 2, 3)]
    any_null = p[0].isNull() | p[1].isNull() | p[2].isNull()
    sq = F.when(any_null, 0).otherwise(sum((x - 1) * (x - 1) for x in p)).cast("int")
    lag_score = sum(F.lit(w) * F.when(_placed(x), 1.0).otherwise(0.0) for w, x in zip(LAG_SCORE_WEIGHTS, p))
    return df.select(*KEY, (0.4 * career + 0.6 * F.col("_last5")).alias("blended_place_rate"),
                     sq.alias("sq_position_sum"), lag_score.alias("lag_score"))


def form_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Blended place rate, squared-position sum of the last three starts and a fixed-weight lag score."""
    return form_scores_of(spine(spark, source_dir))


# --------------------------------------------------------------------------- field comparisons

def normalized_in_race_of(sp: DataFrame) -> DataFrame:
    g = Window.partitionBy(RACE)
    t = F.col("finish_time")
    lo, hi, sd = F.min(t).over(g), F.max(t).over(g), F.stddev_pop(t).over(g)
    norm_pos = F.when(F.col("field_size") > 1, (F.col("position") - 1) / (F.col("field_size") - 1))
    return sp.select(
        *KEY, norm_pos.cast("double").alias("norm_position"),
        F.when(hi - lo != 0, (t - lo) / (hi - lo)).alias("norm_time"),
        F.coalesce(F.when(sd != 0, t / sd), F.lit(0.0)).alias("time_over_sd"),
    )


def normalized_in_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position and finish time normalised within each race."""
    return normalized_in_race_of(spine(spark, source_dir))


def finishers_ahead_behind_gaps_of(sp: DataFrame) -> DataFrame:
    gaps = contest.neighbour_gaps(RACE, "finish_time", 5)
    return sp.select(*KEY, *[c.alias(n) for n, c in gaps.items()])


def finishers_ahead_behind_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Own finish time minus that of the 1st-5th finisher behind and ahead."""
    return finishers_ahead_behind_gaps_of(spine(spark, source_dir))


def gap_to_third_of(sp: DataFrame) -> DataFrame:
    df = contest.with_gap_to_rank(sp.select(*KEY, "position", "finish_time"), RACE, "finish_time",
                                  {"gap_to_winner": 1, "gap_to_third_finisher": 3}, {"gap_to_position_3": 3})
    return df.select(*KEY, "gap_to_winner", "gap_to_third_finisher", "gap_to_position_3")


def gap_to_third(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish-time gap to the winner and to the third finisher under both definitions of third."""
    return gap_to_third_of(spine(spark, source_dir))


def fractional_rank_in_race_of(sp: DataFrame) -> DataFrame:
    return sp.select(*KEY, contest.fractional_rank(RACE, "last_3f").alias("last_3f_frac_rank"),
                     contest.fractional_rank(RACE, "finish_time").alias("finish_time_frac_rank"))


def fractional_rank_in_race(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average-rank percentile of last-three-furlong and finish time within each race."""
    return fractional_rank_in_race_of(spine(spark, source_dir))


def young_share_of_field_of(sp: DataFrame) -> DataFrame:
    n = contest.group_count(RACE, F.col("age") < 5)
    return sp.select(*KEY, n.cast("int").alias("young_count"),
                     F.when(F.col("field_size") != 0, n / F.col("field_size")).alias("young_share"))


def young_share_of_field(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and share of runners under five years old in each race, the runner included."""
    return young_share_of_field_of(spine(spark, source_dir))


def competitor_stats_of(sp: DataFrame) -> DataFrame:
    df = contest.with_others_stats(sp.select(*KEY, "entry_idm", "age"), RACE, "horse_no",
                                   {"idm": "entry_idm", "age": "age"})
    return df.select(*KEY, *[f"{x}_{s}" for x in ("idm", "age") for s in
                             ("others_max", "others_min", "others_mean", "others_sd", "diff")])


def competitor_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Max, min, mean and population deviation of the other runners' idm and age, and own minus mean."""
    return competitor_stats_of(spine(spark, source_dir))


def competitor_shares_of(sp: DataFrame) -> DataFrame:
    last = by_horse(sp).select(*KEY, "sex", F.lag("position", 1).over(history.entity_window(H, start_order())).alias("_p1"))
    return last.select(*KEY, contest.others_share(RACE, F.col("sex") == "filly").alias("share_female"),
                       contest.others_share(RACE, F.col("_p1") <= 3).alias("share_placed_last"))


def competitor_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the other runners that are fillies, and that placed last time."""
    return competitor_shares_of(spine(spark, source_dir))


def rival_trainer_stats_of(sp: DataFrame) -> DataFrame:
    df = contest.with_rival_stats(sp.select(*KEY, "trainer_id", "entry_idm"), RACE, "trainer_id", "horse_no",
                                  F.col("entry_idm"))
    return df.select(*KEY, "rival_max", "rival_min", "rival_mean", "rival_sd", "rival_diff")


def rival_trainer_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """idm statistics over runners of other trainers in the race, and own idm minus their mean."""
    return rival_trainer_stats_of(spine(spark, source_dir))


def race_positions_ranked_of(sp: DataFrame) -> DataFrame:
    ranks = contest.rank_in_group(RACE, F.col("position").asc_nulls_last(), "horse_no")
    return sp.select(*KEY, "position", *[c.cast("int").alias(n) for n, c in ranks.items()])


def race_positions_ranked(spark: SparkSession, source_dir: str) -> DataFrame:
    """rank, dense_rank and row_number of finishing positions per race (dead heats, missing positions)."""
    return race_positions_ranked_of(spine(spark, source_dir))


# --------------------------------------------------------------------------- weighted recent form

def _with_norm_position(sp: DataFrame) -> DataFrame:
    norm = normalized_in_race_of(sp).select(*KEY, "norm_position")
    return sp.join(norm, KEY, "left")


def rest_weighted_position_of(sp: DataFrame) -> DataFrame:
    df = by_horse(_with_norm_position(sp))
    own_rest = F.datediff(F.col("race_date"), F.lag("race_date", 1).over(history.entity_window(H, start_order())))
    df = df.withColumn("_w", F.when(own_rest > 0, 1.0 / own_rest))
    value = history.rolling_weighted(H, start_order(), F.col("norm_position"), F.col("_w"), 3)
    return df.select(*KEY, value.alias("rest_weighted_position"))


def rest_weighted_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean normalised position over the last three starts weighted by one over each start's rest days."""
    return rest_weighted_position_of(spine(spark, source_dir))


def recency_weighted_position_of(sp: DataFrame, rate: float = 0.005, dmin: float | None = None,
                                 kernel: str = "exp") -> DataFrame:
    """Weighted mean of the last three normalised positions by days elapsed: ``exp`` weights
    exp(-rate * (d - dmin)), ``inverse`` weights 1 / (d - dmin + 1e-6).  ``dmin`` is fitted once over
    all rows unless given, so training and scoring rows share it."""
    df = by_horse(_with_norm_position(sp))
    ds = history.days_since(H, start_order(), "race_date", 3)
    lags = history.lag_features(H, start_order(), {"x": "norm_position"}, 3)
    df = df.select(*KEY, *[c.alias(n) for n, c in {**ds, **lags}.items()])
    if dmin is None:
        dmin = df.agg(F.min("days_since_1")).first()[0]
    if dmin is None:
        return df.select(*KEY, F.lit(None).cast("double").alias("recency_weighted_position"))
    if kernel == "inverse":
        w = [1.0 / (F.col(f"days_since_{k}") - F.lit(float(dmin)) + F.lit(1e-6)) for k in (1, 2, 3)]
    else:
        w = [F.exp(F.lit(-rate) * (F.col(f"days_since_{k}") - F.lit(float(dmin)))) for k in (1, 2, 3)]
    x = [F.col(f"x_{k}") for k in (1, 2, 3)]
    num = sum(wk * xk for wk, xk in zip(w, x))
    return df.select(*KEY, (num / sum(w)).alias("recency_weighted_position"))


def recency_weighted_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean normalised position of the last three starts with exponential decay by days elapsed."""
    return recency_weighted_position_of(spine(spark, source_dir))


# --------------------------------------------------------------------------- descriptive fills

def body_weight_interpolated_of(sp: DataFrame) -> DataFrame:
    df = history.with_interpolated(by_horse(sp.select(*KEY, H, "race_date", "start_ts", "result_body_weight")),
                                   H, start_order(), reverse_start_order(), "result_body_weight", "body_weight_filled")
    return df.select(*KEY, "body_weight_filled")


def body_weight_interpolated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Body weight filled linearly by row position per horse (descriptive: reads later rows)."""
    return body_weight_interpolated_of(spine(spark, source_dir))


def grass_height_filled_of(meetings: DataFrame) -> DataFrame:
    order = [F.col("race_date").asc(), F.col("meeting_key").asc()]
    return meetings.select("meeting_key", "race_date", "venue",
                           history.forward_fill("venue", order, F.col("grass_height")).alias("grass_height_filled"))


def grass_height_filled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last known grass height carried forward per venue over meeting days."""
    return grass_height_filled_of(staged(spark, source_dir).meetings())


def weight_vs_career_placed_mean_of(sp: DataFrame) -> DataFrame:
    bw = F.col("result_body_weight")
    mean = F.avg(F.when(_placed(), bw)).over(Window.partitionBy(H))
    df = by_horse(sp).select(*KEY, bw.alias("_bw"), mean.alias("career_placed_mean"))
    return df.select(*KEY, "career_placed_mean", (F.col("_bw") - F.col("career_placed_mean")).alias("diff"))


def weight_vs_career_placed_mean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Body weight minus the horse's whole-career placed mean (descriptive: reads later rows)."""
    return weight_vs_career_placed_mean_of(spine(spark, source_dir))


# --------------------------------------------------------------------------- eligibility

def _eligibility_rules(sp: DataFrame) -> tuple[DataFrame, list[tuple[str, Column]]]:
    lags = history.lag_features(H, start_order(), {"position": "position"}, 3)
    df = by_horse(sp).select("*", *[c.alias(n) for n, c in lags.items()])
    rules = [
        ("flat_race", F.coalesce(F.col("surface") != "jumps", F.lit(False))),
        ("normal_finish", F.coalesce(F.col("anomaly") == "0", F.lit(False))),
        ("has_position", F.col("position").isNotNull()),
        ("three_previous_positions", F.col("position_1").isNotNull() & F.col("position_2").isNotNull()
         & F.col("position_3").isNotNull()),
        ("from_2000", F.coalesce(F.col("race_date") >= F.lit("2000-01-01").cast("date"), F.lit(False))),
    ]
    return df, rules


def eligible_runners_of(sp: DataFrame) -> DataFrame:
    df, rules = _eligibility_rules(sp)
    keep = F.lit(True)
    for _, r in rules:
        keep = keep & r
    return df.filter(keep).select(*KEY, H, "position")


def eligible_runners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runners fit for modelling; history is computed before the filter."""
    return eligible_runners_of(spine(spark, source_dir))


def eligibility_report_of(sp: DataFrame) -> DataFrame:
    """Rows and share dropped by each eligibility rule, applied in order (one aggregate pass)."""
    df, rules = _eligibility_rules(sp)
    aggs, alive = [F.count(F.lit(1)).alias("_total")], F.lit(True)
    for name, r in rules:
        aggs.append(F.count_if(alive & ~r).alias(name))
        alive = alive & r
    row = df.agg(*aggs)
    stack = ", ".join(f"{i}, '{n}', `{n}`" for i, (n, _) in enumerate(rules, 1))
    return row.selectExpr("_total", f"stack({len(rules)}, {stack}) as (step, rule, dropped)").select(
        F.col("step").cast("int"), "rule", F.col("dropped").cast("long"),
        F.when(F.col("_total") > 0, F.col("dropped") / F.col("_total")).otherwise(0.0).alias("share_dropped"))


def eligibility_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many runners each eligibility rule removes, in the order the rules apply."""
    return eligibility_report_of(spine(spark, source_dir))


def complete_races_of(sp: DataFrame, cards: DataFrame) -> DataFrame:
    survivors = eligible_runners_of(sp).groupBy(RACE).agg(F.count(F.lit(1)).cast("int").alias("survivors"))
    df = survivors.join(cards.select(RACE, "field_size"), RACE, "left")
    fs = F.col("field_size")
    return df.select(RACE, "survivors", "field_size",
                     F.coalesce(F.col("survivors") == fs, F.lit(False)).alias("full"),
                     F.coalesce(F.col("survivors") > F.floor(fs / 2), F.lit(False)).alias("over_half"))


def complete_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each race's eligible runners make up the whole declared field or more than half."""
    return complete_races_of(spine(spark, source_dir), staged(spark, source_dir).race_cards())


# Columns that exist as a pre-race value and as the value known after the race, under one name.
TIMED_COLUMNS = {
    "body_weight": ("body_weight", "result_body_weight"),
    "idm": ("entry_idm", "result_idm"),
    "going": ("going_forecast", "result_going"),
    "win_odds": ("late_win_odds", "win_odds"),
    "place_odds": ("late_place_odds", "place_odds"),
    "jockey_id": ("jockey_id", "result_jockey_id"),
}


def timing_view(sp: DataFrame, when: str) -> DataFrame:
    """The spine with timed columns under the same names: ``before`` gives the values known before
    the race (for scoring), ``after`` the actual values (for training on settled races)."""
    if when not in ("before", "after"):
        raise ValueError("when must be 'before' or 'after'")
    i = 0 if when == "before" else 1
    timed = {name: F.col(cols[i]) for name, cols in TIMED_COLUMNS.items()}
    keep = [c for c in sp.columns if c not in timed and c not in {x for v in TIMED_COLUMNS.values() for x in v}]
    return sp.select(*keep, *[c.alias(n) for n, c in timed.items()])
