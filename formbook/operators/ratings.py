"""Skill ratings of contest entrants (TrueSkill, Herbrich, Minka and Graepel, 2006).

Each contest is a ranking of single-entrant teams without draws, updated by the factor-graph message
passing of the paper.

Ratings are sequential: a contest needs its entrants' ratings after their previous contests. The
calendar is cut into periods of a few thousand contests, or more where that would make too many. A period
is rated turn by turn: all contests whose entrants have no earlier contest left are updated together by
array operations, so shared entrants may link a whole period. A period starts from the ratings that earlier
ones have written to the shared work folder, so no lineage grows and a lost executor costs at most one
period's work.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Python workers receive the rating code itself, so they need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MU, SIGMA = 25.0, 25.0 / 3.0
BETA, TAU = 25.0 / 6.0, 25.0 / 300.0
MIN_DELTA = 1e-4
FEW = 48  #: contests below which one after another takes less time than array operations over all
MOST_CONTESTS = 20_000  #: contests of a period, which one task may have to hold

_SQRT2 = math.sqrt(2.0)


def _pdf(x: float) -> float:
    return math.exp(-0.5 * x * x) / math.sqrt(2 * math.pi)


def _cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / _SQRT2)


def _v_win(t: float) -> float:
    denom = _cdf(t)
    if denom < 1e-300:
        return -t
    return _pdf(t) / denom


def rate_ranking(mu: np.ndarray, sigma: np.ndarray, beta: float = BETA, tau: float = TAU,
                 min_delta: float = MIN_DELTA, max_iter: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Posterior (mu, sigma) of entrants listed best first, for a ranking without draws."""
    n = len(mu)
    var_skill = sigma ** 2 + tau ** 2
    if n < 2:
        return mu.astype(float).copy(), np.sqrt(var_skill)
    # message from each skill to its performance: N(mu, var_skill + beta^2), in natural parameters; the loop
    # below reads single numbers, which plain lists give faster than arrays
    perf_pi = (1.0 / (var_skill + beta ** 2)).tolist()
    perf_tau = (mu * perf_pi).tolist()
    left_pi, left_tau = [0.0] * n, [0.0] * n      # from the difference factor above (k-1)
    right_pi, right_tau = [0.0] * n, [0.0] * n    # from the difference factor below (k)
    trunc_pi, trunc_tau = [0.0] * (n - 1), [0.0] * (n - 1)

    def cavities(k: int):
        # t_k without factor k's message, and t_{k+1} without factor k's message
        a_pi, a_tau = perf_pi[k] + left_pi[k], perf_tau[k] + left_tau[k]
        b_pi, b_tau = perf_pi[k + 1] + right_pi[k + 1], perf_tau[k + 1] + right_tau[k + 1]
        return a_tau / a_pi, 1.0 / a_pi, b_tau / b_pi, 1.0 / b_pi

    def truncate(k: int) -> float:
        """Update the win factor on d_k = t_k - t_{k+1}; returns the change of d_k's marginal."""
        a_m, a_v, b_m, b_v = cavities(k)
        c_pi, c_tau = 1.0 / (a_v + b_v), (a_m - b_m) / (a_v + b_v)
        old_pi, old_tau = c_pi + trunc_pi[k], c_tau + trunc_tau[k]
        sqrt_pi = math.sqrt(c_pi)
        t = c_tau / sqrt_pi
        v = _v_win(t)
        w = v * (v + t)
        new_pi, new_tau = c_pi / (1.0 - w), (c_tau + sqrt_pi * v) / (1.0 - w)
        trunc_pi[k], trunc_tau[k] = new_pi - c_pi, new_tau - c_tau
        return max(abs(new_tau - old_tau), math.sqrt(abs(new_pi - old_pi)))

    def send(k: int, upper: bool) -> None:
        """Message of difference factor k to t_k (``upper``) or to t_{k+1}."""
        a_m, a_v, b_m, b_v = cavities(k)
        d_m, d_v = trunc_tau[k] / trunc_pi[k], 1.0 / trunc_pi[k]
        if upper:
            right_pi[k], right_tau[k] = 1.0 / (d_v + b_v), (d_m + b_m) / (d_v + b_v)
        else:
            left_pi[k + 1], left_tau[k + 1] = 1.0 / (d_v + a_v), (a_m - d_m) / (d_v + a_v)

    if n == 2:
        truncate(0)
    else:
        for _ in range(max_iter):
            delta = 0.0
            for k in range(n - 2):
                delta = max(delta, truncate(k))
                send(k, upper=False)
            for k in range(n - 2, 0, -1):
                delta = max(delta, truncate(k))
                send(k, upper=True)
            if delta <= min_delta:
                break
    send(0, upper=True)
    send(n - 2, upper=False)
    # message from the performance side back to each skill, widened by the performance noise
    up_pi, up_tau = np.add(left_pi, right_pi), np.add(left_tau, right_tau)
    up_v = 1.0 / up_pi + beta ** 2
    up_m = up_tau / up_pi
    post_pi = 1.0 / var_skill + 1.0 / up_v
    post_tau = mu / var_skill + up_m / up_v
    return post_tau / post_pi, np.sqrt(1.0 / post_pi)


def match_quality(mu: np.ndarray, sigma: np.ndarray, beta: float = BETA) -> float:
    """Draw probability of a field of single entrants, in the closed form of the paper's quality."""
    n = len(mu)
    if n < 2:
        return 1.0
    v = beta ** 2 + sigma ** 2
    s_inv = np.sum(1.0 / v)
    two_ln_q = (math.log(n) + (n - 1) * math.log(beta ** 2) - np.sum(np.log(v)) - math.log(s_inv)
                - np.sum(mu ** 2 / v) + np.sum(mu / v) ** 2 / s_inv)
    return math.exp(0.5 * two_ln_q)


def rate_rankings(mu: np.ndarray, sigma: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``rate_ranking`` of many contests at once: column j lists ``sizes[j]`` entrants from the top, the largest contest first.

    Every step of the message passing runs over all contests that have it, which are the first columns. A
    contest leaves once its own messages have settled, so it gets the same ratings as alone.
    """
    most, beta2 = len(mu), BETA ** 2
    var_skill = sigma ** 2 + TAU ** 2
    perf_pi = 1.0 / (var_skill + beta2)
    perf_tau = mu * perf_pi
    messages = np.zeros((6, *mu.shape))  # from the factor above and below, and of the win factors; precision and its mean

    def step(x: np.ndarray, k: int, n: int, upper: bool | None, truncate: bool = True) -> np.ndarray | float:
        """Update win factor k of the first ``n`` contests of ``x`` and send its message up or down; returns the change."""
        left_pi, left_tau, right_pi, right_tau, trunc_pi, trunc_tau, p_pi, p_tau = x[:, :, :n]
        a_pi, b_pi = p_pi[k] + left_pi[k], p_pi[k + 1] + right_pi[k + 1]
        a_m, a_v, b_m, b_v = (p_tau[k] + left_tau[k]) / a_pi, 1.0 / a_pi, (p_tau[k + 1] + right_tau[k + 1]) / b_pi, 1.0 / b_pi
        change = 0.0
        if truncate:
            c_pi, c_tau = 1.0 / (a_v + b_v), (a_m - b_m) / (a_v + b_v)
            old_pi, old_tau = c_pi + trunc_pi[k], c_tau + trunc_tau[k]
            sqrt_pi = np.sqrt(c_pi)
            t = c_tau / sqrt_pi
            below = 0.5 * np.fromiter(map(math.erfc, (-t / _SQRT2).tolist()), float, n)
            far = below < 1e-300
            v = np.where(far, -t, np.exp(-0.5 * t * t) / math.sqrt(2 * math.pi) / np.where(far, 1.0, below))
            w = v * (v + t)
            new_pi, new_tau = c_pi / (1.0 - w), (c_tau + sqrt_pi * v) / (1.0 - w)
            trunc_pi[k], trunc_tau[k] = new_pi - c_pi, new_tau - c_tau
            change = np.maximum(np.abs(new_tau - old_tau), np.sqrt(np.abs(new_pi - old_pi)))
        if upper is not None:
            d_m, d_v = trunc_tau[k] / trunc_pi[k], 1.0 / trunc_pi[k]
            if upper:
                right_pi[k], right_tau[k] = 1.0 / (d_v + b_v), (d_m + b_m) / (d_v + b_v)
            else:
                left_pi[k + 1], left_tau[k + 1] = 1.0 / (d_v + a_v), (a_m - d_m) / (d_v + a_v)
        return change

    whole = np.concatenate([messages, perf_pi[None], perf_tau[None]])
    at_least = [int(np.count_nonzero(sizes >= n)) for n in range(most + 3)]
    if at_least[2] > at_least[3]:
        pairs = whole[:, :, at_least[3]:at_least[2]].copy()
        step(pairs, 0, pairs.shape[2], None)
        whole[:, :, at_least[3]:at_least[2]] = pairs
    live = np.arange(at_least[3])
    x = whole[:, :, live]
    for _ in range(100 if len(live) else 0):
        reach = [int(np.count_nonzero(sizes[live] >= n)) for n in range(most + 1)]
        delta = np.zeros(len(live))
        for k in range(reach.index(0) - 3 if 0 in reach else most - 2):
            n = reach[k + 3]
            delta[:n] = np.maximum(delta[:n], step(x, k, n, upper=False))
        for k in range(most - 2, 0, -1):
            if n := reach[k + 2]:
                delta[:n] = np.maximum(delta[:n], step(x, k, n, upper=True))
        settled = delta <= MIN_DELTA
        if settled.any():
            whole[:, :, live[settled]] = x[:, :, settled]
            live, x = live[~settled], x[:, :, ~settled]
            if not len(live):
                break
    whole[:, :, live] = x
    if at_least[2]:
        step(whole, 0, at_least[2], upper=True, truncate=False)
    for k in range(most - 1):
        last = slice(at_least[k + 3], at_least[k + 2])  # contests of k + 2 entrants
        if last.start < last.stop:
            ends = whole[:, :, last].copy()
            step(ends, k, ends.shape[2], upper=False, truncate=False)
            whole[:, :, last] = ends
    rated = (np.arange(most)[:, None] < sizes) & (sizes > 1)
    up_pi = np.where(rated, whole[0] + whole[2], 1.0)
    up_v, up_m = 1.0 / up_pi + beta2, (whole[1] + whole[3]) / up_pi
    post_pi = 1.0 / var_skill + 1.0 / up_v
    return np.where(rated, (mu / var_skill + up_m / up_v) / post_pi, mu), np.sqrt(np.where(rated, 1.0 / post_pi, var_skill))


RATED_SCHEMA = ("contest string, entity string, mu_before double, sigma_before double, "
                "mu_after double, sigma_after double, next int, apart string")


def _turns(contests: list[int], entities: list[int]) -> np.ndarray:
    """The turn of each entry's contest: one after the latest turn of its entrants' contests before it."""
    latest, turns, lo = [0] * (max(entities) + 1), np.empty(len(contests), dtype=np.int64), 0
    for hi in [*np.flatnonzero(np.diff(contests)).tolist(), len(contests) - 1]:
        field = entities[lo:hi + 1]
        turn = 1 + max([latest[e] for e in field])
        for e in field:
            latest[e] = turn
        turns[lo:hi + 1] = turn
        lo = hi + 1
    return turns


def _rate_period(pdf: pd.DataFrame) -> pd.DataFrame:
    """Rate the contests of a period in order; rows without a contest hold the ratings that entities bring along.

    Contests that no entity links to an earlier unrated one are rated together, turn by turn.
    """
    held = pdf["contest"].isna()
    known, pdf = pdf[held], pdf[~held].sort_values(["at", "contest", "rank", "entity"])
    if pdf.empty:
        return pd.DataFrame(columns=[c.split()[0] for c in RATED_SCHEMA.split(", ")])
    entity, names = pd.factorize(pdf["entity"])
    contest = pd.factorize(pdf["contest"])[0]
    state = np.tile([[MU], [SIGMA]], len(names))
    place = pd.Index(names).get_indexer(known["entity"])
    state[:, place[place >= 0]] = known[["mu", "sigma"]].to_numpy(dtype=float).T[:, place >= 0]
    sizes = np.bincount(contest)
    rank = np.arange(len(pdf)) - (np.cumsum(sizes) - sizes)[contest]
    before, after = np.empty((2, len(pdf))), np.empty((2, len(pdf)))
    turns = _turns(contest.tolist(), entity.tolist())
    order = np.lexsort((rank, contest, -sizes[contest], turns))
    for rows in np.split(order, np.flatnonzero(np.diff(turns[order])) + 1):
        column = np.cumsum(rank[rows] == 0) - 1
        fields = sizes[contest[rows[rank[rows] == 0]]]
        entrants = np.tile([[[MU]], [[SIGMA]]], (1, fields[0], len(fields)))
        before[:, rows] = entrants[:, rank[rows], column] = state[:, entity[rows]]
        if len(fields) < FEW:
            rated = entrants
            for j, n in enumerate(fields):
                rated[:, :n, j] = rate_ranking(*entrants[:, :n, j])
        else:
            rated = np.stack(rate_rankings(*entrants, fields))
        after[:, rows] = state[:, entity[rows]] = rated[:, rank[rows], column]
    last = ~pd.Series(entity).duplicated(keep="last").to_numpy()
    return pd.DataFrame({"contest": pdf["contest"].to_numpy(), "entity": pdf["entity"].to_numpy(), "mu_before": before[0], "sigma_before": before[1],
                         "mu_after": after[0], "sigma_after": after[1], "next": np.where(last, pdf["next"].to_numpy(), -1), "apart": pdf["apart"].to_numpy()})


def with_periods(entries: DataFrame, contests: int, most_periods: int) -> DataFrame:
    """``entries`` with ``period``, from 0: consecutive days with about ``contests`` contests, or one day with more.

    Long tables get longer periods, about ``most_periods`` of them, but none of over ``MOST_CONTESTS``.
    """
    days = entries.groupBy("day").agg(F.count_distinct("contest").alias("n")).checkpoint()  # a row per day: bounded by the calendar
    every = days.agg(F.sum("n")).first()[0] or 0
    contests = max(contests, min(math.ceil(every / most_periods), MOST_CONTESTS))
    before = F.sum("n").over(Window.orderBy("day")) - F.col("n")
    return entries.join(days.select("day", F.floor(before / contests).cast("int").alias("period")), "day")


def rate_contests(entries: DataFrame, workdir: str, contests: int = 4000, compact_every: int = 16, most_periods: int = 25) -> DataFrame:
    """``contest, entity`` with mu and sigma before and after, for ``entries(contest, entity, rank, day, at)``.

    Contests are rated in the order of ``at`` (then contest), which must not run against ``day``. Each
    period of about ``contests`` contests, or more in long tables, is one job. A rating is stored with the
    period in which its entity competes next, so a job picks what it needs from the periods since the last
    summary, which holds the ratings that are still to be used. A column ``apart`` may split contests into parts without common
    entities, which are rated side by side.
    """
    spark = entries.sparkSession
    apart = F.col("apart") if "apart" in entries.columns else F.lit("")
    entries = with_periods(entries.select("contest", "entity", "rank", "day", "at", apart.alias("apart")).dropna(subset=["contest", "entity"]), contests, most_periods)
    later = Window.partitionBy("entity").orderBy(F.col("period").desc()).rangeBetween(Window.unboundedPreceding, -1)
    base = entries.select("contest", "entity", "rank", "at", "apart", F.coalesce(F.min("period").over(later), F.lit(-1)).alias("next"), "period")
    base.repartition("period").write.mode("errorifexists").partitionBy("period").parquet(f"{workdir}/entries")
    base = spark.read.schema(base.schema).parquet(f"{workdir}/entries")
    periods = base.agg(F.max("period")).first()[0]
    if periods is None:
        return spark.createDataFrame([], RATED_SCHEMA).drop("next", "apart")
    summary, recent = [], []
    for period in range(periods + 1):
        part = base.filter(F.col("period") == period).drop("period")
        if summary or recent:
            known = spark.read.schema(RATED_SCHEMA).parquet(*summary, *recent)
            if len(recent) == compact_every:
                summary, recent = [f"{workdir}/summary/period={period}"], []
                known.filter(F.col("next") >= period).write.mode("errorifexists").parquet(*summary)
                known = spark.read.schema(RATED_SCHEMA).parquet(*summary)
            known = known.filter(F.col("next") == period).select("entity", "apart", F.col("mu_after").alias("mu"), F.col("sigma_after").alias("sigma"))
            part = part.unionByName(known, allowMissingColumns=True)
        else:
            part = part.withColumns({c: F.lit(None).cast("double") for c in ("mu", "sigma")})
        recent.append(f"{workdir}/rated/period={period}")
        part.groupBy("apart").applyInPandas(_rate_period, RATED_SCHEMA).write.mode("errorifexists").parquet(recent[-1])
    return spark.read.schema(f"{RATED_SCHEMA}, period int").parquet(f"{workdir}/rated").drop("next", "apart", "period")
