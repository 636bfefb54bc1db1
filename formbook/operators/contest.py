"""Operators over the field of a contest (the runners sharing a race).

A field is small (at most 18 runners), so a window partitioned by the race holds a bounded
group; every operator here is one shuffle on the race key and a short sort.  Statistics over
"the other runners" are derived from group totals minus the runner's own contribution, with
values centred on the group mean first so that the subtraction keeps its precision.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNB_P, UNB_F = Window.unboundedPreceding, Window.unboundedFollowing


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def with_others_stats(df: DataFrame, group: str, member: str, cols: Mapping[str, str | Column]) -> DataFrame:
    """Max, min, mean and population stddev of each value over the *other* rows of the group,
    and own value minus that mean.  Nulls are ignored; a lone runner gets nulls."""
    g = Window.partitionBy(group)
    ordered = Window.partitionBy(group).orderBy(member)
    before, after = ordered.rowsBetween(UNB_P, -1), ordered.rowsBetween(1, UNB_F)
    out = df.select("*", *[_c(c).cast("double").alias(f"_x_{name}") for name, c in cols.items()])
    out = out.select("*", *[F.avg(f"_x_{name}").over(g).alias(f"_ctr_{name}") for name in cols])
    totals, stats = [], []
    for name in cols:
        x = F.col(f"_x_{name}")
        d = x - F.col(f"_ctr_{name}")
        totals += [
            F.greatest(F.max(x).over(before), F.max(x).over(after)).alias(f"{name}_others_max"),
            F.least(F.min(x).over(before), F.min(x).over(after)).alias(f"{name}_others_min"),
            (F.count(d).over(g) - F.when(d.isNotNull(), 1).otherwise(0)).alias(f"_n_{name}"),
            (F.coalesce(F.sum(d).over(g), F.lit(0.0)) - F.coalesce(d, F.lit(0.0))).alias(f"_s1_{name}"),
            (F.coalesce(F.sum(d * d).over(g), F.lit(0.0)) - F.coalesce(d * d, F.lit(0.0))).alias(f"_s2_{name}"),
        ]
        n, s1, s2 = F.col(f"_n_{name}"), F.col(f"_s1_{name}"), F.col(f"_s2_{name}")
        high, low = F.col(f"{name}_others_max"), F.col(f"{name}_others_min")
        mean = F.when(n > 0, s1 / n + F.col(f"_ctr_{name}"))
        sd = F.sqrt(F.greatest(s2 / n - (s1 / n) * (s1 / n), F.lit(0.0)))
        stats += [high, low, mean.alias(f"{name}_others_mean"),
                  F.when(n > 0, F.when(high == low, F.lit(0.0)).otherwise(sd)).alias(f"{name}_others_sd"),
                  (x - mean).alias(f"{name}_diff")]
    return out.select("*", *totals).select(*df.columns, *stats)


def others_share(group: str, pred: Column) -> Column:
    """Share of the other rows of the group meeting ``pred`` (null counts as false); null when alone."""
    g = Window.partitionBy(group)
    flag = F.when(F.coalesce(pred, F.lit(False)), 1).otherwise(0)
    n = F.count(F.lit(1)).over(g)
    return F.when(n > 1, (F.sum(flag).over(g) - flag) / (n - 1))


def with_rival_stats(df: DataFrame, group: str, team: str, member: str, x: Column, prefix: str = "rival") -> DataFrame:
    """Statistics of ``x`` over rows of other teams in the group (each rival counted once).

    A row without a team treats every other row as a rival.  Moments are formed per (group, team)
    and combined across teams, so the plan never pairs runners with each other.
    """
    team_key = F.coalesce(F.concat(F.lit("t:"), _c(team)), F.concat(F.lit("r:"), _c(member)))
    base = df.withColumn("_team", team_key).withColumn("_x", x.cast("double"))
    g = Window.partitionBy(group)
    base = base.withColumn("_ctr", F.avg("_x").over(g)).withColumn("_d", F.col("_x") - F.col("_ctr"))
    teams = base.groupBy(group, "_team").agg(
        F.count("_d").alias("_tn"), F.sum("_d").alias("_ts1"), F.sum(F.col("_d") * F.col("_d")).alias("_ts2"),
        F.max("_x").alias("_tmax"), F.min("_x").alias("_tmin"))
    tw = Window.partitionBy(group).orderBy("_team")
    tg = Window.partitionBy(group)
    teams = teams.select(
        group, "_team",
        (F.sum("_tn").over(tg) - F.col("_tn")).alias("_rn"),
        (F.coalesce(F.sum("_ts1").over(tg), F.lit(0.0)) - F.coalesce("_ts1", F.lit(0.0))).alias("_rs1"),
        (F.coalesce(F.sum("_ts2").over(tg), F.lit(0.0)) - F.coalesce("_ts2", F.lit(0.0))).alias("_rs2"),
        F.greatest(F.max("_tmax").over(tw.rowsBetween(UNB_P, -1)), F.max("_tmax").over(tw.rowsBetween(1, UNB_F))).alias(f"{prefix}_max"),
        F.least(F.min("_tmin").over(tw.rowsBetween(UNB_P, -1)), F.min("_tmin").over(tw.rowsBetween(1, UNB_F))).alias(f"{prefix}_min"),
    )
    out = base.join(teams, [group, "_team"], "left")
    n, s1, s2 = F.col("_rn"), F.col("_rs1"), F.col("_rs2")
    mean = F.when(n > 0, s1 / n + F.col("_ctr"))
    var = F.greatest(s2 / n - (s1 / n) * (s1 / n), F.lit(0.0))
    sd = F.when(n > 0, F.when(F.col(f"{prefix}_max") == F.col(f"{prefix}_min"), F.lit(0.0)).otherwise(F.sqrt(var)))
    out = out.withColumn(f"{prefix}_mean", mean).withColumn(f"{prefix}_sd", sd)
    out = out.withColumn(f"{prefix}_diff", F.col("_x") - F.col(f"{prefix}_mean"))
    return out.drop("_team", "_x", "_ctr", "_d", "_rn", "_rs1", "_rs2")


def finish_order(group: str, position: str = "position", member: str = "horse_no") -> Window:
    """Field ordered by position ascending, null positions last, ties by runner number."""
    return Window.partitionBy(group).orderBy(F.col(position).asc_nulls_last(), F.col(member).asc())


def neighbour_gaps(group: str, value: str, k: int, position: str = "position", member: str = "horse_no") -> dict[str, Column]:
    """Own value minus that of the runner j places later (behind_j) and earlier (ahead_j)."""
    w = finish_order(group, position, member)
    out = {}
    for j in range(1, k + 1):
        out[f"behind_{j}"] = F.col(value) - F.lead(value, j).over(w)
    for j in range(1, k + 1):
        out[f"ahead_{j}"] = F.col(value) - F.lag(value, j).over(w)
    return out


def with_gap_to_rank(df: DataFrame, group: str, value: str, ranks: Mapping[str, int], exact: Mapping[str, int],
                     position: str = "position", member: str = "horse_no") -> DataFrame:
    """Own value minus the k-th finisher's (``ranks``) or minus the runner with position exactly p
    (``exact``; smallest runner number if several, null if none)."""
    w = finish_order(group, position, member)
    g = Window.partitionBy(group)
    df = df.withColumn("_fin", F.when(F.col(position).isNotNull(), F.row_number().over(w)))
    for name, p in exact.items():
        df = df.withColumn(f"_first_{name}", F.min(F.when(F.col(position) == p, F.col(member))).over(g))
    cols = {name: F.col(value) - F.max(F.when(F.col("_fin") == k, F.col(value))).over(g) for name, k in ranks.items()}
    for name, p in exact.items():
        at_p = (F.col(position) == p) & (F.col(member) == F.col(f"_first_{name}"))
        cols[name] = F.col(value) - F.max(F.when(at_p, F.col(value))).over(g)
    return df.select("*", *[c.alias(n) for n, c in cols.items()]).drop("_fin", *[f"_first_{n}" for n in exact])


def fractional_rank(group: str, col: str) -> Column:
    """Average rank of the value among the group's non-null values, over their count (not percent_rank)."""
    w = Window.partitionBy(group).orderBy(F.col(col).asc_nulls_last())
    ties = F.count(F.lit(1)).over(Window.partitionBy(group, col))
    n = F.count(col).over(Window.partitionBy(group))
    return F.when(F.col(col).isNotNull(), (F.rank().over(w) + (ties - 1) / 2.0) / n)


def rank_in_group(group: str, order: Column, member: str) -> dict[str, Column]:
    """rank, dense_rank and row_number side by side (ties broken by ``member`` for row_number)."""
    w = Window.partitionBy(group).orderBy(order)
    return {
        "rank": F.rank().over(w),
        "dense_rank": F.dense_rank().over(w),
        "row_number": F.row_number().over(Window.partitionBy(group).orderBy(order, F.col(member))),
    }


def group_count(group: str, pred: Column) -> Column:
    """Rows of the group meeting ``pred``, the current row included."""
    return F.sum(F.when(F.coalesce(pred, F.lit(False)), 1).otherwise(0)).over(Window.partitionBy(group))


def with_group_softmax(df: DataFrame, group: str, score: Column, out: str) -> DataFrame:
    """exp(s - max) / sum over the group: probabilities summing to one per group (rows with a score)."""
    g = Window.partitionBy(group)
    df = df.withColumn("_s", score).withColumn("_e", F.exp(F.col("_s") - F.max("_s").over(g)))
    return df.withColumn(out, F.when(F.col("_s").isNotNull(), F.col("_e") / F.sum("_e").over(g))).drop("_s", "_e")
