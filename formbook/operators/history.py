"""Point-in-time history operators over an entity's start-ordered rows.

Two execution shapes are used:

* **Window form** for entities whose history is naturally bounded (a horse runs a few dozen
  times, a horse-rider pair fewer): one shuffle on the entity, one sort, and every feature of a
  family computed in the same window pass.
* **Skew-safe form** for entities that can own a large share of all rows (a busy rider or
  trainer): rows are pre-aggregated per (entity, day), day offsets are running sums over the
  short per-day table, and only (entity, day) groups are ever held by one task.  Look-backs of a
  fixed number of rows become an equi-join on (entity, sequence number), which spreads a hot
  entity across all partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def entity_window(entity: str | Sequence[str], order: Sequence[Column]) -> Window:
    keys = [entity] if isinstance(entity, str) else list(entity)
    return Window.partitionBy(*keys).orderBy(*order)


def prior_frame(entity, order) -> Window:
    """Rows of the entity strictly before the current one."""
    return entity_window(entity, order).rowsBetween(UNBOUNDED, -1)


# --------------------------------------------------------------------------- window form

def prior_record(entity, order, position: str = "position", prefix: str = "prior_") -> dict[str, Column]:
    """Earlier runs, wins and places, plus win rate (0 at a debut) and place rate (null at a debut)."""
    w = prior_frame(entity, order)
    runs = F.count(F.lit(1)).over(w).cast("int")
    wins = F.coalesce(F.sum(F.when(_c(position) == 1, 1).otherwise(0)).over(w), F.lit(0)).cast("int")
    places = F.coalesce(F.sum(F.when(_c(position) <= 3, 1).otherwise(0)).over(w), F.lit(0)).cast("int")
    return {
        f"{prefix}runs": runs,
        f"{prefix}wins": wins,
        f"{prefix}places": places,
        "win_rate": F.coalesce(F.try_divide(wins, runs), F.lit(0.0)),
        "place_rate": F.try_divide(places.cast("double"), runs),
    }


def lag_features(entity, order, cols: Mapping[str, str | Column], n: int) -> dict[str, Column]:
    """Values of the k-th previous start for k = 1..n (negative n looks forward, for analysis)."""
    w = entity_window(entity, order)
    out = {}
    for name, c in cols.items():
        for k in range(1, abs(n) + 1):
            out[f"{name}_{k}"] = F.lag(_c(c), k).over(w) if n > 0 else F.lead(_c(c), k).over(w)
    return out


def days_since(entity, order, date: str, n: int) -> dict[str, Column]:
    """Days since the k-th previous start (null if none)."""
    w = entity_window(entity, order)
    return {f"days_since_{k}": F.datediff(F.col(date), F.lag(date, k).over(w)) for k in range(1, n + 1)}


def change_since_last(entity, order, col: str) -> Column:
    """Value minus the previous start's value, 0 when either is unknown or at a debut."""
    w = entity_window(entity, order)
    return F.coalesce(F.col(col) - F.lag(col, 1).over(w), F.lit(0))


def with_streaks(df: DataFrame, entity, order, hits: Mapping[str, Column]) -> DataFrame:
    """Add one streak column per named predicate (row number minus the last earlier miss, minus 1)."""
    w = entity_window(entity, order)
    df = df.withColumn("_rn", F.row_number().over(w))
    prior = w.rowsBetween(UNBOUNDED, -1)
    return df.select(
        "*",
        *[(F.col("_rn") - 1 - F.coalesce(F.max(F.when(~F.coalesce(h, F.lit(False)), F.col("_rn"))).over(prior), F.lit(0)))
          .cast("int").alias(name) for name, h in hits.items()],
    ).drop("_rn")


def recent_rate(entity, order, hit: Column, n: int, denominator: str = "fixed") -> Column:
    """Rate of ``hit`` over the last n earlier rows.

    ``fixed`` divides by n (0 at a debut); ``observed`` by the rows in the window (null if none);
    ``observed_minus_one`` by that count minus one.
    """
    w = entity_window(entity, order).rowsBetween(-n, -1)
    hits = F.sum(F.when(hit, 1).otherwise(0)).over(w)
    count = F.count(F.lit(1)).over(w)
    if denominator == "fixed":
        return F.coalesce(hits / F.lit(float(n)), F.lit(0.0))
    if denominator == "observed":
        return F.try_divide(hits.cast("double"), count)
    return F.try_divide(hits.cast("double"), count - 1)


def prior_mean(entity, order, value: Column, where: Column | None = None) -> Column:
    """Mean of ``value`` over earlier rows (optionally only those meeting ``where``)."""
    v = value if where is None else F.when(where, value)
    return F.avg(v).over(prior_frame(entity, order))


def ever_before(entity, order, pred: Column) -> Column:
    """Whether any earlier row met ``pred`` (false at a debut)."""
    return F.coalesce(F.max(F.coalesce(pred, F.lit(False)).cast("int")).over(prior_frame(entity, order)) == 1, F.lit(False))


def rolling_weighted(entity, order, value: Column, weight: Column, n: int) -> Column:
    """Sum(x * w) / sum(w) over the previous n rows; null unless all n rows have both terms."""
    w = entity_window(entity, order).rowsBetween(-n, -1)
    ok = value.isNotNull() & weight.isNotNull()
    complete = F.sum(F.when(ok, 1).otherwise(0)).over(w) == n
    return F.when(complete, F.sum(value * weight).over(w) / F.sum(weight).over(w))


def forward_fill(key, order, col: Column) -> Column:
    """Last non-null value at or before the row within the key."""
    return F.last(col, ignorenulls=True).over(entity_window(key, order).rowsBetween(UNBOUNDED, 0))


def with_interpolated(df: DataFrame, entity, order, reverse_order, value: str, out: str) -> DataFrame:
    """Fill nulls linearly by row position between the nearest known values; ends take the nearest.

    Reads later rows (descriptive only).  Two running ``last(ignorenulls)`` passes, forward and
    backward, avoid frames that end at unbounded following.
    """
    fwd = entity_window(entity, order)
    bwd = entity_window(entity, reverse_order)
    df = df.withColumn("_i", F.row_number().over(fwd))
    known_i = F.when(F.col(value).isNotNull(), F.col("_i"))
    df = df.select(
        "*",
        F.last(value, ignorenulls=True).over(fwd.rowsBetween(UNBOUNDED, 0)).alias("_pv"),
        F.last(known_i, ignorenulls=True).over(fwd.rowsBetween(UNBOUNDED, 0)).alias("_pi"),
        F.last(value, ignorenulls=True).over(bwd.rowsBetween(UNBOUNDED, 0)).alias("_nv"),
        F.last(known_i, ignorenulls=True).over(bwd.rowsBetween(UNBOUNDED, 0)).alias("_ni"),
    )
    interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("_i") - F.col("_pi")) / (F.col("_ni") - F.col("_pi"))
    filled = (
        F.when(F.col(value).isNotNull(), F.col(value).cast("double"))
        .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), interp)
        .otherwise(F.coalesce(F.col("_pv"), F.col("_nv")).cast("double"))
    )
    return df.withColumn(out, filled).drop("_i", "_pv", "_pi", "_nv", "_ni")


# --------------------------------------------------------------------------- skew-safe form

def sequence_numbers(df: DataFrame, entity: str, day: str, within_day: Sequence[Column], out: str = "seq") -> DataFrame:
    """Number each entity's rows 1, 2, ... in (day, within_day) order without holding the entity in one task.

    Per-(entity, day) counts give day offsets through a running sum over the short per-day table;
    the row number inside each (entity, day) group is added to it.
    """
    daily = df.groupBy(entity, day).agg(F.count(F.lit(1)).alias("_n"))
    daily = daily.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.partitionBy(entity).orderBy(day).rowsBetween(UNBOUNDED, -1)), F.lit(0)))
    inner = Window.partitionBy(entity, day).orderBy(*within_day)
    return (
        df.withColumn("_r", F.row_number().over(inner))
        .join(daily.select(entity, day, "_off"), [entity, day], "left")
        .withColumn(out, (F.col("_off") + F.col("_r")).cast("long"))
        .drop("_r", "_off")
    )


def prior_totals(df: DataFrame, entity: str, day: str, within_day: Sequence[Column],
                 measures: Mapping[str, Column], instant: Column | None = None,
                 maxima: Mapping[str, Column] | None = None) -> DataFrame:
    """Add the sum of each measure (and the max of each ``maxima`` value) over the entity's earlier rows.

    With ``instant`` (a number ordering rows inside the day), rows sharing an instant never see
    each other; otherwise the order is the total order ``within_day``.  The entity is split by
    day: per-(entity, day) partial results run over the short per-day table, so a hot entity
    never sits in one task.  Sums default to 0 and maxima to null when nothing came before.
    """
    maxima = dict(maxima or {})
    names, mnames = list(measures), list(maxima)
    base = df.select("*", *[F.coalesce(m, F.lit(0)).alias(f"_m_{k}") for k, m in measures.items()],
                     *[m.alias(f"_x_{k}") for k, m in maxima.items()])
    daily = base.groupBy(entity, day).agg(*[F.sum(f"_m_{k}").alias(f"_d_{k}") for k in names],
                                          *[F.max(f"_x_{k}").alias(f"_dx_{k}") for k in mnames], F.lit(1).alias("_one"))
    dw = Window.partitionBy(entity).orderBy(day).rowsBetween(UNBOUNDED, -1)
    daily = daily.select(entity, day, *[F.coalesce(F.sum(f"_d_{k}").over(dw), F.lit(0)).alias(f"_o_{k}") for k in names],
                         *[F.max(f"_dx_{k}").over(dw).alias(f"_ox_{k}") for k in mnames])
    if instant is None:
        iw = Window.partitionBy(entity, day).orderBy(*within_day).rowsBetween(UNBOUNDED, -1)
    else:
        base = base.withColumn("_inst", instant)
        iw = Window.partitionBy(entity, day).orderBy("_inst").rangeBetween(UNBOUNDED, -1)
    base = base.select("*", *[F.coalesce(F.sum(f"_m_{k}").over(iw), F.lit(0)).alias(f"_w_{k}") for k in names],
                       *[F.max(f"_x_{k}").over(iw).alias(f"_wx_{k}") for k in mnames])
    out = base.join(daily, [entity, day], "left")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{k}") + F.col(f"_w_{k}")).alias(k) for k in names],
        *[F.greatest(F.col(f"_ox_{k}"), F.col(f"_wx_{k}")).alias(k) for k in mnames],
    )


def trailing_sum(df: DataFrame, entity: str, seq: str, measures: Mapping[str, Column], cum: Mapping[str, str], n: int) -> DataFrame:
    """Sum of measures over the n rows before each row, from running totals and one equi-join.

    ``cum`` maps each measure name to its column of totals over earlier rows (from
    ``prior_totals``).  The total n rows back is looked up on (entity, seq - n), a join key that
    spreads a hot entity over all partitions.
    """
    back = df.select(F.col(entity).alias("_e"), (F.col(seq) + n).alias("_s"),
                     *[F.col(cum[k]).alias(f"_b_{k}") for k in measures])
    joined = df.join(back, (F.col(entity) == F.col("_e")) & (F.col(seq) == F.col("_s")), "left")
    return joined.select(
        *df.columns,
        *[(F.col(cum[k]) - F.coalesce(F.col(f"_b_{k}"), F.lit(0))).alias(k) for k in measures],
    )
