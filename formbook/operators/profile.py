"""Profiling operators: summary statistics, frequencies, histograms, null profiles, correlations
and the chi-square test of independence.

Exact order statistics and ranks are taken from value-count tables: rows are first reduced to
(group, value, count), whose size is bounded by the number of distinct values rather than the
number of rows, and running counts then run over those short tables.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _value_counts_long(df: DataFrame, by: Sequence[str], cols: Mapping[str, Column]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(n).alias("column"), c.cast("double").alias("v")) for n, c in cols.items()])
    long = df.select(*by, F.explode(pairs).alias("_cv")).select(*by, "_cv.column", "_cv.v")
    return long


def _join_keys(a: DataFrame, b: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null keys as equal (a null group is a group of its own)."""
    b2 = b.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in b.columns])
    cond = None
    for k in keys:
        c = a[k].eqNullSafe(b2[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return a.join(b2, cond, how).drop(*[f"_r_{k}" for k in keys])


def _with_counts_before(vc: DataFrame, keys: Sequence[str], buckets: int) -> DataFrame:
    """Add ``_before`` (rows with a smaller value in the group), ``_n`` and ``_mean`` to a value-count
    table.  Running counts use per-bucket totals (at most ``buckets`` rows per group) plus running
    sums inside each value bucket, so no group's distinct values are sorted in one task."""
    g = vc.groupBy(*keys).agg(F.sum("c").alias("_n"), (F.sum(F.col("v") * F.col("c")) / F.sum("c")).alias("_mean"),
                              F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    vc = _join_keys(vc, g, keys)
    width = (F.col("_hi") - F.col("_lo")) / buckets
    vc = vc.withColumn("_bk", F.when(width > 0, F.least(F.floor((F.col("v") - F.col("_lo")) / width), F.lit(buckets - 1)))
                       .otherwise(0).cast("int"))
    tot = vc.groupBy(*keys, "_bk").agg(F.sum("c").alias("_bc"))
    tot = tot.select(*keys, "_bk", F.coalesce(F.sum("_bc").over(
        Window.partitionBy(*keys).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    vc = _join_keys(vc, tot, [*keys, "_bk"])
    inner = Window.partitionBy(*keys, "_bk").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    return vc.withColumn("_before", F.col("_off") + F.coalesce(F.sum("c").over(inner), F.lit(0))) \
             .drop("_lo", "_hi", "_bk", "_off")


def describe_by(df: DataFrame, by: Sequence[str], cols: Mapping[str, Column],
                quantiles: Sequence[float] = (0.25, 0.5, 0.75), buckets: int = 4096) -> DataFrame:
    """Per (group, column): n, n_distinct, mean, sample sd, min, exact quartiles (linear
    interpolation between order statistics), max and range; all null when n = 0."""
    long = _value_counts_long(df, by, cols)
    keys = [*by, "column"]
    groups = long.groupBy(*keys).agg(F.count("v").alias("n"))
    vc = long.filter(F.col("v").isNotNull()).groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
    vc = _with_counts_before(vc, keys, buckets)
    aggs = [F.count(F.lit(1)).alias("n_distinct"), F.first("_mean").alias("mean"),
            F.sum(F.col("c") * (F.col("v") - F.col("_mean")) ** 2).alias("_ss"),
            F.min("v").alias("min"), F.max("v").alias("max")]
    names = {0.25: "q1", 0.5: "median", 0.75: "q3"}
    for q in quantiles:
        h = F.lit(q) * (F.col("_n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        in_lo = (F.col("_before") <= lo) & (lo < F.col("_before") + F.col("c"))
        in_hi = (F.col("_before") <= hi) & (hi < F.col("_before") + F.col("c"))
        nm = names.get(q, f"q{int(q * 100)}")
        aggs += [F.max(F.when(in_lo, F.col("v"))).alias(f"_lo_{nm}"), F.max(F.when(in_hi, F.col("v"))).alias(f"_hi_{nm}"),
                 F.first(h - lo).alias(f"_fr_{nm}")]
    stats = vc.groupBy(*keys).agg(*aggs)
    out = _join_keys(groups, stats, keys, "left")
    cols_out = [*keys, "n", F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
                F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
                F.when(F.col("n") >= 2, F.sqrt(F.col("_ss") / (F.col("n") - 1))).alias("sd"), "min"]
    for q in quantiles:
        nm = names.get(q, f"q{int(q * 100)}")
        cols_out.append((F.col(f"_lo_{nm}") + F.col(f"_fr_{nm}") * (F.col(f"_hi_{nm}") - F.col(f"_lo_{nm}"))).alias(nm))
    cols_out += ["max", (F.col("max") - F.col("min")).alias("range")]
    return out.select(*cols_out)


def frequency_table(df: DataFrame, by: Sequence[str], col: Column, name: str) -> DataFrame:
    """Counts per (by, value) with null as a level, and the share within each ``by`` group."""
    counts = df.groupBy(*by, col.alias(name)).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by)) if by else F.sum("n").over(Window.partitionBy(F.lit(1)))
    return counts.withColumn("share", F.col("n") / total)


def histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Equal-width bin counts between the column's min and max; the last bin is closed, empty bins are kept."""
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("bin_lo"), F.lit(None).cast("double").alias("bin_hi"),
                           F.lit(0).cast("long").alias("n"))
    width = (hi - lo) / bins
    b = F.lit(1) if width == 0 else F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins))
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_lo"),
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_hi"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def null_profile(df: DataFrame, cols: Sequence[str], by: Column, by_name: str) -> DataFrame:
    """Null count and rate of each column per group, from one aggregate then an unpivot."""
    agg = df.groupBy(by.alias(by_name)).agg(F.count(F.lit(1)).alias("n_rows"),
                                            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in cols])
    stack = ", ".join(f"'{c}', `_null_{c}`" for c in cols)
    long = agg.selectExpr(by_name, "n_rows", f"stack({len(cols)}, {stack}) as (column, n_null)")
    return long.select(by_name, "column", "n_rows", F.col("n_null").cast("long"),
                       (F.col("n_null") / F.col("n_rows")).alias("null_rate"))


def _pairs(names: Sequence[str]) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]


def _correlations(df: DataFrame, names: Sequence[str], x: Callable[[int, int], Column], y: Callable[[int, int], Column],
                  out: str) -> DataFrame:
    """``a, b, n`` and the correlation ``out`` of every ordered pair, over rows where both sides are non-null.

    Each row is spread over its pairs, which one aggregate of a few sums then takes in. An aggregate with
    sums of its own for every pair grows too large to be compiled and slows down many times.
    """
    at = {n: i for i, n in enumerate(names)}
    both = [F.struct(F.lit(k).alias("pair"), x(at[a], at[b]).alias("x"), y(at[a], at[b]).alias("y")) for k, (a, b) in enumerate(_pairs(names))]
    long = df.select(F.explode(F.array(*both)).alias("p")).select("p.*").filter("x IS NOT NULL AND y IS NOT NULL")
    agg = long.groupBy("pair").agg(F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("_xy"),
                                   F.stddev_pop("x").alias("_sx"), F.stddev_pop("y").alias("_sy"))
    pairs = df.sparkSession.createDataFrame([(k, *p) for k, p in enumerate(_pairs(names))], "pair int, a string, b string")
    return pairs.join(agg, "pair", "left").select(
        "a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.when((F.col("n") >= 2) & (F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_xy") / (F.col("_sx") * F.col("_sy"))).alias(out))


def pearson_matrix(df: DataFrame, cols: Mapping[str, Column]) -> DataFrame:
    """Pearson correlation of every ordered pair on pairwise-complete rows."""
    values = df.select(*[c.cast("double").alias(f"v{i}") for i, c in enumerate(cols.values())])
    return _correlations(values, list(cols), lambda a, b: F.col(f"v{a}"), lambda a, b: F.col(f"v{b}"), "r")


def spearman_matrix(df: DataFrame, cols: Mapping[str, Column], key: Sequence[str], buckets: int = 4096) -> DataFrame:
    """Spearman correlation per pair: Pearson correlation of average ranks on pairwise-complete rows.

    A value has one rank for each other column, among the rows where that one is non-null too. All of them
    come from one table of value counts: a rank is the count of smaller values in earlier buckets (a
    short table of bucket totals) plus the running count inside the value's bucket. So a row is
    shuffled once per column, not once per pair.
    """
    names = range(len(cols))
    base = df.select(F.concat_ws("|", *[F.col(k) for k in key]).alias("_row"), *[c.cast("double").alias(f"v{i}") for i, c in enumerate(cols.values())])
    present = sum((F.when(F.col(f"v{i}").isNotNull(), 1 << i).otherwise(0) for i in names), F.lit(0))
    items = F.array(*[F.struct(F.lit(i).alias("column"), F.col(f"v{i}").alias("v")) for i in names])
    long = base.select("_row", present.alias("present"), F.explode(items).alias("x")).select("_row", "present", "x.*").filter("v IS NOT NULL")
    with_other = [F.col("present").bitwiseAND(1 << i) > 0 for i in names]
    vc = long.groupBy("column", "v").agg(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate(with_other)])
    ends = vc.groupBy("column").agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / buckets
    vc = vc.join(F.broadcast(ends), "column").withColumn("_bk", F.when(  # a row per column
        width > 0, F.least(F.floor((F.col("v") - F.col("_lo")) / width), F.lit(buckets - 1))).otherwise(0))
    earlier = Window.partitionBy("column").orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    totals = vc.groupBy("column", "_bk").agg(*[F.sum(f"c{i}").alias(f"c{i}") for i in names])
    totals = totals.select("column", "_bk", *[F.coalesce(F.sum(f"c{i}").over(earlier), F.lit(0)).alias(f"_off{i}") for i in names])
    inside = Window.partitionBy("column", "_bk").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    ranks = vc.join(totals, ["column", "_bk"]).select("column", "v", F.array(*[
        F.col(f"_off{i}") + F.coalesce(F.sum(f"c{i}").over(inside), F.lit(0)) + (F.col(f"c{i}") + 1) / 2.0 for i in names]).alias("ranks"))
    rows = long.select("_row", "column", "v").join(ranks, ["column", "v"]).groupBy("_row").agg(
        *[F.max(F.when(F.col("column") == i, F.col("ranks"))).alias(f"r{i}") for i in names])
    return _correlations(rows, list(cols), lambda a, b: F.col(f"r{a}")[b], lambda a, b: F.col(f"r{b}")[a], "rho")


def chi2_survival(x: float, dof: int) -> float:
    """Upper-tail probability of the chi-square distribution (regularised upper incomplete gamma)."""
    if dof <= 0:
        return float("nan")
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    if z < a + 1:
        term = total = 1.0 / a
        k = a
        for _ in range(10_000):
            k += 1
            term *= z / k
            total += term
            if abs(term) < abs(total) * 1e-15:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - math.lgamma(a)))
    # continued fraction (Lentz) for the upper tail
    tiny = 1e-300
    b = z + 1 - a
    c = 1 / tiny
    d = 1 / b
    h = d
    for i in range(1, 10_000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = tiny if abs(d) < tiny else d
        c = b + an / c
        c = tiny if abs(c) < tiny else c
        d = 1 / d
        delta = d * c
        h *= delta
        if abs(delta - 1) < 1e-15:
            break
    return math.exp(-z + a * math.log(z) - math.lgamma(a)) * h


def chi_square(df: DataFrame, a: str, b: str) -> DataFrame:
    """Observed and expected counts over the full cross of observed levels, the statistic (no
    continuity correction), degrees of freedom and p-value."""
    counts = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("observed"))
    b_levels = [r[0] for r in df.select(b).distinct().collect()]  # levels of a two-level label
    n_a = df.select(a).distinct().count()
    row_tot = counts.groupBy(a).agg(F.sum("observed").alias("_rt"))
    col_tot = counts.groupBy(b).agg(F.sum("observed").alias("_ct"))
    n = df.count()
    cells = row_tot.select(a, "_rt", F.explode(F.array(*[F.lit(v) for v in b_levels])).alias(b))
    cells = cells.join(F.broadcast(col_tot), b).join(counts, [a, b], "left")
    cells = cells.select(a, b, F.coalesce("observed", F.lit(0)).cast("long").alias("observed"),
                         (F.col("_rt") * F.col("_ct") / F.lit(float(n))).alias("expected"))
    stat = cells.agg(F.sum((F.col("observed") - F.col("expected")) ** 2 / F.col("expected"))).first()[0] or 0.0
    dof = (n_a - 1) * (max(len(b_levels), 2) - 1)
    return cells.select("*", F.lit(float(stat)).alias("statistic"), F.lit(dof).cast("int").alias("dof"),
                        F.lit(chi2_survival(stat, dof)).alias("p_value"))
