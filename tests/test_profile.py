"""Profiles against plain Python computations on small rows that include nulls and a null group."""

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

from formbook.operators import profile


def test_describe_matches_numpy(spark):
    rng = np.random.default_rng(3)
    vals = [float(x) for x in rng.integers(0, 40, 101)] + [None, None]
    groups = ["a" if i % 3 else None for i in range(len(vals))]
    df = spark.createDataFrame(list(zip(groups, vals)), "g string, x double")
    got = {r.g: r for r in profile.describe_by(df, ["g"], {"x": F.col("x")}).collect()}
    for g in ("a", None):
        xs = np.array([v for gg, v in zip(groups, vals) if gg == g and v is not None])
        r = got[g]
        assert r.n == len(xs) and r.n_distinct == len(set(xs))
        assert abs(r.mean - xs.mean()) < 1e-9 and abs(r.sd - xs.std(ddof=1)) < 1e-9
        for name, q in (("q1", 25), ("median", 50), ("q3", 75)):
            assert abs(getattr(r, name) - np.percentile(xs, q)) < 1e-9


def test_spearman_matches_average_ranks(spark):
    rows = [(str(i), float(a) if a is not None else None, float(b)) for i, (a, b) in
            enumerate([(1, 5), (2, 5), (2, 3), (None, 1), (7, 0), (3, 3)])]
    df = spark.createDataFrame(rows, "k string, a double, b double")
    r = profile.spearman_matrix(df, {"a": F.col("a"), "b": F.col("b")}, ["k"]).first()
    pairs = [(a, b) for _, a, b in rows if a is not None]
    p = pd.DataFrame(pairs, columns=["a", "b"]).rank()
    assert r.n == 5 and abs(r.rho - p["a"].corr(p["b"])) < 1e-9


def test_correlations_of_all_pairs_match_pandas(spark):
    rng = np.random.default_rng(5)
    values = pd.DataFrame(rng.integers(0, 30, (200, 4)).astype(float), columns=list("abcd")).mask(rng.random((200, 4)) < 0.2)
    values["d"] = values["d"].where(values["d"].isna(), 1.0)
    rows = [(str(i), *(None if pd.isna(v) else v for v in row)) for i, row in enumerate(values.itertuples(index=False))]
    df = spark.createDataFrame(rows, "k string, a double, b double, c double, d double")
    cols = {c: F.col(c) for c in "abcd"}
    pearson = profile.pearson_matrix(df, cols)
    for got, of in ((pearson, lambda x: x), (profile.spearman_matrix(df, cols, ["k"]), pd.DataFrame.rank)):
        found = {(a, b): (n, r) for a, b, n, r in got.collect()}
        assert sorted(found) == [("a", "b"), ("a", "c"), ("a", "d"), ("b", "c"), ("b", "d"), ("c", "d")]
        for (a, b), (n, r) in found.items():
            both = values[[a, b]].dropna()
            assert n == len(both) and (r is None if b == "d" else abs(r - of(both)[a].corr(of(both)[b])) < 1e-9)


def test_correlations_share_one_small_aggregate(spark):
    df = spark.range(9).select(*[(F.col("id") * k % 7).cast("double").alias(f"x{k}") for k in range(1, 7)], F.col("id").cast("string").alias("k"))
    cols = {f"x{k}": F.col(f"x{k}") for k in range(1, 7)}
    for matrix in (profile.pearson_matrix(df, cols), profile.spearman_matrix(df, cols, ["k"])):
        plan = matrix._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("covar_pop(") == 1
        # A row is spread over its columns for ranking, never over both sides of every pair.
        assert "Union" not in plan
