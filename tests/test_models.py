"""Laws of the model-preparation jobs on the smallest sample."""

import os

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F
from formbook.plans import models


def test_class_weights_balance(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    w = models.class_weights(spark, d)
    n = w.count()
    sums = {r.place: r.s for r in w.groupBy("place").agg(F.sum("weight").alias("s")).collect()}
    assert all(abs(s - n / 2) < 1e-6 for s in sums.values())


def test_smote_balances_classes(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    out = models.smote_oversample(spark, d).cache()
    counts = {r.place: r["count"] for r in out.groupBy("place").count().collect()}
    assert len(set(counts.values())) == 1
    assert out.filter(F.exists("features", lambda x: x.isNull())).count() == 0
    original = out.filter(~F.col("synthetic")).count()
    assert original == models.class_weights(spark, d).count()


def test_synthetic_rows_lie_between_near_neighbours(spark):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(60, 4)).tolist()
    rows = spark.createDataFrame([(f"race{k // 5}", f"{k % 5}", x) for k, x in enumerate(points)], "race_key string, horse_no string, features array<double>")
    for need in (0, 7, 60, 151):
        made = models.synthetic_rows(rows, need).collect()
        assert len(made) == need
        for r in made:
            a, b = (np.array(points[int(race[4:]) * 5 + int(no)]) for race, no in ((r.race_key, r.horse_no), (r.neighbour_race_key, r.neighbour_horse_no)))
            gaps = np.sort(np.sqrt(((np.array(points) - a) ** 2).sum(axis=1)))
            assert 0 < r.distance <= gaps[5] + 1e-9 and 0 <= r.weight <= 1 and abs(r.distance - np.linalg.norm(a - b)) < 1e-9
            assert np.allclose(a + r.weight * (b - a), r.features)
    assert models.synthetic_rows(rows.limit(1), 5).count() == 0


def test_nulls_take_the_median_of_their_group(spark):
    rows = [("turf", "colt", 1), ("turf", "colt", 4), ("turf", "colt", None), ("dirt", "colt", None), (None, "colt", None), ("turf", None, 9)]
    found = models.filled_by_group(spark.createDataFrame(rows, "surface string, sex string, idm int"), ["idm"]).collect()
    assert sorted(((r.surface or "", r.sex or ""), r.idm) for r in found) == [
        (("", "colt"), 4.0), (("dirt", "colt"), 4.0), (("turf", ""), 9.0), (("turf", "colt"), 1.0), (("turf", "colt"), 2.5), (("turf", "colt"), 4.0)]


def test_attributions_add_up_and_move_one_row_per_runner(spark):
    rng = np.random.default_rng(9)
    points = rng.integers(0, 4, (120, 5)).astype(float)
    rows = [(f"r{k // 6}", f"{k % 6}", x.tolist(), float(x[0] + x[1] * x[2] > 4)) for k, x in enumerate(points)]
    runners = spark.createDataFrame(rows, "race_key string, horse_no string, x array<double>, label double")
    model = models._gbt(iters=3).fit(runners.select(models.array_to_vector("x").alias("features"), "label"))
    base = [1.0, 2.0, 2.0, 0.0, 0.0]
    found = models.attributed(runners.drop("label"), model, base, 4)
    chance = {tuple(x): model.predictProbability(Vectors.dense(x))[1] for x in [base, *points.tolist()]}
    got = {(r.race_key, r.horse_no): r.phi for r in found.collect()}
    assert len(got) == len(rows)
    for race, no, x, _ in rows:
        phi = got[race, no]
        assert abs(sum(phi) - (chance[tuple(x)] - chance[tuple(base)])) < 1e-9
        assert all(p == 0 for p, own, b in zip(phi, x, base) if own == b)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Window" not in plan and plan.count("Aggregate") == 1
