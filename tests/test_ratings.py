"""Ratings by period and group equal a plain sequential rating loop over the same races."""

import os
import tempfile

import numpy as np
from pyspark.sql import functions as F

from formbook.operators import ratings
from formbook.plans import ratings as rating_jobs
from formbook.plans.spine import spine


def test_ratings_equal_sequential_loop(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    # short periods and a summary after every second one, so that a small sample goes through all of them
    rated = rating_jobs.skill_ratings_of(spark, spine(spark, d), tempfile.mkdtemp(prefix="ratings-"), contests=4, compact_every=2)
    got = {(r.race_key, r.horse_no): (r.mu_after, r.sigma_after) for r in rated.collect()}
    rows = (spine(spark, d).filter(F.col("has_result") & F.col("position").isNotNull())
            .select("race_key", "horse_no", "horse_id", "race_date", "start_ts", "position").collect())
    races = {}
    for r in rows:
        races.setdefault(r.race_key, []).append(r)
    order = sorted(races, key=lambda k: (races[k][0].race_date, races[k][0].start_ts is not None,
                                         races[k][0].start_ts or 0, k))
    state, want = {}, {}
    for k in order:
        field = sorted(races[k], key=lambda r: (r.position, r.horse_no))
        mu = np.array([state.get(r.horse_id, (ratings.MU, ratings.SIGMA))[0] for r in field])
        sigma = np.array([state.get(r.horse_id, (ratings.MU, ratings.SIGMA))[1] for r in field])
        new_mu, new_sigma = ratings.rate_ranking(mu, sigma)
        for r, m, s in zip(field, new_mu, new_sigma):
            state[r.horse_id] = (m, s)
            want[(k, r.horse_no)] = (m, s)
    assert set(got) == set(want)
    for key, (m, s) in want.items():
        assert abs(got[key][0] - m) < 1e-9 and abs(got[key][1] - s) < 1e-9


def test_quality_of_even_and_lone_fields(spark):
    rows = [("two", 25.0, 25 / 3)] * 2 + [("one", 30.0, 2.0)] + [("many", 20.0 + k, 1.0 + k / 9) for k in range(18)]
    got = {r.race_key: (r.n, r.quality) for r in rating_jobs.contest_quality_of(
        spark.createDataFrame(rows, "race_key string, mu_before double, sigma_before double")).collect()}
    assert got["one"] == (1, 1.0) and got["two"][0] == 2 and abs(got["two"][1] - 0.4472) < 1e-4
    many = np.array([r[1:] for r in rows if r[0] == "many"])
    assert abs(got["many"][1] / ratings.match_quality(many[:, 0], many[:, 1]) - 1) < 1e-9


def test_long_tables_get_longer_periods(spark):
    # made up for the test: 40 days with a race of the same two entrants each
    races = spark.range(80).selectExpr("concat('r', id div 2) AS contest", "concat('h', id % 2) AS entity", "cast(id % 2 + 1 AS int) AS rank",
                                       "date_add(date'2020-01-01', cast(id div 2 AS int)) AS day", "lpad(id div 2, 3, '0') AS at")
    whole, parts = (tempfile.mkdtemp(prefix="ratings-") for _ in range(2))
    want = ratings.rate_contests(races, whole, contests=40)
    got = ratings.rate_contests(races, parts, contests=1, most_periods=5)
    assert len([d for d in os.listdir(f"{parts}/rated") if d.startswith("period=")]) == 5
    assert sorted(got.collect()) == sorted(want.collect())


def test_contests_rated_together_get_the_ratings_of_each_alone():
    rng = np.random.default_rng(5)
    for sizes in ([1], [2, 2, 1], sorted(rng.integers(1, 19, 60), reverse=True)):
        mu, sigma = rng.normal(25, 9, (sizes[0], len(sizes))), rng.uniform(0.8, 8.4, (sizes[0], len(sizes)))
        found = ratings.rate_rankings(mu, sigma, np.array(sizes))
        for j, n in enumerate(sizes):
            assert np.allclose([x[:n, j] for x in found], ratings.rate_ranking(mu[:n, j], sigma[:n, j]), rtol=0, atol=1e-9)


def test_a_period_of_linked_contests_is_one_job(spark):
    # made up for the test: entrants that meet others every day, which links all contests of the period
    rows = [(f"d{day}c{c}", f"h{(c + i * day) % 30}", i, day, f"{day:02}") for day in range(12) for c in range(0, 30, 3) for i in range(3)]
    entries = spark.createDataFrame(rows, "contest string, entity string, rank int, day int, at string")
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("linked", "linked contests")
    try:
        found = ratings.rate_contests(entries, tempfile.mkdtemp(prefix="ratings-"), contests=1000)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs.getJobIdsForGroup("linked")) < 20 and found.count() == entries.count()
