import datetime
import tempfile

from pyspark.sql import functions as F

from formbook.operators import ratings
from formbook.plans.features import eligible_runners_of
from formbook.plans.models import ranking_pairs
from formbook.session import TASK_SIZE, prepare


def test_tasks_are_small_unless_the_session_sets_their_size(spark):
    own = spark.newSession()
    assert prepare(own).conf.get(TASK_SIZE) == "16m"
    own.conf.set(TASK_SIZE, "32m")
    assert prepare(own).conf.get(TASK_SIZE) == "32m"


def test_eligibility_reads_earlier_starts_in_one_pass(spark):
    rows = [(f"r{k}", "01", "h", f"2001-01-0{k}", None, "turf", "0", k) for k in range(1, 6)]
    runners = spark.createDataFrame(rows, "race_key string, horse_no string, horse_id string, race_date string, start_ts timestamp_ntz, surface string, anomaly string, position int")
    found = eligible_runners_of(runners.withColumn("race_date", F.to_date("race_date")))
    assert sorted(r.race_key for r in found.collect()) == ["r4", "r5"]
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_a_long_chain_of_races_in_one_day_is_rated_in_order(spark):
    rows = [(f"r{25 - k:02}", horse, 1 + (horse == "same"), "2020-01-01", f"{k:02}") for k in range(26) for horse in ("same", f"other{k}")]
    entries = spark.createDataFrame(rows, "contest string, entity string, rank int, day string, at string")
    found = {r.contest: r for r in ratings.rate_contests(entries, tempfile.mkdtemp(prefix="chain-"), contests=5).collect() if r.entity == "same"}
    chain = [found[f"r{25 - k:02}"] for k in range(26)]
    assert chain[0].mu_before == ratings.MU and all(a.mu_after == b.mu_before > b.mu_after for a, b in zip(chain, chain[1:]))


def test_every_runner_takes_part_in_ranking_pairs(spark):
    rows = [("r", max(4 - position, 0), position) for position in range(1, 9)]
    pairs = ranking_pairs(spark.createDataFrame(rows, "race string, relevance int, _x int"), "race").select("_x", "_y").collect()
    assert sorted(map(tuple, pairs)) == [(a, b) for a in (1, 2, 3) for b in range(a + 1, 9)]
