"""Point-in-time history operators on a hand-built horse history."""

import datetime as dt

from pyspark.sql import functions as F

from formbook.plans import features

POSITIONS = [1, 1, 3, None, 2, 1, 5]


def _history(spark):
    rows = []
    for i, p in enumerate(POSITIONS):
        day = dt.date(2020, 1, 1) + dt.timedelta(days=14 * i)
        rows.append((f"r{i:02d}", "01", "H1", day, dt.datetime.combine(day, dt.time(12, 0)), p, "J1", 100.0 if p == 1 else 10.0))
    # a rival in every race so the rider has other rides too
    schema = ("race_key string, horse_no string, horse_id string, race_date date, start_ts timestamp_ntz, "
              "position int, jockey_id string, prize double")
    return spark.createDataFrame(rows, schema)


def _by_race(df, col):
    return [r[col] for r in df.orderBy("race_key").collect()]


def test_prior_record(spark):
    out = features.prior_record_of(_history(spark))
    assert _by_race(out, "prior_runs") == [0, 1, 2, 3, 4, 5, 6]
    assert _by_race(out, "prior_wins") == [0, 1, 2, 2, 2, 2, 3]
    assert _by_race(out, "prior_places") == [0, 1, 2, 3, 3, 4, 5]
    assert _by_race(out, "place_rate")[0] is None
    assert _by_race(out, "win_rate")[0] == 0.0


def test_streaks(spark):
    out = features.win_place_streaks_of(_history(spark))
    assert _by_race(out, "win_streak") == [0, 1, 2, 0, 0, 0, 1]
    assert _by_race(out, "place_streak") == [0, 1, 2, 3, 0, 1, 2]


def test_recent_place_rates(spark):
    out = features.recent_place_rate_of(_history(spark))
    assert [round(x, 6) for x in _by_race(out, "horse_place_rate_last5")] == [0, 0.2, 0.4, 0.6, 0.6, 0.8, 0.8]
    jockey = _by_race(out, "jockey_place_rate_last5")
    assert jockey[0] is None
    assert [round(x, 6) for x in jockey[1:]] == [1.0, 1.0, 1.0, 0.75, 0.8, 0.8]


def test_features_ignore_own_and_later_results(spark):
    base = _history(spark)
    changed = base.withColumn("position", F.when(F.col("race_key") >= "r04", F.lit(9)).otherwise(F.col("position")))
    a = features.prior_record_of(base).filter("race_key <= 'r04'").orderBy("race_key").collect()
    b = features.prior_record_of(changed).filter("race_key <= 'r04'").orderBy("race_key").collect()
    assert a == b


def test_trainer_stablemates_do_not_see_each_other(spark):
    t10, t11 = dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 11)
    rows = [("a", "01", "T1", dt.date(2020, 1, 1), t10, 1), ("a", "02", "T1", dt.date(2020, 1, 1), t10, 5),
            ("b", "01", "T1", dt.date(2020, 1, 1), t11, 2)]
    df = spark.createDataFrame(rows, "race_key string, horse_no string, trainer_id string, race_date date, "
                                     "start_ts timestamp_ntz, position int")
    out = {(r.race_key, r.horse_no): r for r in features.trainer_strict_prior_record_of(df).collect()}
    assert out[("a", "01")].trainer_prior_runs == 0 and out[("a", "02")].trainer_prior_runs == 0
    assert out[("b", "01")].trainer_prior_runs == 2 and out[("b", "01")].trainer_prior_wins == 1


def test_results_do_not_depend_on_row_order_or_partitions(spark, data_dir):
    import os

    from formbook.plans.spine import spine
    sp = spine(spark, os.path.join(data_dir, "sf0.001"))
    shuffled = sp.orderBy(F.rand(5)).repartition(7)
    for job in (features.prior_record_of, features.form_flags_of, features.competitor_stats_of):
        a = job(sp)
        b = job(shuffled)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_timing_views_share_column_names(spark, data_dir):
    import os

    from formbook.plans.spine import spine
    sp = spine(spark, os.path.join(data_dir, "sf0.001"))
    before, after = features.timing_view(sp, "before"), features.timing_view(sp, "after")
    assert before.columns == after.columns
    row = sp.filter(F.col("has_result")).select("race_key", "horse_no", "entry_idm", "result_idm").first()
    key = (F.col("race_key") == row.race_key) & (F.col("horse_no") == row.horse_no)
    assert before.filter(key).first().idm == row.entry_idm and after.filter(key).first().idm == row.result_idm


def test_inverse_kernel_weights(spark, data_dir):
    import os

    from formbook.plans.spine import spine
    sp = spine(spark, os.path.join(data_dir, "sf0.001"))
    out = features.recency_weighted_position_of(sp, kernel="inverse").filter("recency_weighted_position is not null")
    assert out.filter("recency_weighted_position < 0 or recency_weighted_position > 1").count() == 0
