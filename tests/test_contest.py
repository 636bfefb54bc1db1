"""Field operators on small hand-built races, including odd rows (nulls, dead heats, lone runners)."""

from formbook.plans import features


def _field(spark, values, col="entry_idm", extra=""):
    rows = [("r1", f"{i + 1:02d}", None if v is None else float(v), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"race_key string, horse_no string, {col} double, age double")


def test_competitor_stats_leave_one_out(spark):
    out = {r.horse_no: r for r in features.competitor_stats_of(_field(spark, [10, 20, 60, None])).collect()}
    first = out["01"]
    assert (first.idm_others_max, first.idm_others_min) == (60.0, 20.0)
    assert round(first.idm_others_mean, 9) == 40.0 and round(first.idm_others_sd, 9) == 20.0
    assert round(first.idm_diff, 9) == -30.0
    assert round(out["04"].idm_others_mean, 9) == 30.0 and out["04"].idm_diff is None


def test_lone_runner_kept_with_nulls(spark):
    out = features.competitor_stats_of(_field(spark, [10])).collect()
    assert len(out) == 1 and out[0].idm_others_mean is None


def test_gap_to_third_after_dead_heat(spark):
    rows = [("r1", "01", 1, 94.0), ("r1", "02", 2, 94.5), ("r1", "03", 2, 94.5), ("r1", "04", 4, 95.0)]
    df = spark.createDataFrame(rows, "race_key string, horse_no string, position int, finish_time double")
    out = {r.horse_no: r for r in features.gap_to_third_of(df).collect()}
    assert [round(out[h].gap_to_third_finisher, 9) for h in ("01", "02", "03", "04")] == [-0.5, 0.0, 0.0, 0.5]
    assert all(out[h].gap_to_position_3 is None for h in out)


def test_fractional_rank_average_ties(spark):
    rows = [("r1", f"0{i}", v, v) for i, v in enumerate([34.0, 35.0, 35.0, 36.0, None], 1)]
    df = spark.createDataFrame(rows, "race_key string, horse_no string, last_3f double, finish_time double")
    out = {r.horse_no: r.last_3f_frac_rank for r in features.fractional_rank_in_race_of(df).collect()}
    assert [out[h] for h in ("01", "02", "03", "04", "05")] == [0.25, 0.625, 0.625, 1.0, None]


def test_body_weight_interpolated_by_position(spark):
    import datetime as dt
    vals = [None, 480, None, None, 486, None]
    rows = [(f"r{i}", "01", "H1", dt.date(2020, 1, 1 + i), None, v) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "race_key string, horse_no string, horse_id string, race_date date, "
                                     "start_ts timestamp_ntz, result_body_weight int")
    out = [r.body_weight_filled for r in features.body_weight_interpolated_of(df).orderBy("race_key").collect()]
    assert out == [480.0, 480.0, 482.0, 484.0, 486.0, 486.0]
