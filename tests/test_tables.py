"""Staged tables and jobs on the smallest sample and on the odd-rows sample."""

import os

import pytest
from pyspark.sql import functions as F

from formbook.plans import features, reports, spine, staging


def _dirs(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    return out


@pytest.mark.parametrize("which", [0, 1])
def test_keys_unique(spark, data_dir, which):
    dirs = _dirs(data_dir)
    if which >= len(dirs):
        pytest.skip("no odd-rows sample")
    d = dirs[which]
    for df, key in [(staging.stage_results(spark, d), ["race_key", "horse_no"]),
                    (staging.stage_race_cards(spark, d), ["race_key"]),
                    (staging.stage_meetings(spark, d), ["meeting_key", "race_date"]),
                    (spine.runner_spine(spark, d), ["race_key", "horse_no"])]:
        assert df.groupBy(*key).count().filter("count > 1").count() == 0
    sp = spine.runner_spine(spark, d)
    assert features.prior_record(spark, d).count() == sp.count()
    assert reports.reliable_place_returns_by_year(spark, d).filter(F.col("bets") <= 0).count() == 0


def test_result_dedup_prefers_filled_copy(spark):
    # made-up duplicate result rows: the copy with idm sent wins
    cols = ["venue", "year", "meeting", "day", "race_no", "horse_no", "idm", "file_name", "finish_time", "win_odds"]
    base = {c: "" for c in ["horse_id", "race_date", "distance", "surface_code", "going_code", "position", "anomaly_code",
                             "win_popularity", "track_variant", "interference", "last_3f", "place_odds", "body_weight",
                             "weight_change", "jockey_id", "trainer_id", "carried_weight", "corner_1", "corner_2",
                             "corner_3", "corner_4", "pace_code", "horse_pace", "margin", "prize"]}
    rows = []
    for idm in ("", "55"):
        r = dict(base, venue="05", year="20", meeting="1", day="1", race_no="01", horse_no="01", idm=idm,
                 file_name="SED200101.txt", finish_time="1345", win_odds="2.0")
        rows.append(r)
    df = spark.createDataFrame(rows)
    out = staging.build_results(df).collect()
    assert len(out) == 1 and out[0].idm == 55.0 and out[0].finish_time == 94.5
