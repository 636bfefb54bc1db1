"""Late results and the betting market on small made-up histories."""

import datetime as dt

from formbook.plans import publication, reports
from formbook.plans.spine import spine


def day(d, month=1):
    return dt.date(2024, month, d)


def test_a_result_counts_only_once_published(spark):
    # Made up for the test: horse A runs on four days; the result of the second day arrives after the third.
    runs = [("05", "A", day(1), 1), ("06", "A", day(8), 2), ("07", "A", day(15), None), ("08", "A", day(22), 3), ("08", "B", day(22), 1)]
    sp = spark.createDataFrame([(f"{v}241101", f"0{i}", h, "J", None if h == "B" else "T", d, p) for i, (v, h, d, p) in enumerate(runs)],
                               "race_key string, horse_no string, horse_id string, jockey_id string, trainer_id string, race_date date, position int")
    sent = [("05", "00", "SED240101.txt"), ("05", "00", "SED240301.txt"), ("06", "01", "SED240115.txt"), ("07", "02", "SED249915.txt"), ("07", "02", None)]
    results = spark.createDataFrame([(v, "24", "1", "1", "01", no, f) for v, no, f in sent],
                                    "venue string, year string, meeting string, day string, race_no string, horse_no string, file_name string")
    master = spark.createDataFrame([("A", day(1), "late", "colt", "1"), ("A", day(8), "old", "colt", "1"), ("A", day(8), "new", "colt", "2"), ("A", day(20), None, "gelding", "1")],
                                   "horse_id string, data_date date, horse_name string, sex string, sire_line_code string")
    found = {r.race_key[:2] + r.horse_no: tuple(r)[2:] for r in publication.known_before_race_of(sp, results, master).collect()}
    assert found == {
        "0500": (None, None, 0, 0, 0, 0, 0, 0, 0),
        "0601": ("late", "colt", 1, 1, 0, 1, 1, 1, 1),
        "0702": ("old", "colt", 1, 1, 1, 1, 1, 1, 1),
        "0803": (None, "gelding", 2, 2, 1, 2, 2, 2, 2),
        "0804": (None, None, 0, 0, 0, 2, 2, 0, 0),
    }


def test_records_equal_a_plain_count(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    sp = spine(spark, source)
    rows = sp.join(publication.published_on(spark.read.parquet(f"{source}/race_results.parquet")), ["race_key", "horse_no"], "left").toPandas()
    found = publication.known_before_race(spark, source).toPandas().set_index(["race_key", "horse_no"])
    assert len(found) == len(rows)
    for r in rows.itertuples():
        own = found.loc[(r.race_key, r.horse_no)]
        for role in ("horse", "jockey", "trainer"):
            same = rows[(rows[f"{role}_id"] == getattr(r, f"{role}_id")) & (rows.race_date < r.race_date)]
            known = same[same.published.notna() & (same.published.fillna(r.race_date) < r.race_date)]
            assert (own[f"{role}_runs"], own[f"{role}_places"]) == (len(known), (known.position <= 3).sum())
            assert role != "horse" or own.horse_pending == len(same) - len(known)


def test_value_bands(spark):
    # The market gives the three priced runners 0.5, 0.25 and 0.25; the fourth has no price.
    rows = [("r", "1", 0.75, 2.0, 1, 200), ("r", "2", 0.20, 4.0, 2, 0), ("r", "3", 0.45, 4.0, 3, 0), ("r", "4", 0.5, 0.0, None, 0)]
    kind = "race_key string, horse_no string, p double, late_win_odds double, position int, win_payout int"
    runners = spark.createDataFrame(rows, kind)
    found = {r.band: r for r in reports.value_bets_of(runners.drop("late_win_odds"), runners).collect()}
    assert {b: (r.runners, r.wins, r.stake, r.payout, r.payout_rate) for b, r in found.items()} == {20: (2, 1, 200, 200, 100.0), -10: (1, 0, 100, 0, 0.0)}
    assert (found[20].mean_p, found[20].mean_market, found[20].win_share) == (0.6, 0.375, 0.5)
    longer = runners.withColumn("late_win_odds", runners.late_win_odds * 3)
    assert {r.band: r.runners for r in reports.value_bets_of(runners.drop("late_win_odds"), longer).collect()} == {20: 2, -10: 1}
