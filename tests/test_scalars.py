"""Text repair, payout slot unpacking, ratings and betting arithmetic."""

import numpy as np

from formbook.functions import text
from formbook.operators import  ratings
from formbook.plans import staging


def test_text_repairs(spark):
    df = spark.createDataFrame([("1345", "+ 4", "- 6", "　名前　", "12.", "2.0")], "t string, a string, b string, n string, g string, w string")
    r = df.select(text.packed_time("t").alias("t"), text.signed_change("a").alias("a"), text.signed_change("b").alias("b"),
                  text.clean("n").alias("n"), text.to_double("g").alias("g"), text.integer_code("w").alias("w")).first()
    assert (r.t, r.a, r.b, r.n, r.g, r.w) == (94.5, 4, -6, "名前", 12.0, "2")


def test_payout_slots(spark):
    # made-up payout slots: one paid runner, one unused slot, one blank
    df = spark.createDataFrame([("01", "20", "1", "1", "01", ["07    350", "00      0", ""], ["", "", "", "", ""], "HJC.txt")],
                               "venue string, year string, meeting string, day string, race_no string, "
                               "win array<string>, place array<string>, file_name string")
    out = staging.build_payouts_long(df).collect()
    assert [(r.bet_type, r.horse_no, r.payout) for r in out] == [("win", "07", 350)]


def test_two_debutants():
    mu, sigma = ratings.rate_ranking(np.array([25.0, 25.0]), np.array([25 / 3, 25 / 3]))
    assert np.allclose(mu, [29.2055, 20.7945], atol=1e-4) and np.allclose(sigma, [7.1948, 7.1948], atol=1e-4)
    assert abs(ratings.match_quality(np.array([25.0, 25.0]), np.array([25 / 3, 25 / 3])) - 0.4472) < 1e-4
