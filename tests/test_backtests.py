"""Laws of refitted models: no look ahead, whole races in folds, nested feature lists."""

from formbook.plans import models


def test_folds_keep_races_whole(spark):
    rows = spark.createDataFrame([(f"r{k // 3}",) for k in range(300)], "race_key string")
    folds = models.race_folds(rows, 5).toPandas()
    assert len(folds) == 300 and folds.groupby("race_key").fold.nunique().max() == 1
    assert folds.groupby("fold").race_key.nunique().to_dict() == dict.fromkeys(range(5), 20)
