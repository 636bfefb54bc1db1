"""Model preparation, training, evaluation and explanation on the runner spine with Spark ML.

Model rows are the spine runners with a result.  Features are the carried weight, body weight,
distance, field size, age, the vendor index and its ten component indices, plus surface, going
forecast and sex as categories.  The label is a place (position 1-3).  Races before 2023 train
the models; later races test them.  Only fitted parameters (medians, levels, weights) reach the
driver; rows are never collected.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool
from statistics import fmean

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formbook.functions.calendar import season_name
from formbook.operators import history, metrics, profile
from formbook.operators.neighbours import nearest_rows
from formbook.plans.features import KEY, RACE, H
from formbook.plans.spine import spine, start_order
from formbook.plans.staging import VENDOR_INDICES
from formbook.sources.tables import RaceData

NUMERIC = ["carried_weight", "body_weight", "distance", "field_size", "age", "idm", *VENDOR_INDICES]
CATEGORIES = {"surface": "surface", "going": "going_forecast", "sex": "sex"}
SPLIT_DATE = "2023-01-01"
SEED = 42


def model_rows(sp: DataFrame) -> DataFrame:
    """Runners with a result, their raw features, place label and train/test split."""
    return sp.filter(F.col("has_result")).select(
        *KEY, H, "race_date", "position", *[c for c in NUMERIC if c != "idm"], F.col("entry_idm").alias("idm"),
        "surface", "going_forecast", "sex",
        F.coalesce(F.col("position") <= 3, F.lit(False)).alias("place"),
        (F.col("race_date") < F.lit(SPLIT_DATE).cast("date")).alias("train"))


class FeatureSpace:
    """Feature preparation fitted on training rows: medians for missing numbers, category levels,
    and means and population deviations for standardising."""

    def __init__(self, train: DataFrame, numeric=tuple(NUMERIC), categories=None):
        self.numeric = list(numeric)
        self.categories = dict(CATEGORIES if categories is None else categories)
        stats = profile.describe_by(train, [], {c: F.col(c) for c in self.numeric}).select("column", "median").collect()
        self.medians = {r["column"]: r["median"] for r in stats}
        self.levels = {name: sorted(r[0] for r in train.select(col).where(F.col(col).isNotNull()).distinct().collect())
                       for name, col in self.categories.items()}  # category levels: a short list each
        filled = train.select(*[self.filled(c).alias(c) for c in self.numeric])
        agg = filled.agg(*[F.avg(c).alias(f"m_{c}") for c in self.numeric],
                         *[F.stddev_pop(c).alias(f"s_{c}") for c in self.numeric]).first()
        self.means = {c: agg[f"m_{c}"] for c in self.numeric}
        self.sds = {c: agg[f"s_{c}"] for c in self.numeric}

    def filled(self, c: str) -> Column:
        m = self.medians.get(c)
        return F.coalesce(F.col(c).cast("double"), F.lit(m if m is not None else 0.0))

    def scaled(self, c: str) -> Column:
        sd = self.sds.get(c) or 1.0
        return (self.filled(c) - F.lit(self.means.get(c) or 0.0)) / F.lit(sd)

    def onehot(self, name: str) -> Column:
        col = self.categories[name]
        return F.array(*[F.when(F.col(col) == lv, 1).otherwise(0) for lv in self.levels[name]])

    def names(self) -> list[str]:
        return [*self.numeric, *[f"{n}_{lv}" for n in self.categories for lv in self.levels[n]]]

    def vector(self, standardise: bool = False) -> Column:
        nums = [self.scaled(c) if standardise else self.filled(c) for c in self.numeric]
        cats = [self.onehot(n).cast("array<double>") for n in self.categories]
        return array_to_vector(F.concat(F.array(*nums), *cats))

    def source_of(self, name: str) -> str:
        for n in self.categories:
            if name.startswith(n + "_") and name[len(n) + 1:] in self.levels[n]:
                return n
        return name


def _prepared(spark: SparkSession, source_dir: str):
    rows = model_rows(spine(spark, source_dir))
    space = FeatureSpace(rows.filter("train"))
    return rows, space


def _gbt(label: str = "label", depth: int = 4, step: float = 0.1, iters: int = 40) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol=label, maxDepth=depth, stepSize=step, maxIter=iters, seed=SEED)


def _with_vector(df: DataFrame, space: FeatureSpace, standardise: bool = False) -> DataFrame:
    return df.withColumn("features", space.vector(standardise)).withColumn("label", F.col("place").cast("double"))


def _p1(c: str = "probability") -> Column:
    return vector_to_array(F.col(c))[1]


# --------------------------------------------------------------------------- preparation

def filled_by_group(df: DataFrame, names: Sequence[str], by: Sequence[str] = ("surface", "sex")) -> DataFrame:
    """``df`` with nulls in ``names`` filled by the median of rows alike in ``by``, else by the overall one, as doubles."""
    cols = {c: F.col(c) for c in names}
    grouped = profile.describe_by(df.dropna(subset=list(by)), list(by), cols)
    medians = grouped.groupBy(*by).pivot("column", list(cols)).agg(F.first("median"))
    medians = medians.select(*by, *[F.col(c).alias(f"_g_{c}") for c in cols])  # a row per pair of codes
    overall = {r["column"]: r["median"] for r in profile.describe_by(df, [], cols).select("column", "median").collect()}
    filled = {c: F.coalesce(F.col(c).cast("double"), F.col(f"_g_{c}"), F.lit(overall.get(c)).cast("double")) for c in cols}
    return df.join(F.broadcast(medians), list(by), "left").select(*[filled.get(c, F.col(c)).alias(c) for c in df.columns])


def impute_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing body weight, carried weight and idm filled by the median within surface and sex, else overall."""
    names = ["body_weight", "carried_weight", "idm"]
    sp = spine(spark, source_dir).withColumn("idm", F.col("entry_idm")).select(*KEY, "surface", "sex", *names)
    return filled_by_group(sp, names).select(*KEY, *names)


def standardize_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Z-scores fitted on races before 2023 (population deviation) and applied to every runner."""
    feats = ["body_weight", "carried_weight", "distance", "age", "idm"]
    sp = spine(spark, source_dir).select(*KEY, "race_date", "body_weight", "carried_weight", "distance", "age",
                                         F.col("entry_idm").alias("idm"))
    fit = sp.filter(F.col("race_date") < F.lit(SPLIT_DATE).cast("date"))
    agg = fit.agg(*[F.avg(c).alias(f"m_{c}") for c in feats], *[F.stddev_pop(c).alias(f"s_{c}") for c in feats]).first()
    out = []
    for c in feats:
        m, s = agg[f"m_{c}"], agg[f"s_{c}"]
        z = (F.col(c) - F.lit(m)) / F.lit(s) if (s is not None and s != 0) else F.lit(None).cast("double")
        out.append(z.cast("double").alias(f"{c}_z"))
    return sp.select(*KEY, *out)


def encode_categories(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-hot arrays (levels seen in training rows, sorted) and fixed-order ordinal codes."""
    sp = spine(spark, source_dir)
    space = FeatureSpace.__new__(FeatureSpace)
    space.categories = dict(CATEGORIES)
    train = sp.filter(F.col("race_date") < F.lit(SPLIT_DATE).cast("date"))
    space.levels = {n: sorted(r[0] for r in train.select(c).where(F.col(c).isNotNull()).distinct().collect())
                    for n, c in CATEGORIES.items()}
    sex_order = F.array(F.lit("colt"), F.lit("gelding"), F.lit("filly"))
    surface_order = F.array(F.lit("turf"), F.lit("dirt"), F.lit("jumps"))

    def ordinal(order: Column, col: str) -> Column:
        pos = F.array_position(order, F.col(col))
        return F.when(pos > 0, pos - 1).cast("int")

    return sp.select(*KEY, space.onehot("surface").alias("surface_onehot"), space.onehot("going").alias("going_onehot"),
                     space.onehot("sex").alias("sex_onehot"), ordinal(sex_order, "sex").alias("sex_ordinal"),
                     ordinal(surface_order, "surface").alias("surface_ordinal"))


def class_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balanced weights n / (2 n_c) for the place label over the training rows."""
    train = model_rows(spine(spark, source_dir)).filter("train")
    counts = {r["place"]: r["n"] for r in train.groupBy("place").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        raise ValueError("both place classes are needed in the training rows")
    n = sum(counts.values())
    w = F.when(F.col("place"), F.lit(n / (2.0 * counts[True]))).otherwise(F.lit(n / (2.0 * counts[False])))
    return train.select(*KEY, "place", w.alias("weight"))


# --------------------------------------------------------------------------- place classifier

def _model_path(spark: SparkSession, source_dir: str) -> str:
    return RaceData.of(spark, source_dir).path("place_model")


_FITTED: dict[str, tuple] = {}


def fitted_place_model(spark: SparkSession, source_dir: str) -> tuple[PipelineModel, FeatureSpace, DataFrame]:
    """Fit (once per run) and save the boosted-tree place model; returns it with its feature space."""
    path = _model_path(spark, source_dir)
    if path not in _FITTED:
        rows, space = _prepared(spark, source_dir)
        assembled = _with_vector(rows, space)
        model = Pipeline(stages=[_gbt()]).fit(assembled.filter("train"))
        model.write().save(path)
        _FITTED[path] = (space, rows)
    space, rows = _FITTED[path]
    return PipelineModel.load(path), space, rows


def fit_place_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Boosted trees for the place label: fit, save, reload and score the test runners."""
    model, space, rows = fitted_place_model(spark, source_dir)
    test = _with_vector(rows.filter(~F.col("train")), space)
    return model.transform(test).select(*KEY, "race_date", F.col("place").alias("actual"), _p1().alias("probability"))


def _split_counts(model) -> dict[int, int]:
    counts: dict[int, int] = {}
    for line in model.toDebugString.splitlines():
        line = line.strip()
        if line.startswith("If (feature "):
            idx = int(line[len("If (feature "):].split()[0])
            counts[idx] = counts.get(idx, 0) + 1
    return counts


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gain share and split count of each input feature of the place model (categories summed)."""
    model, space, _ = fitted_place_model(spark, source_dir)
    gbt = model.stages[-1]
    imp = gbt.featureImportances.toArray()
    splits = _split_counts(gbt)
    agg: dict[str, list] = {}
    for i, name in enumerate(space.names()):
        src = space.source_of(name)
        g, c = agg.setdefault(src, [0.0, 0])
        agg[src] = [g + float(imp[i]) if i < len(imp) else g, c + splits.get(i, 0)]
    total = sum(v[0] for v in agg.values()) or 1.0
    rows = [(k, v[0] / total, int(v[1])) for k, v in agg.items()]  # one row per input feature
    return spark.createDataFrame(rows, "feature string, gain double, split_count long")


def score_upcoming_races(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score runners of races that have no result yet with the saved place model; rank within race."""
    model, space, _ = fitted_place_model(spark, source_dir)
    sp = spine(spark, source_dir)
    done = sp.filter(F.col("has_result")).select(RACE).distinct()
    upcoming = sp.join(done, RACE, "left_anti").select(
        *KEY, "race_date", *[c for c in NUMERIC if c != "idm"], F.col("entry_idm").alias("idm"), "surface",
        "going_forecast", "sex", F.lit(False).alias("place"))
    scored = model.transform(_with_vector(upcoming, space)).select(*KEY, "race_date", _p1().alias("probability"))
    w = Window.partitionBy(RACE).orderBy(F.col("probability").desc(), F.col("horse_no"))
    out = scored.withColumn("rank", F.row_number().over(w))
    data = RaceData.of(spark, source_dir)
    return data.table("upcoming_scores", lambda: out)


def fit_position_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """One-versus-all boosting over win, second-or-third and unplaced; normalised class probabilities."""
    rows, space = _prepared(spark, source_dir)
    cls = F.when(F.col("position") == 1, 0).when(F.col("position") <= 3, 1).otherwise(2)
    df = _with_vector(rows, space).withColumn("class", cls.cast("int"))
    train, test = df.filter("train"), df.filter(~F.col("train"))
    for k in range(3):
        m = _gbt(label=f"y{k}", iters=25).fit(train.withColumn(f"y{k}", (F.col("class") == k).cast("double")))
        test = m.setProbabilityCol(f"pr{k}").setRawPredictionCol(f"raw{k}").setPredictionCol(f"pred{k}").transform(test)
    ps = [_p1(f"pr{k}") for k in range(3)]
    total = ps[0] + ps[1] + ps[2]
    out = test.select(*KEY, "class", *[(p / total).alias(f"p{k}") for k, p in enumerate(ps)])
    best = F.when((F.col("p0") >= F.col("p1")) & (F.col("p0") >= F.col("p2")), 0).when(F.col("p1") >= F.col("p2"), 1).otherwise(2)
    return out.withColumn("predicted", best.cast("int"))


def fit_alternative_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Random forest, logistic regression and a one-hidden-layer network for place, compared on test races."""
    rows = filled_by_group(model_rows(spine(spark, source_dir)), NUMERIC)
    space = FeatureSpace(rows.filter("train"))
    df = _with_vector(rows, space, standardise=True)
    train, test = df.filter("train"), df.filter(~F.col("train"))
    width = len(space.names())
    models = {
        "random_forest": RandomForestClassifier(numTrees=60, maxDepth=6, seed=SEED),
        "logistic_regression": LogisticRegression(maxIter=100, regParam=0.001),
        "neural_network": MultilayerPerceptronClassifier(layers=[width, 8, 2], maxIter=50, seed=SEED),
    }
    out = []
    for name, est in models.items():
        scored = est.fit(train).transform(test).select(F.col("place").alias("actual"), _p1().alias("p"))
        auc = metrics.area_under_roc(scored, "actual", "p")
        m = metrics.classification_metrics(scored, "actual", "p", 0.5).first()
        out.append((name, float(auc), float(m["log_loss"]), float(m["accuracy"])))
    return spark.createDataFrame(out, "model string, auc double, log_loss double, accuracy double")


def fit_lag_weights(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least squares of normalised position on the three previous normalised positions."""
    sp = spine(spark, source_dir)
    norm = F.when((F.col("field_size") >= 2) & F.col("position").isNotNull(),
                  (F.col("position") - 1) / (F.col("field_size") - 1))
    w = Window.partitionBy(H).orderBy(*start_order())
    df = sp.repartition(H).select(norm.alias("y"), *[F.lag(norm, k).over(w).alias(f"x{k}") for k in (1, 2, 3)])
    df = df.dropna()
    data = VectorAssembler(inputCols=["x1", "x2", "x3"], outputCol="features").transform(df)
    model = LinearRegression(featuresCol="features", labelCol="y", solver="normal", regParam=0.0).fit(data)
    coef = model.coefficients.toArray()
    rows = [("intercept", float(model.intercept)), ("lag1", float(coef[0])), ("lag2", float(coef[1])),
            ("lag3", float(coef[2])), ("r2", float(model.summary.r2)), ("n", float(model.summary.numInstances))]
    return spark.createDataFrame(rows, "term string, value double")


def fit_by_segment(spark: SparkSession, source_dir: str, min_rows: int = 200) -> DataFrame:
    """One place classifier per surface and season; each test runner is scored by its segment's model."""
    rows, space = _prepared(spark, source_dir)
    df = _with_vector(rows, space).withColumn("segment", F.concat_ws("_", F.coalesce("surface", F.lit("unknown")),
                                                                     season_name(F.col("race_date"))))
    train = df.filter("train")
    sizes = train.groupBy("segment").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("place").alias("k")).collect()
    parts = []
    for r in sizes:  # one row per segment: a handful of segments
        if r["n"] >= min_rows and r["k"] == 2:
            seg = r["segment"]
            model = _gbt(iters=20).fit(train.filter(F.col("segment") == seg))
            parts.append(model.transform(df.filter(~F.col("train") & (F.col("segment") == seg)))
                         .select(*KEY, "race_date", F.col("place").alias("actual"), _p1().alias("probability"), "segment"))
    fitted = {r["segment"] for r in sizes if r["n"] >= min_rows and r["k"] == 2}
    rest = df.filter(~F.col("train") & ~F.col("segment").isin(list(fitted) or [""])).select(
        *KEY, "race_date", F.col("place").alias("actual"), F.lit(None).cast("double").alias("probability"), "segment")
    out = rest
    for p in parts:
        out = out.unionByName(p)
    return out


def cluster_elbow(spark: SparkSession, source_dir: str) -> DataFrame:
    """K-means inertia for k = 1..9 on standardised runner features (k = 1 in closed form)."""
    cols = ["body_weight", "carried_weight", "distance", "age", "idm"]
    sp = spine(spark, source_dir).select(*[F.col(c).cast("double").alias(c) for c in cols[:-1]],
                                         F.col("entry_idm").alias("idm")).dropna()
    agg = sp.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols],
                 F.count(F.lit(1)).alias("n")).first()
    n = agg["n"]
    z = sp.select(*[((F.col(c) - agg[f"m_{c}"]) / (agg[f"s_{c}"] or 1.0)).alias(c) for c in cols])
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(z).cache()
    inertia = float(z.agg(sum(F.sum(F.col(c) * F.col(c)) for c in cols)).first()[0] or 0.0)
    out = [(1, inertia, n)]
    for k in range(2, 10):
        model = KMeans(k=k, seed=SEED, maxIter=50, initSteps=5).fit(data)
        cost = float(model.summary.trainingCost)
        out.append((k, cost, n))
    data.unpersist()
    return spark.createDataFrame(out, "k int, inertia double, rows long")


def _elimination(train: DataFrame, keep: int, held: DataFrame | None = None) -> tuple[list[str], dict[int, float]]:
    """Numeric features in the order of their removal, then the ``keep`` left; and the share of ``held`` rows
    that the model of each feature count gets right."""
    space = FeatureSpace(train, numeric=NUMERIC, categories={})
    live, removed, right = list(NUMERIC), [], {}
    while len(live) > keep or (held is not None and len(live) == keep):
        vector = array_to_vector(F.array(*[space.filled(c) for c in live]))
        model = _gbt(iters=20).fit(train.withColumn("features", vector).withColumn("label", F.col("place").cast("double")))
        if held is not None:
            hit = (_p1() >= 0.5) == F.col("place")
            right[len(live)] = model.transform(held.withColumn("features", vector)).agg(F.avg(hit.cast("double"))).first()[0]
        if len(live) == keep:
            break
        gain = model.featureImportances.toArray()
        removed.append(live.pop(min(range(len(live)), key=lambda i: (gain[i], live[i]))))
    return removed + live, right


def eliminate_features(spark: SparkSession, source_dir: str, keep: int = 10) -> DataFrame:
    """Recursive elimination of numeric place-model features by importance down to ``keep``."""
    def ranked() -> DataFrame:
        order, _ = _elimination(model_rows(spine(spark, source_dir)).filter("train"), keep)
        gone = len(order) - keep
        return spark.createDataFrame([(f, max(gone - i + 1, 1), i >= gone) for i, f in enumerate(order)], "feature string, rank int, support boolean")

    return RaceData.of(spark, source_dir).table(f"eliminated_features_{keep}", ranked)


def race_folds(rows: DataFrame, folds: int) -> DataFrame:
    """``rows`` with ``fold`` 0, 1, ...: every race whole in one fold, and as many races in each."""
    races = rows.select(RACE, F.lit(0).alias("all"), F.xxhash64(F.lit(SEED), RACE).alias("h")).distinct().withColumn("part", F.pmod("h", F.lit(1024)))
    places = history.sequence_numbers(races, "all", "part", [F.col("h"), F.col(RACE)], "place")
    return rows.join(places.select(RACE, F.pmod("place", F.lit(folds)).cast("int").alias("fold")), RACE)


def cross_validated_features(spark: SparkSession, source_dir: str, keep: int = 10, folds: int = 5) -> DataFrame:
    """How many features the place model needs: accuracy on held-out races at each feature count.

    Each fold eliminates features on the other folds only. The names come from all training rows; the
    folds decide the number. Folds are fitted side by side.
    """
    rows = stored_folds(spark, source_dir, folds)

    def held_out(k: int) -> dict[int, float]:
        return _elimination(rows.filter(F.col("fold") != k), keep, rows.filter(F.col("fold") == k))[1]

    with ThreadPool(folds + 1) as pool:
        order = pool.apply_async(inheritable_thread_target(spark)(eliminate_features), (spark, source_dir, keep))
        scores = pool.map(inheritable_thread_target(spark)(held_out), range(folds))
        ranks = {r["feature"]: r["rank"] for r in order.get().collect()}  # a row per feature
    counts = range(keep, len(NUMERIC) + 1)
    mean = {n: fmean(held) if (held := [s[n] for s in scores if s[n] is not None]) else None for n in counts}
    best = max(counts, key=lambda n: (mean[n] or 0.0, -n))
    table = [(n, mean[n], n == best, sorted(f for f, rank in ranks.items() if rank <= n - keep + 1)) for n in counts]
    return spark.createDataFrame(table, "n_features int, mean_accuracy double, chosen boolean, features array<string>")


def stored_folds(spark: SparkSession, source_dir: str, folds: int) -> DataFrame:
    """The training rows in folds of whole races, written once per run."""
    return RaceData.of(spark, source_dir).table(f"training_folds_{folds}", lambda: race_folds(model_rows(spine(spark, source_dir)).filter("train"), folds))


def tune_models(spark: SparkSession, source_dir: str, trials: int = 12) -> DataFrame:
    """Sampled trials over depth, learning rate and feature set, scored on the 2022 training races."""
    rows, _ = _prepared(spark, source_dir)
    train_all = rows.filter("train")
    val_start = F.lit("2022-01-01").cast("date")
    fit_rows, val_rows = train_all.filter(F.col("race_date") < val_start), train_all.filter(F.col("race_date") >= val_start)
    grid = [(d, lr, fs) for d in (3, 5, 7) for lr in (0.05, 0.1, 0.2) for fs in ("all", "no_indices")]
    chosen = random.Random(SEED).sample(grid, trials)
    spaces = {"all": FeatureSpace(fit_rows),
              "no_indices": FeatureSpace(fit_rows, numeric=[c for c in NUMERIC if c not in VENDOR_INDICES])}
    out = []
    for i, (depth, lr, fs) in enumerate(chosen, 1):
        sp = spaces[fs]
        model = _gbt(depth=depth, step=lr, iters=15).fit(_with_vector(fit_rows, sp))
        scored = model.transform(_with_vector(val_rows, sp)).select(
            *KEY, F.col("place").alias("actual"), _p1().alias("p"), "position")
        m = metrics.classification_metrics(scored, "actual", "p", 0.5).first()
        rel = scored.withColumn("_rel", F.coalesce(F.greatest(4 - F.col("position"), F.lit(0)), F.lit(0)))
        nd = metrics.ranking_metrics(rel, RACE, "_rel", "p", "horse_no", (0,)).first()
        def num(v):
            return None if v is None else float(v)

        out.append((i, depth, lr, fs, num(m["log_loss"]), num(m["f1"]), num(m["precision"]), num(nd["ndcg"]) if nd else None))
    return spark.createDataFrame(out, "trial int, depth int, learning_rate double, feature_set string, "
                                      "log_loss double, f1 double, precision double, ndcg double")


def ranking_pairs(runners: DataFrame, race: str) -> DataFrame:
    """Every placed runner's ``_x`` beside the ``_y`` of each runner of lower relevance in its race."""
    lower = runners.select(race, F.col("relevance").alias("_ry"), F.col("_x").alias("_y"))
    return runners.filter("relevance > 0").join(lower, race).filter("relevance > _ry")


def fit_race_ranker(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairwise ranker: logistic regression on feature differences of runner pairs in a race.

    Each of the first three finishers is paired with every runner of lower relevance in its race,
    so all runners take part and the pairs stay linear in the field.  The learned weights score
    each runner; test runners are ranked by score within their race.
    """
    rows, space = _prepared(spark, source_dir)
    df = _with_vector(rows, space, standardise=True).withColumn(
        "relevance", F.coalesce(F.greatest(4 - F.col("position"), F.lit(0)), F.lit(0)).cast("int"))
    df = df.withColumn("_x", vector_to_array("features"))
    pairs = ranking_pairs(df.filter("train").select(RACE, "relevance", "_x"), RACE)
    diff = F.zip_with("_x", "_y", lambda a, b: a - b)
    back = F.zip_with("_y", "_x", lambda a, b: a - b)
    pairs = pairs.select(F.explode(F.array(F.struct(diff.alias("d"), F.lit(1.0).alias("label")),
                                           F.struct(back.alias("d"), F.lit(0.0).alias("label")))).alias("p"))
    pairs = pairs.select(array_to_vector("p.d").alias("features"), "p.label")
    model = LogisticRegression(maxIter=100, regParam=0.01, fitIntercept=False).fit(pairs)
    weights = [float(x) for x in model.coefficients.toArray()]
    score = F.aggregate(F.zip_with("_x", F.array(*[F.lit(x) for x in weights]), lambda a, b: a * b), F.lit(0.0),
                        lambda acc, v: acc + v)
    test = df.filter(~F.col("train")).select(*KEY, score.alias("score"), "relevance")
    rw = Window.partitionBy(RACE).orderBy(F.col("score").desc(), F.col("horse_no"))
    return test.withColumn("rank", F.row_number().over(rw).cast("int")).select(*KEY, "score", "rank", "relevance")


def attributed(runners: DataFrame, model: GBTClassificationModel, base: Sequence[float], permutations: int) -> DataFrame:
    """``race_key, horse_no, phi`` for ``runners(race_key, horse_no, x)``: the sampled attribution of each feature in ``x``.

    For each sampled feature order the model scores the runner's prefixes: features in the prefix take its
    values, the rest those of ``base``. A feature equal to its base changes no prefix, so it joins none and
    gets 0. A prefix counts for the feature that joined last and against the next one, which leaves one
    row of sums per runner to move.
    """
    d = len(base)
    own = F.array(*[F.struct(F.xxhash64(F.lit(SEED), *KEY, "_m", F.lit(i)).alias("h"), F.lit(i).alias("i"), (F.col("x")[i] != F.lit(b)).alias("own"))
                    for i, b in enumerate(base)])
    order = F.transform(F.array_sort(F.filter(own, lambda s: s["own"])), lambda s: s["i"])
    ex = runners.select(*KEY, "x", F.explode(F.sequence(F.lit(0), F.lit(permutations - 1))).alias("_m")).withColumn("_order", order)
    ex = ex.withColumn("_place", F.array(*[F.array_position("_order", i) for i in range(d)]))
    ex = ex.select(*KEY, "x", "_order", "_place", F.explode(F.sequence(F.lit(0), F.size("_order"))).alias("_j"))
    mixed = F.array(*[F.when(F.col("_place")[i] <= F.col("_j"), F.col("x")[i]).otherwise(F.lit(b)) for i, b in enumerate(base)])
    ex = ex.select(*KEY, F.get("_order", F.col("_j") - 1).alias("_last"), F.get("_order", "_j").alias("_next"), array_to_vector(mixed).alias("features"))
    scored = model.setRawPredictionCol("").setPredictionCol("").transform(ex).select(*KEY, "_last", "_next", _p1().alias("_p"))
    sums = [F.sum(F.when(F.col("_last") == i, F.col("_p")).when(F.col("_next") == i, -F.col("_p")).otherwise(0.0)) for i in range(d)]
    # Equal probabilities cancel but for the last digits of their sums.
    return scored.groupBy(*KEY).agg(F.array(*[F.round(x / permutations, 15) for x in sums]).alias("phi"))


def shapley_attributions(spark: SparkSession, source_dir: str, permutations: int = 8) -> DataFrame:
    """Sampled Shapley attributions of the place model for every test runner, with the mean
    magnitude per feature.

    Features outside a prefix take the training medians. Each feature's attribution is the mean
    change in probability when it joins the prefix.
    """
    model, space, rows = fitted_place_model(spark, source_dir)
    names = space.names()
    test = _with_vector(rows.filter(~F.col("train")), space).select(*KEY, vector_to_array("features").alias("x"))
    base = [float(space.medians.get(c) or 0.0) for c in space.numeric] + [0.0] * (len(names) - len(space.numeric))
    found = RaceData.of(spark, source_dir).table(f"place_attributions_{permutations}", lambda: attributed(test, model.stages[-1], base, permutations))
    means = found.agg(*[F.avg(F.abs(F.col("phi")[i])) for i in range(len(base))]).first()  # a number per feature
    each = [F.struct(F.lit(n).alias("feature"), F.col("phi")[i].alias("phi"), F.lit(means[i]).cast("double").alias("mean_abs_phi")) for i, n in enumerate(names)]
    return found.select(*KEY, F.explode(F.array(*each)).alias("f")).select(*KEY, "f.*")


def synthetic_rows(minority: DataFrame, need: int, k: int = 5) -> DataFrame:
    """``need`` rows between minority rows and their nearest ones (SMOTE, Chawla et al. 2002).

    ``minority(race_key, horse_no, features)`` is turned into base row, neighbour, ``weight``, ``distance``
    and the features at that weight between the two. Every base row yields its share, each row towards
    one of its ``k`` nearest others, drawn by a seeded hash.
    """
    rows = minority.withColumn("id", F.concat_ws("|", *KEY))
    n = rows.count()
    if need <= 0 or n < 2:
        rows, need, n = rows.limit(0), 0, 1
    per, extra = divmod(need, n)
    hashed = rows.select("id", F.lit(0).alias("all"), F.xxhash64(F.lit(SEED), "id").alias("h")).withColumn("part", F.pmod("h", F.lit(1024)))
    place = history.sequence_numbers(hashed, "all", "part", [F.col("h"), F.col("id")], "place")
    share = F.lit(per) + (F.col("place") <= extra).cast("int")
    made = place.filter(share > 0).select("id", F.explode(F.sequence(F.lit(1), share)).alias("copy"))
    found = nearest_rows(rows.select("id", "features"), k).groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "other", "distance"))).alias("near"))
    pick = F.pmod(F.xxhash64(F.lit(SEED), "id", "copy"), F.size("near")).cast("int")
    weight = F.pmod(F.xxhash64(F.lit(SEED + 1), "id", "copy"), F.lit(1_000_003)) / F.lit(1_000_003.0)
    made = made.join(found, "id").select("id", weight.alias("weight"), F.get("near", pick).alias("x")).select("id", "weight", "x.other", "x.distance")
    ends = rows.select("id", *KEY, "features")
    other = rows.select(F.col("id").alias("other"), *(F.col(c).alias(f"neighbour_{c}") for c in (*KEY, "features")))
    between = F.zip_with("features", "neighbour_features", lambda a, b: a + F.col("weight") * (b - a))
    return made.join(ends, "id").join(other, "other").select(*KEY, *(f"neighbour_{c}" for c in KEY), "weight", "distance", between.alias("features"))


def _oversampled(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, bool, dict[bool, int]]:
    """Training rows with filled features, the synthetic rows that balance them, the minority's label and the rows of each."""
    rows, _ = _prepared(spark, source_dir)
    space = FeatureSpace(rows.filter("train"), numeric=NUMERIC, categories={})
    train = rows.filter("train").select(*KEY, "place", F.array(*[space.filled(c) for c in NUMERIC]).alias("features"))
    counts = {True: 0, False: 0} | {r["place"]: r["n"] for r in train.groupBy("place").agg(F.count(F.lit(1)).alias("n")).collect()}
    minority = min(counts, key=lambda c: (counts[c], c))
    made = synthetic_rows(train.filter(F.col("place") == minority).drop("place"), counts[not minority] - counts[minority])
    return train, made, minority, counts


def smote_oversample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training rows with as many synthetic rows of the rarer place label as balance it.

    A lone row of that label has no neighbour and is copied.
    """
    train, made, minority, counts = _oversampled(spark, source_dir)
    if counts[minority] == 1:
        made = train.filter(F.col("place") == minority).withColumn("copy", F.explode(F.sequence(F.lit(2), F.lit(counts[not minority]))))
    synthetic = made.select(*KEY, F.lit(True).alias("synthetic"), F.lit(minority).alias("place"), "features")
    return train.select(*KEY, F.lit(False).alias("synthetic"), "place", "features").unionByName(synthetic)


def smote_oversample_exactness(spark: SparkSession, source_dir: str) -> DataFrame:
    """The synthetic rows of the rarer place label, each with the two runners that it lies between."""
    return _oversampled(spark, source_dir)[1]
