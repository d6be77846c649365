"""Model jobs on "model rows": normal rows whose four inputs (staff forecast,
headcount, days since and until the school holiday) are all known, with the
square root of meals as target. Training rows are dated before the cutoff.

Every fit is a Spark job over the rows; the driver holds only parameters,
coefficients, trees and loop control.
"""

from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (DecisionTreeRegressor, GBTRegressor, LinearRegression,
                                   RandomForestRegressor)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelcast.operators import models as mdl
from panelcast.operators import profiling as prof
from panelcast.operators.relational import attach_scalars, row_numbers
from panelcast.plans import analysis, etl
from panelcast.plans.analysis import CUTOFF
from panelcast.session import checkpoint, job_dir

INPUTS = ["forecast", "capacity", "days_since_holiday", "days_until_holiday"]
KEYS = ["entity", "date"]


def model_rows(spark: SparkSession, source_dir: str, cutoff: str = CUTOFF) -> DataFrame:
    """Normal rows with all four inputs as doubles, ``y = sqrt(actual)`` and ``part``,
    checkpointed because every model job scans them several times."""
    rows = analysis.with_part(analysis.normal_rows(etl.wide_table(spark, source_dir)), cutoff)
    rows = rows.dropna(subset=INPUTS)
    return checkpoint(rows.select(*KEYS, "actual", "strike", *[F.col(c).cast("double").alias(c) for c in INPUTS],
                                  F.sqrt(F.col("actual").cast("double")).alias("y"), "part"))


def _train(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("part") == "train")


def _holdout(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("part") == "holdout")


def linear_coefficients(rows: DataFrame, lams: dict[str, float]) -> dict[str, np.ndarray]:
    """Closed-form fits on training rows: name -> ``[intercept, slopes…]``."""
    g = mdl.gram_matrix(mdl.gram_stats(_train(rows), INPUTS, "y").first(), len(INPUTS))
    return {name: mdl.solve_ridge(g, lam) for name, lam in lams.items()}


LINEAR_MODELS = {"ols": 0.0, "ridge_1": 1.0}


def fit_linear_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coefficients of least squares and ridge (lambda 1) on the four inputs."""
    coefs = linear_coefficients(model_rows(spark, source_dir), LINEAR_MODELS)
    data = [(name, term, float(v)) for name, c in coefs.items() for term, v in zip(["intercept", *INPUTS], c)]
    return spark.createDataFrame(data, "model string, term string, coef double")


def knn_sqrt_predictions(rows: DataFrame, k: int = 5, weights: str = "uniform") -> DataFrame:
    return mdl.knn_regression(_train(rows), _holdout(rows), INPUTS, "y", KEYS, k, weights, out="knn")


def neighbor_regression(spark: SparkSession, source_dir: str, k: int = 5, weights: str = "uniform") -> DataFrame:
    """Each holdout day forecast from its k nearest training days (exact)."""
    pred = knn_sqrt_predictions(model_rows(spark, source_dir), k, weights)
    return pred.select(*KEYS, (F.col("knn") * F.col("knn")).alias("prediction"))


def holdout_predictions(rows: DataFrame) -> DataFrame:
    """Holdout rows with square-root predictions of ols, ridge_1 and knn."""
    coefs = linear_coefficients(rows, LINEAR_MODELS)
    hold = _holdout(rows).withColumns({n: mdl.linear_prediction(INPUTS, c) for n, c in coefs.items()})
    return hold.join(knn_sqrt_predictions(rows), KEYS, "left")


def prediction_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    preds = holdout_predictions(model_rows(spark, source_dir))
    out = prof.correlation_matrix(preds, ["ols", "ridge_1", "knn"])
    return out.select(F.col("col_a").alias("model_a"), F.col("col_b").alias("model_b"), "corr")


def average_ensemble(spark: SparkSession, source_dir: str) -> DataFrame:
    preds = holdout_predictions(model_rows(spark, source_dir))
    mean = (F.col("ols") + F.col("ridge_1") + F.col("knn")) / 3
    return preds.select(*KEYS, (mean * mean).alias("prediction"))


def partial_dependence(spark: SparkSession, source_dir: str, points: int = 20) -> DataFrame:
    """Mean and spread of the least-squares prediction along a grid of each input."""
    rows = model_rows(spark, source_dir)
    coef = linear_coefficients(rows, {"ols": 0.0})["ols"]
    hold = _holdout(rows)
    bounds = hold.agg(*[F.min(c).alias(f"{c}__lo") for c in INPUTS], *[F.max(c).alias(f"{c}__hi") for c in INPUTS])
    parts = []
    for f in INPUTS:
        lo, hi = F.col(f"{f}__lo"), F.col(f"{f}__hi")
        grid = F.transform(F.sequence(F.lit(1), F.lit(points)),
                           lambda i: F.struct(F.lit(f).alias("feature"), i.alias("point"),
                                              (lo + (hi - lo) * (i - 1) / (points - 1)).alias("value")))
        parts.append(grid)
    g = attach_scalars(hold, bounds).select(*INPUTS, F.explode(F.flatten(F.array(*parts))).alias("g")) \
        .select(*INPUTS, "g.*")
    pred = F.lit(float(coef[0]))
    for c, b in zip(INPUTS, coef[1:]):
        pred = pred + F.when(F.col("feature") == c, F.col("value")).otherwise(F.col(c)) * float(b)
    stats = g.withColumn("_p", pred).groupBy("feature", "point").agg(
        F.first("value").alias("value"), F.avg("_p").alias("mean_pred"), F.stddev_pop("_p").alias("std_pred"))
    first = stats.filter(F.col("point") == 1).select("feature", F.col("mean_pred").alias("_m1"))
    return stats.join(first, ["feature"]).select(
        "feature", F.col("point").cast("int").alias("point"), "value", "mean_pred", "std_pred",
        (F.col("mean_pred") - F.col("_m1")).alias("rel_pred"))


def grid_search_time_folds(spark: SparkSession, source_dir: str, lambdas=(0.0, 0.1, 1.0, 10.0), k: int = 3,
                           out_dir: str | None = None) -> DataFrame:
    """Ridge penalty chosen by mean RMSE over expanding time folds, then refit
    on all training rows (the refit coefficients are written to ``out_dir``)."""
    rows = model_rows(spark, source_dir)
    train = _train(rows)
    folds = analysis.time_fold_table(train.select("date"), k)
    per = train.join(F.broadcast(folds), ["date"])
    stats = {(r["fold"], r["role"]): mdl.gram_matrix(r, len(INPUTS))
             for r in mdl.gram_stats(per, INPUTS, "y", ["fold", "role"]).collect()}
    results = []
    for lam in lambdas:
        scores = []
        for j in range(1, k + 1):
            tr, te = stats.get((j, "train")), stats.get((j, "test"))
            if tr is None or te is None or te[0, 0] == 0:
                continue
            coef = mdl.solve_ridge(tr, lam)
            scores.append(np.sqrt(mdl.sse_from_gram(te, coef) / te[0, 0]))
        results.append((float(lam), float(np.mean(scores)) if scores else None))
    valid = [r for r in results if r[1] is not None]
    best = min(valid, key=lambda r: (r[1], r[0]))[0] if valid else None
    if best is not None:
        coef = linear_coefficients(rows, {"best": best})["best"]
        out_dir = out_dir or job_dir(spark, "grid_search_time_folds")
        spark.createDataFrame([(best, t, float(v)) for t, v in zip(["intercept", *INPUTS], coef)],
                              "lambda double, term string, coef double").write.mode("errorifexists").parquet(
            f"{out_dir}/refit")
    return spark.createDataFrame([(lam, r, lam == best) for lam, r in results],
                                 "lambda double, mean_rmse double, best boolean")


# ---------------------------------------------------------------- tree models

def _vectors(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=INPUTS, outputCol="features").transform(df)


def _holdout_output(pred: DataFrame, col: str = "_out") -> DataFrame:
    return pred.select(*KEYS, "actual", (F.col(col) * F.col(col)).alias("prediction"))


def fit_quantile_boosting(spark: SparkSession, source_dir: str, alpha: float = 0.9, rounds: int = 40,
                          rate: float = 0.3) -> DataFrame:
    """The pinball-loss boosted trees on the four inputs; holdout predictions.

    Each round costs a tree fit and a leaf-quantile pass, so the default takes few
    rounds with a large step."""
    rows = model_rows(spark, source_dir)
    model = mdl.fit_quantile_boosting(_train(rows), INPUTS, "y", alpha, rounds, 3, rate)
    return _holdout_output(_holdout(rows).withColumn("_out", model.raw_prediction()))


def fit_regression_tree(spark: SparkSession, source_dir: str, max_leaves: int = 10) -> DataFrame:
    """One regression tree of depth 5, pruned to at most 10 leaves; holdout predictions."""
    rows = model_rows(spark, source_dir)
    tree = DecisionTreeRegressor(labelCol="y", maxDepth=5, seed=42).fit(_vectors(_train(rows)))
    nodes = mdl.prune_to_leaves(mdl.tree_from_mllib(tree._java_obj), max_leaves)
    return _holdout_output(_holdout(rows).withColumn("_out", mdl.tree_expression(nodes, INPUTS)))


def fit_random_forest(spark: SparkSession, source_dir: str, trees: int = 300) -> DataFrame:
    rows = model_rows(spark, source_dir)
    rf = RandomForestRegressor(labelCol="y", numTrees=trees, maxDepth=5, seed=42,
                               predictionCol="_out").fit(_vectors(_train(rows)))
    return _holdout_output(rf.transform(_vectors(_holdout(rows))))


def fit_squared_boosting(spark: SparkSession, source_dir: str, rounds: int = 150) -> DataFrame:
    rows = model_rows(spark, source_dir)
    gbt = GBTRegressor(labelCol="y", maxIter=rounds, maxDepth=3, stepSize=0.1, seed=42,
                       predictionCol="_out").fit(_vectors(_train(rows)))
    return _holdout_output(gbt.transform(_vectors(_holdout(rows))))


# ---------------------------------------------------------------- search and ensembles

def _time_folds(rows: DataFrame, k: int = 3) -> list[tuple[DataFrame, DataFrame]]:
    """Training and test rows of each expanding time fold, as feature vectors."""
    train = _train(rows)
    folds = analysis.time_fold_table(train.select("date"), k)
    per = checkpoint(_vectors(train.join(F.broadcast(folds), ["date"])).select("fold", "role", "features", "y"))
    return [tuple(per.filter((F.col("fold") == j) & (F.col("role") == role)).select("features", "y")
                  for role in ("train", "test")) for j in range(1, k + 1)]


def _fold_rmse(folds: list[tuple[DataFrame, DataFrame]], make) -> float:
    """Mean RMSE (square-root scale) of an MLlib estimator over the folds."""
    error = F.sqrt(F.avg((F.col("y") - F.col("prediction")) ** 2))
    return float(np.mean([make().fit(train).transform(test).agg(error).first()[0] for train, test in folds]))


def _sample_settings(n: int, seed: int) -> list[dict]:
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        family = rnd.choice(["boosting", "forest"])
        s = {"family": family, "maxDepth": rnd.randint(2, 6), "seed": rnd.randint(0, 10_000)}
        if family == "boosting":
            s.update(maxIter=rnd.randint(10, 60), stepSize=round(10 ** rnd.uniform(-2, -0.5), 4))
        else:
            s.update(numTrees=rnd.randint(10, 80), subsamplingRate=round(rnd.uniform(0.5, 1.0), 3))
        out.append(s)
    return out


def _estimator(setting: dict):
    params = {k: v for k, v in setting.items() if k != "family"}
    cls = GBTRegressor if setting["family"] == "boosting" else RandomForestRegressor
    return cls(labelCol="y", **params)


def random_search(spark: SparkSession, source_dir: str, n: int = 50, seed: int = 42,
                  budget_seconds: float = 7200.0, side_by_side: int = 8) -> DataFrame:
    """Seeded random settings of boosted trees and forests scored on time folds.

    Boosted trees that differ only in their number of rounds share one fit: the shorter
    ones are its first rounds, and ``fit_seconds`` is that of the shared fit. Fits run
    ``side_by_side``, as small ones leave a cluster idle. The time budget is a safeguard:
    settings not begun by then are reported as skipped.
    """
    folds = _time_folds(model_rows(spark, source_dir))
    shared: dict[str, list[tuple[int, dict]]] = {}
    for i, s in enumerate(_sample_settings(n, seed), 1):
        same = {k: v for k, v in s.items() if k != "maxIter"}
        shared.setdefault(str(same if s["family"] == "boosting" else (i, s)), []).append((i, s))
    start = time.time()

    def score(task: tuple[list[tuple[int, dict]], tuple[DataFrame, DataFrame]]) -> tuple:
        group, fold = task
        t = time.time()
        if t - start > budget_seconds:
            return None, None, "skipped: time budget"
        try:
            errors, status = _shared_rmse([fold], [s for _, s in group]), "ok"
        except Exception as e:  # a failed setting is reported, not raised
            errors, status = None, f"error: {e}"
        return errors, time.time() - t, status

    longest_first = sorted(shared.values(), key=_fit_cost, reverse=True)
    with ThreadPoolExecutor(side_by_side) as pool:
        scored = list(pool.map(inheritable_thread_target(spark)(score),
                               [(group, fold) for group in longest_first for fold in folds]))
    out = []
    for g, group in enumerate(longest_first):
        per_fold = scored[g * len(folds):(g + 1) * len(folds)]
        status = next((s for _, _, s in per_fold if s != "ok"), "ok")
        errors = np.mean([e for e, _, _ in per_fold], axis=0).tolist() if status == "ok" else [None] * len(group)
        seconds = [t for _, t, _ in per_fold if t is not None]
        out += [(i, s["family"], str(s), error, sum(seconds) if seconds else None, status)
                for (i, s), error in zip(group, errors)]
    return spark.createDataFrame(sorted(out), "candidate int, family string, params string, mean_rmse double, "
                                              "fit_seconds double, status string")


def _fit_cost(group: list[tuple[int, dict]]) -> int:
    """Passes over the training rows that the fit of a group takes."""
    return max(s["maxDepth"] * s.get("maxIter", 1) for _, s in group)


def _shared_rmse(folds: list[tuple[DataFrame, DataFrame]], settings: list[dict]) -> list[float]:
    """Mean RMSE over the folds of settings that one fit serves."""
    longest = max(settings, key=lambda s: s.get("maxIter", 0))
    if longest["family"] == "forest":
        return [_fold_rmse(folds, lambda: _estimator(longest))]
    by_round = [_estimator(longest).fit(train).evaluateEachIteration(test, "squared") for train, test in folds]
    return [float(np.mean([np.sqrt(squares[s["maxIter"] - 1]) for squares in by_round])) for s in settings]


def model_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best time-fold RMSE and fit time per model family; failures kept as errors."""
    folds = _time_folds(model_rows(spark, source_dir))
    families = {
        "least_squares": [lambda: LinearRegression(labelCol="y")],
        "ridge": [lambda r=r: LinearRegression(labelCol="y", regParam=r, elasticNetParam=0.0) for r in (0.1, 1.0)],
        "lasso": [lambda r=r: LinearRegression(labelCol="y", regParam=r, elasticNetParam=1.0) for r in (0.01, 0.1)],
        "elastic_net": [lambda: LinearRegression(labelCol="y", regParam=0.05, elasticNetParam=0.5)],
        "huber": [lambda: LinearRegression(labelCol="y", loss="huber", regParam=0.01)],
        "tree": [lambda d=d: DecisionTreeRegressor(labelCol="y", maxDepth=d, seed=42) for d in (3, 5)],
        "forest": [lambda: RandomForestRegressor(labelCol="y", numTrees=50, maxDepth=5, seed=42)],
        "boosting": [lambda: GBTRegressor(labelCol="y", maxIter=30, maxDepth=3, seed=42)],
    }
    out = []
    for fam, makers in families.items():
        best, secs, err = None, 0.0, None
        for make in makers:
            t = time.time()
            try:
                score = _fold_rmse(folds, make)
                best = score if best is None else min(best, score)
            except Exception as e:  # a failed family scores -inf and keeps its error text
                err = str(e)
            secs += time.time() - t
        out.append((fam, best, float(secs), len(makers), err))
    df = spark.createDataFrame(out, "family string, best_rmse double, fit_seconds double, candidates int, error string")
    return df.withColumn("score", F.coalesce(-F.col("best_rmse"), F.lit(float("-inf"))))


def stacked_ensemble(spark: SparkSession, source_dir: str, k: int = 3) -> DataFrame:
    """Lasso over out-of-fold predictions of five models, applied to holdout rows.

    Out-of-fold predictions come from the expanding time folds, so no base
    model ever predicts a day it was trained on or after.
    """
    rows = model_rows(spark, source_dir)
    makers = {
        "ols": lambda: LinearRegression(labelCol="y", predictionCol="p"),
        "ridge": lambda: LinearRegression(labelCol="y", regParam=1.0, predictionCol="p"),
        "tree": lambda: DecisionTreeRegressor(labelCol="y", maxDepth=5, seed=42, predictionCol="p"),
        "forest": lambda: RandomForestRegressor(labelCol="y", numTrees=50, maxDepth=5, seed=42, predictionCol="p"),
        "boosting": lambda: GBTRegressor(labelCol="y", maxIter=30, maxDepth=3, seed=42, predictionCol="p"),
    }
    train = _train(rows)
    folds = analysis.time_fold_table(train.select("date"), k)
    per = _vectors(train.join(F.broadcast(folds), ["date"]))
    oof = None
    for j in range(1, k + 1):
        fold = per.filter(F.col("fold") == j)
        test = fold.filter(F.col("role") == "test").select(*KEYS, "y", "features")
        for name, make in makers.items():
            pred = make().fit(fold.filter(F.col("role") == "train")).transform(test) \
                .select(*KEYS, F.col("p").alias(name))
            test = test.join(pred, KEYS)
        oof = test if oof is None else oof.unionByName(test)
    oof = checkpoint(oof)
    names = list(makers)
    meta = LinearRegression(featuresCol="m", labelCol="y", regParam=0.01, elasticNetParam=1.0).fit(
        VectorAssembler(inputCols=names, outputCol="m").transform(oof))
    hold = _vectors(_holdout(rows))
    full = _vectors(train)
    for name, make in makers.items():
        pred = make().fit(full).transform(hold).select(*KEYS, F.col("p").alias(name))
        hold = hold.join(pred, KEYS)
    out = meta.transform(VectorAssembler(inputCols=names, outputCol="m").transform(hold))
    return out.select(*KEYS, "actual", *names, (F.col("prediction") ** 2).alias("prediction"))


def oversample_classes(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """Grow each strike class to the largest class: whole copies plus a seeded
    draw of distinct extra rows; returns per-class counts before and after."""
    rows = etl.wide_table(spark, source_dir).filter(F.col("strike").isNotNull()).select(*KEYS, "strike")
    sizes = rows.groupBy("strike").agg(F.count(F.lit(1)).alias("_n"))
    sizes = sizes.withColumn("_M", F.max("_n").over(Window.partitionBy(F.lit(1))))
    ranked = row_numbers(rows.withColumn("_h", F.xxhash64(F.lit(seed), *KEYS)), ["_h", *KEYS], "_r", ["strike"])
    ranked = ranked.join(F.broadcast(sizes), ["strike"])
    copies = (F.floor(F.col("_M") / F.col("_n")) + F.when(F.col("_r") <= F.col("_M") % F.col("_n"), 1).otherwise(0))
    grown = ranked.withColumn("_copies", copies.cast("int")).filter(F.col("_copies") > 0) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    per_row = grown.groupBy("strike", *KEYS).agg(F.count(F.lit(1)).alias("_c"))
    after = per_row.groupBy("strike").agg(F.sum("_c").alias("n_after"), F.max("_c").alias("max_copies"),
                                          F.min("_c").alias("min_copies"))
    return sizes.join(after, ["strike"]).select(
        F.col("strike").cast("int").alias("strike"), F.col("_n").alias("n_before"),
        F.col("n_after").cast("long"), F.col("max_copies").cast("long"), F.col("min_copies").cast("long"))
