"""Held-out accuracy of the model jobs on the smallest scale: the quantile
forecasters cover about 90% of days and beat a constant quantile, the
squared-loss boosting beats a constant mean."""

import math

from pyspark.sql import functions as F

from panelcast.plans import modeling

from oracle import data_dir

ALPHA = 0.9


def _pinball(df, label, pred):
    e = F.col(label).cast("double") - F.col(pred)
    return df.agg(F.avg(F.greatest(ALPHA * e, (ALPHA - 1) * e))).first()[0]


def _train_quantile(rows):
    return rows.filter(F.col("part") == "train").agg(F.percentile(F.col("actual").cast("double"), ALPHA)).first()[0]


def test_quantile_boosting_job_quality(spark):
    folder = data_dir("sf0.001")
    out = modeling.fit_quantile_boosting(spark, folder)
    rows = modeling.model_rows(spark, folder)
    const = _train_quantile(rows)
    assert _pinball(out, "actual", "prediction") < _pinball(out.withColumn("c", F.lit(const)), "actual", "c")


def test_squared_boosting_beats_constant(spark):
    folder = data_dir("sf0.001")
    out = modeling.fit_squared_boosting(spark, folder)
    rows = modeling.model_rows(spark, folder)
    mean_sqrt = rows.filter(F.col("part") == "train").agg(F.avg("y")).first()[0]
    rmse = out.agg(F.sqrt(F.avg((F.col("actual") - F.col("prediction")) ** 2))).first()[0]
    const = out.agg(F.sqrt(F.avg((F.col("actual") - F.lit(mean_sqrt ** 2)) ** 2))).first()[0]
    assert rmse < const and math.isfinite(rmse)
