"""Yardsticks and scores for the demand model: metrics and the mean predictor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRIC_ORDER = ("mse", "rmse", "mae", "r2", "mean_residual_deviance", "n_valid")


def regression_metrics(pred: DataFrame, label: str, prediction: str = "prediction",
                       extra: dict[str, float] | None = None) -> DataFrame:
    """One row per metric (mse, rmse, mae, r2, mean_residual_deviance, n_valid).

    All values come from one aggregate over the scored rows; r2 uses the
    population variance of the labels on those rows.
    """
    y, p = F.col(label).cast("double"), F.col(prediction)
    agg = pred.agg(
        F.avg((y - p) * (y - p)).alias("mse"), F.avg(F.abs(y - p)).alias("mae"),
        F.var_pop(y).alias("_var"), F.count(F.lit(1)).cast("double").alias("n_valid"))
    cols = {
        "mse": F.col("mse"), "rmse": F.sqrt("mse"), "mae": F.col("mae"),
        "r2": F.lit(1.0) - F.col("mse") / F.col("_var"),
        "mean_residual_deviance": F.col("mse"), "n_valid": F.col("n_valid"),
    }
    for name, value in (extra or {}).items():
        cols[name] = F.lit(float(value))
    pairs = ", ".join(f"'{k}', `{k}`" for k in cols)
    wide = agg.select(*[c.alias(k) for k, c in cols.items()])
    return wide.selectExpr(f"stack({len(cols)}, {pairs}) as (metric, value)")


def mean_predictor_baseline(samples: DataFrame, label: str = "ocurrences", fold: str = "fold") -> DataFrame:
    """Training mean of the label and the validation MSE of predicting it."""
    stats = samples.filter(F.col(fold) == "train").agg(
        F.avg(F.col(label).cast("double")).alias("train_mean"), F.count(F.lit(1)).alias("n_train")).first()
    mean = float(stats["train_mean"]) if stats["train_mean"] is not None else None
    err = F.col(label) - F.lit(mean)
    return samples.filter(F.col(fold) == "valid").agg(
        F.avg(err * err).alias("valid_mse"), F.count(F.lit(1)).alias("n_valid")
    ).select(F.lit(mean).cast("double").alias("train_mean"), "valid_mse",
             F.lit(int(stats["n_train"])).cast("long").alias("n_train"), "n_valid")
