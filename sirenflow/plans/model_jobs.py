"""Model jobs: train the demand network, score it, explain it, and compare it
with the mean predictor and a Poisson regression.

A fitted network is kept in the shared work folder, keyed by the input table
and the network settings, so scoring jobs reuse a trained model instead of
training again; a model folder counts only when its write completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import baselines, poisson
from sirenflow.operators.regressor import DemandNetwork, NetworkSpec, fit_network
from sirenflow.session import checkpoint_root
from sirenflow.sources import stages, tables

# The demand-sample network.
SAMPLE_SPEC = NetworkSpec(target="ocurrences", numeric=("month", "noise"), categorical=("type", "station_name"), periods={"month": 12})


def sample_network(spark: SparkSession, folder: str, spec: NetworkSpec = SAMPLE_SPEC) -> DemandNetwork:
    """The network trained on the 'train' fold of demand_samples (validated on 'valid')."""
    samples = tables.read_demand_samples(spark, folder)
    path = f"{checkpoint_root(spark).rstrip('/')}/models/network-{stages.made_from(spark, samples, settings=spec)}"
    if stages.stage_done(spark, path):
        return DemandNetwork.load(spark, path)
    model = fit_network(samples.filter(F.col("fold") == "train"),
                        samples.filter(F.col("fold") == "valid"), spec, key=("sample_id",))
    model.save(spark, path)
    return model


def validation_predictions(spark: SparkSession, folder: str) -> DataFrame:
    samples = tables.read_demand_samples(spark, folder)
    model = sample_network(spark, folder)
    valid = samples.filter(F.col("fold") == "valid")
    return model.transform(valid, keep=("sample_id", "station_name", "ocurrences"))


def train_demand_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows of demand_samples with the trained network's prediction."""
    return validation_predictions(spark, folder).select("sample_id", "ocurrences", "prediction")


def validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MSE, RMSE, MAE, R2, mean residual deviance and row count on the validation fold."""
    return baselines.regression_metrics(train_demand_regressor(spark, folder), "ocurrences")


def variable_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Gedeon importance of month, type, station_name and noise in the trained network."""
    scores = sample_network(spark, folder).variable_importance()
    top = max(s for _, s in scores) or 1.0
    total = sum(s for _, s in scores) or 1.0
    rows = [(name, s, s / top, s / total) for name, s in scores]
    return spark.createDataFrame(
        rows, "variable string, relative_importance double, scaled_importance double, percentage double")


def predict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted monthly calls for every forecast request (noise at its training mean)."""
    model = sample_network(spark, folder)
    requests = tables.read_forecast_requests(spark, folder).withColumn(
        "noise", F.lit(model.numeric_mean["noise"]))
    return model.transform(requests, keep=("request_id",)).select("request_id", "prediction")


def forecast_prediction_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted monthly calls with bounds from the 5 % and 95 % validation residuals of the request's station.

    Stations without validation rows use the residuals of all of them.
    """
    pred = validation_predictions(spark, folder).select("station_name", (F.col("ocurrences") - F.col("prediction")).alias("r"))

    def bounds(rows: DataFrame, *by: str) -> DataFrame:
        # percentile_disc takes the first value whose rank reaches the given share.
        return rows.groupBy(*by).agg(
            F.expr("percentile_disc(0.05) within group (order by r)").alias("low"),
            F.expr("percentile_disc(0.95) within group (order by r)").alias("high"), F.count(F.lit(1)).alias("n"))

    requests = tables.read_forecast_requests(spark, folder).select("request_id", "station_name")
    overall = bounds(pred).first()
    own = requests.join(bounds(pred, "station_name"), "station_name", "left").join(predict_counts(spark, folder), "request_id")
    return own.select(
        "request_id", "prediction", (F.col("prediction") + F.coalesce("low", F.lit(overall["low"]))).alias("lower"),
        (F.col("prediction") + F.coalesce("high", F.lit(overall["high"]))).alias("upper"),
        F.coalesce("n", F.lit(overall["n"])).alias("residuals"))


def validation_residuals_by_station(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and mean absolute residual per station on the validation fold."""
    pred = validation_predictions(spark, folder)
    seen = (tables.read_demand_samples(spark, folder).filter(F.col("fold") == "train")
            .select("station_name").distinct().withColumn("seen_in_training", F.lit(True)))
    resid = F.col("ocurrences") - F.col("prediction")
    per = pred.groupBy("station_name").agg(
        F.count(F.lit(1)).alias("n"), F.avg(resid).alias("mean_residual"),
        F.avg(F.abs(resid)).alias("mean_abs_residual"))
    return (per.join(seen, "station_name", "left")
            .withColumn("seen_in_training", F.coalesce(F.col("seen_in_training"), F.lit(False))))


def mean_predictor_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """The training-mean predictor scored on the validation fold."""
    return baselines.mean_predictor_baseline(tables.read_demand_samples(spark, folder))


def poisson_baseline_model(spark: SparkSession, folder: str) -> DataFrame:
    """Poisson regression on type, station and month, fitted on the training fold and scored on the other."""
    samples, categories = tables.read_demand_samples(spark, folder), ("type", "station_name", "month")
    factors = poisson.fit_factors(samples.filter("fold = 'train'"), "ocurrences", categories)
    return poisson.predicted_means(samples.filter("fold = 'valid'"), factors, "sample_id", categories)
