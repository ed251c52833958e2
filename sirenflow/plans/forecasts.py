"""Forecasts of monthly demand by time: a backtest on the latest year, and next year's plan.

Both train the demand network on counts up to a date and predict what follows. The
trained network and the forecast are written to the shared folder and read from there
until the counts change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import demand
from sirenflow.operators.regressor import DemandNetwork, NetworkSpec, fit_network
from sirenflow.plans import batch
from sirenflow.plans.jobs import JOB_SPEC
from sirenflow.session import checkpoint_root
from sirenflow.sources import stages

SERIES = ("Type", "Station_Name")
BACKTEST = "Year int, Month int, Type string, Station_Name string, Ocurrences bigint, year_before bigint, prediction double"
FORECAST = "Year int, Month int, Type string, Station_Name string, expected_calls double, last_year bigint"


def kept_network(spark: SparkSession, rows: DataFrame, key: Sequence[str], made_from: DataFrame, name: str,
                 spec: NetworkSpec = JOB_SPEC) -> DemandNetwork:
    """The network trained on ``rows``, or the stored one if it came from the same files and settings."""
    origin = stages.made_from(spark, made_from, settings=(name, spec))
    path = f"{checkpoint_root(spark).rstrip('/')}/models/{name}-{origin}"
    if stages.stage_done(spark, path):
        return DemandNetwork.load(spark, path)
    model = fit_network(rows, None, spec, key=tuple(key))
    model.save(spark, path)
    return model


def backtest(spark: SparkSession, counts: DataFrame, spec: NetworkSpec = JOB_SPEC) -> DataFrame:
    """The latest year's counts beside those of the year before and the prediction of a network that saw neither later one.

    ``counts`` are monthly counts read from files. Without an earlier year there are no rows.
    """
    span = counts.agg(F.min("Year"), F.max("Year")).first()
    if span[0] == span[1]:
        return spark.createDataFrame([], BACKTEST)
    last = span[1]
    network = kept_network(spark, counts.filter(F.col("Year") < last), ("Year", "Month", *SERIES), counts, f"before-{last}", spec)
    before = counts.filter(F.col("Year") == last - 1).select("Month", *SERIES, F.col("Ocurrences").alias("year_before"))
    rows = counts.filter(F.col("Year") == last).join(before, ["Month", *SERIES], "left").na.fill(0, ["year_before"])
    return network.transform(rows).select("Year", "Month", *SERIES, "Ocurrences", "year_before", "prediction")


def twelve_months_ahead(spark: SparkSession, filled: DataFrame, spec: NetworkSpec = JOB_SPEC) -> DataFrame:
    """Expected calls of every type at every station for the twelve months after those of ``filled``.

    ``filled`` are zero-filled monthly counts read from files. All its series have the same months, so rows that
    differ in the year alone are averaged before training, which keeps the least-squares fit.
    """
    month = F.col("Year") * 12 + F.col("Month") - 1
    last = filled.agg(F.max(month)).first()[0]
    if last is None:
        return spark.createDataFrame([], FORECAST)
    seasons = filled.groupBy("Month", *SERIES).agg(F.avg("Ocurrences").alias("Ocurrences"))
    network = kept_network(spark, seasons, ("Month", *SERIES), filled, f"after-{last}", spec)
    # Twelve months always hold each calendar month once.
    ahead = filled.select(*SERIES).distinct().withColumn("_m", F.explode(F.sequence(F.lit(last + 1), F.lit(last + 12))))
    ahead = ahead.select(F.floor(F.col("_m") / 12).cast("int").alias("Year"), (F.col("_m") % 12 + 1).cast("int").alias("Month"), *SERIES)
    year_ago = filled.filter(month > last - 12).select("Month", *SERIES, F.col("Ocurrences").alias("last_year"))
    rows = ahead.join(year_ago, ["Month", *SERIES], "left").na.fill(0, ["last_year"])
    return network.transform(rows).select(
        "Year", "Month", *SERIES, F.greatest("prediction", F.lit(0.0)).alias("expected_calls"), "last_year")


def year_ahead_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the latest year's monthly counts by a network trained on all earlier years."""
    pairs = batch.matched_pairs(spark, folder)
    counts = batch.staged(spark, folder, "monthly-counts", lambda: batch.monthly_call_counts(spark, folder), pairs)
    return backtest(spark, counts)


def next_year_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """The written plan of expected monthly calls for the year after the data ends."""
    pairs = batch.matched_pairs(spark, folder)
    filled = batch.staged(spark, folder, "filled-counts",
                          lambda: demand.zero_filled_counts(batch.monthly_call_counts(spark, folder)), pairs)
    return batch.staged(spark, folder, "next-year", lambda: twelve_months_ahead(spark, filled), filled)
