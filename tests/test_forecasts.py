"""Forecasts by time: what they may see, their quality, and tables without enough years."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from table_helpers import rows_of_spark, sf_dir

from sirenflow.plans import batch, forecasts
from sirenflow.session import stored

COUNTS = "Year int, Month int, Type string, Station_Name string, Ocurrences bigint"


def made_up_counts(spark, last_year_times: int = 1):
    """Made-up counts of three years with a season; station 'new' opens in the last one."""
    rows = [(y, m, f"type {t}", f"station {s}", (10 + 8 * s + 3 * t + round(5 * math.sin(m / 2))) * (last_year_times if y == 2020 else 1))
            for y in (2018, 2019, 2020) for m in range(1, 13) for t in range(2) for s in range(4) if (y, m, t) != (2019, 5, 1)]
    return stored(spark.createDataFrame([*rows, (2020, 3, "other", "new", 4)], COUNTS), "counts")


def test_backtest_sees_nothing_of_the_latest_year(spark):
    plain, changed = (forecasts.backtest(spark, made_up_counts(spark, n)).collect() for n in (1, 50))
    key = ("Month", "Type", "Station_Name", "prediction")
    assert {tuple(r[k] for k in key) for r in plain} == {tuple(r[k] for k in key) for r in changed}
    counts = {tuple(r)[:4]: r.Ocurrences for r in made_up_counts(spark).collect()}
    assert len(plain) == sum(k[0] == 2020 for k in counts)
    for r in plain:
        assert r.Ocurrences == counts[tuple(r)[:4]] and r.year_before == counts.get((2019, *tuple(r)[1:4]), 0)
        assert math.isfinite(r.prediction)


def test_one_year_or_none_gives_no_backtest(spark):
    for rows in ([], [(2020, 1, "a", "b", 3)]):
        assert forecasts.backtest(spark, stored(spark.createDataFrame(rows, COUNTS), "counts")).count() == 0
    assert forecasts.twelve_months_ahead(spark, stored(spark.createDataFrame([], COUNTS), "counts")).count() == 0


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_backtest_beats_the_mean_of_earlier_years(spark, name):
    rows = forecasts.year_ahead_backtest(spark, sf_dir(name))
    counts = batch.monthly_call_counts(spark, sf_dir(name))
    last = counts.agg(F.max("Year")).first()[0]
    assert rows_of_spark(rows.drop("year_before", "prediction")) == rows_of_spark(counts.filter(F.col("Year") == last))
    mean = counts.filter(F.col("Year") < last).agg(F.avg("Ocurrences")).first()[0]
    error = rows.agg(F.avg((F.col("Ocurrences") - F.col("prediction")) ** 2), F.avg((F.col("Ocurrences") - mean) ** 2)).first()
    assert error[0] < error[1]


def test_next_year_covers_all_series_and_keeps_the_level(spark):
    folder = sf_dir("sf0.01")
    plan, filled = forecasts.next_year_forecast(spark, folder), batch.zero_filled_monthly_counts(spark, folder)
    series = filled.select("Type", "Station_Name").distinct().count()
    assert plan.count() == 12 * series == plan.select("Year", "Month", "Type", "Station_Name").distinct().count()
    month = F.col("Year") * 12 + F.col("Month")
    assert plan.agg(F.min(month)).first()[0] == filled.agg(F.max(month)).first()[0] + 1
    year_ago = filled.select((F.col("Year") + 1).alias("Year"), "Month", "Type", "Station_Name", F.col("Ocurrences").alias("before"))
    assert plan.join(year_ago, ["Year", "Month", "Type", "Station_Name"]).filter("before = last_year").count() == plan.count()
    total = plan.agg(F.sum("expected_calls").alias("a"), F.sum("last_year").alias("b"), F.avg("last_year").alias("m"), F.min("expected_calls").alias("least")).first()
    assert total.b / 2 < total.a < total.b * 2 and total.least >= 0
    error = plan.agg(F.avg((F.col("expected_calls") - F.col("last_year")) ** 2), F.avg((F.col("last_year") - total.m) ** 2)).first()
    assert error[0] < error[1]
