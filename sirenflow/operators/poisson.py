"""Poisson regression on categories, fitted by iterative proportional scaling.

The model is log mean = intercept + one effect per category, without penalty. Its
maximum-likelihood fit is the one whose fitted sums equal the observed sums in every
category. So each category has a factor, and the factors of one column after the other
are scaled to match the observed sums, until none changes. All of it is joins and
grouped sums over the distinct combinations of categories: no design matrix is built,
and a column may have any number of categories, or a single one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.session import stored


def fit_factors(train: DataFrame, label: str, categorical: Sequence[str], tolerance: float = 1e-10,
                max_cycles: int = 1000) -> DataFrame:
    """Columns name, value and factor: the fitted mean of a row is the product of its categories' factors.

    Rows with a null category take no part. Raises RuntimeError if factors still change after ``max_cycles``.
    """
    columns = [F.col(c).cast("string").alias(c) for c in categorical]
    cells = stored(train.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_y"))
                   .na.drop(subset=list(categorical)), "poisson-cells")
    factors = stored(reduce(DataFrame.unionByName, (cells.select(F.lit(c).alias("name"), F.col(c).alias("value")).distinct()
                                                    for c in categorical)).withColumn("factor", F.lit(1.0)), "poisson-factors")
    for _ in range(max_cycles):
        own = {c: _of(factors, c) for c in categorical}
        for c in categorical:
            others = [own[o] for o in categorical if o != c]
            fitted = reduce(lambda rows, o: rows.join(o, o.columns[0]), others, cells)
            weight = reduce(lambda x, o: x * F.col(o.columns[1]), others, F.col("_n").cast("double"))
            own[c] = fitted.groupBy(c).agg((F.sum("_y") / F.sum(weight)).alias(f"_f_{c}"))
        scaled = stored(reduce(DataFrame.unionByName, (df.toDF("value", "factor").withColumn("name", F.lit(c)) for c, df in own.items())),
                        "poisson-factors")
        before = factors.withColumnRenamed("factor", "before")
        change = scaled.join(before, ["name", "value"]).agg(F.max(F.abs(F.col("factor") - F.col("before")) / F.greatest("factor", "before")))
        factors, largest = scaled, change.first()[0]
        if largest is None or largest < tolerance:
            return factors
    raise RuntimeError(f"factors still change by {largest:.1e} after {max_cycles} cycles")


def _of(factors: DataFrame, column: str) -> DataFrame:
    return factors.filter(F.col("name") == column).select(F.col("value").alias(column), F.col("factor").alias(f"_f_{column}"))


def predicted_means(rows: DataFrame, factors: DataFrame, key: str, categorical: Sequence[str]) -> DataFrame:
    """Columns ``key`` and prediction; rows with a category that has no factor are left out."""
    told = rows.select(key, *[F.col(c).cast("string").alias(c) for c in categorical])
    joined = reduce(lambda df, c: df.join(_of(factors, c), c), categorical, told)
    return joined.select(key, reduce(lambda x, c: x * F.col(f"_f_{c}"), categorical, F.lit(1.0)).alias("prediction"))
