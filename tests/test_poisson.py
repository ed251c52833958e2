"""The Poisson fit against Newton's method on a dense design, and at sizes where that isn't possible."""

from __future__ import annotations

import time

import numpy as np
import pytest
from table_helpers import sf_dir

from sirenflow.operators import poisson
from sirenflow.plans import model_jobs
from sirenflow.sources import tables

COLUMNS = ("type", "station_name", "month")


def newton_means(train: list, valid: list) -> dict[int, float]:
    """Maximum likelihood by Newton's method over indicator columns."""
    levels = [sorted({str(r[c]) for r in train}) for c in COLUMNS]

    def design(rows):
        return np.array([[1.0] + [float(str(r[c]) == v) for c, own in zip(COLUMNS, levels) for v in own[1:]] for r in rows])

    x, y = design(train), np.array([float(r.ocurrences) for r in train])
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(y.mean())
    for _ in range(60):
        mean = np.exp(x @ beta)
        beta += np.linalg.lstsq((x * mean[:, None]).T @ x, x.T @ (y - mean), rcond=None)[0]
    seen = [r for r in valid if all(str(r[c]) in own for c, own in zip(COLUMNS, levels))]
    return dict(zip([r.sample_id for r in seen], np.exp(design(seen) @ beta)))


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_fit_is_the_maximum_likelihood_one(spark, name):
    rows = tables.read_demand_samples(spark, sf_dir(name)).collect()
    want = newton_means([r for r in rows if r.fold == "train"], [r for r in rows if r.fold == "valid"])
    got = {r.sample_id: r.prediction for r in model_jobs.poisson_baseline_model(spark, sf_dir(name)).collect()}
    assert got.keys() == want.keys()
    assert max(abs(got[i] / want[i] - 1) for i in want) < 1e-6


def test_single_type_and_ten_thousand_stations(spark):
    # Made-up demand: station s has s % 7 + 1 calls in odd months and twice as many in even ones.
    rows = spark.range(120_000).selectExpr(
        "id as sample_id", "'only' as type", "concat('s', id % 10000) as station_name", "cast(id div 10000 + 1 as int) as month",
        "(id % 10000 % 7 + 1) * if((id div 10000) % 2 = 1, 2, 1) as ocurrences")
    start = time.time()
    got = poisson.predicted_means(rows, poisson.fit_factors(rows, "ocurrences", COLUMNS), "sample_id", COLUMNS)
    assert got.join(rows, "sample_id").filter("abs(prediction - ocurrences) > 1e-6").count() == 0 and got.count() == 120_000
    assert time.time() - start < 120


def test_no_rows_give_no_predictions(spark):
    none = tables.read_demand_samples(spark, sf_dir("sf0.001")).limit(0)
    assert poisson.predicted_means(none, poisson.fit_factors(none, "ocurrences", COLUMNS), "sample_id", COLUMNS).count() == 0
