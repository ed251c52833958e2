"""Batch jobs with a reference statement return the same rows as DuckDB.

Every such job is compared at sf0.01; the core ones also on the small copy
of the tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from sirenflow.plans import batch, model_jobs
from sirenflow.plans.batch_sql import REFERENCE_SQL

from table_helpers import assert_same_rows, duck_for, sf_dir

ODD_CORE = ("clean_calls", "load_fire_stations", "match_calls_to_stations", "monthly_call_counts",
            "min_distance_per_incident", "latest_call_per_incident", "duplicate_call_rows",
            "repeated_incident_numbers", "call_quality_quarantine", "top_addresses", "tied_matches",
            "encode_categoricals", "mean_predictor_baseline")


def _job(name):
    return getattr(batch, name, None) or getattr(model_jobs, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, duck01, name):
    assert_same_rows(_job(name)(spark, sf_dir("sf0.01")), duck01, REFERENCE_SQL[name])


@pytest.fixture(scope="module")
def duck_odd():
    return duck_for(sf_dir("odd"))


@pytest.mark.parametrize("name", ODD_CORE)
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    assert_same_rows(_job(name)(spark, sf_dir("odd")), duck_odd, REFERENCE_SQL[name])
