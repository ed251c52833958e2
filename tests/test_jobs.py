"""Stages, resume, upsert, model and streaming behaviour."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from sirenflow.operators.baselines import regression_metrics
from sirenflow.plans import batch, jobs
from sirenflow.sources import stages, tables

from table_helpers import rows_of_spark, sf_dir


def _fresh():
    return tempfile.mkdtemp(prefix="sirenflow-test-")


def test_resume_reuses_done_stages_and_recomputes_partial_ones(spark):
    folder = sf_dir("sf0.001")
    want = rows_of_spark(batch.demand_training_table(spark, folder))
    stage = os.path.join(_fresh(), "stages")
    assert rows_of_spark(jobs.resume_after_stop(spark, folder, stage)) == want
    assert stages.stage_done(spark, stage + "/matches") and stages.stage_done(spark, stage + "/counts")
    assert rows_of_spark(jobs.resume_after_stop(spark, folder, stage)) == want
    # A stop in the middle of writing counts: files without the completion marker.
    partial = os.path.join(_fresh(), "stages")
    jobs.resume_after_stop(spark, folder, partial)
    os.remove(os.path.join(partial, "counts", "_SUCCESS"))
    with open(os.path.join(partial, "counts", "part-broken.csv"), "w") as fh:
        fh.write("Year,Month\n1,")
    assert not stages.stage_done(spark, partial + "/counts")
    assert rows_of_spark(jobs.resume_after_stop(spark, folder, partial)) == want
    assert rows_of_spark(jobs.resume_after_stop(spark, folder, partial, force=True)) == want
    assert dict(jobs.resume_after_stop(spark, folder, partial).dtypes)["Ocurrences"] == "bigint"


def test_upsert_result_does_not_depend_on_cutoff(spark):
    folder = sf_dir("sf0.001")
    raw = tables.read_fire_calls(spark, folder)
    span = raw.agg(F.min("feed_time"), F.max("feed_time")).first()
    lo, hi = span[0], span[1]
    results = [rows_of_spark(jobs.incremental_match_upsert(spark, folder, cutoff=c))
               for c in (lo, lo + (hi - lo) / 3, hi + (hi - lo))]
    assert results[0] == results[1] == results[2]


def test_upsert_reapplying_a_batch_changes_nothing(spark):
    from sirenflow.operators import cleaning, upsert

    folder = sf_dir("sf0.001")
    clean = cleaning.clean_calls(tables.read_fire_calls(spark, folder), extra_columns=("feed_time",))
    stations = batch.load_fire_stations(spark, folder)
    table = os.path.join(_fresh(), "t")
    once = rows_of_spark(upsert.apply_batch(spark, table, clean, stations))
    twice = rows_of_spark(upsert.apply_batch(spark, table, clean, stations))
    assert once == twice


def _synthetic(spark, n=4000, seed=0):
    # Made-up demand rows: a station effect times a type effect times a season.
    rng = np.random.default_rng(seed)
    st = rng.uniform(0.5, 3.0, 20)
    ty = rng.uniform(0.5, 2.0, 6)
    rows = []
    for i in range(n):
        s, t, m = rng.integers(20), rng.integers(6), rng.integers(1, 13)
        mean = 5 * st[s] * ty[t] * (1.3 + 0.7 * np.sin(2 * np.pi * m / 12))
        rows.append((i, int(m), f"type {t}", f"station {s}", float(rng.normal()),
                     int(max(1, rng.poisson(mean))), "valid" if (s == 0 or i % 5 == 0) else "train"))
    return spark.createDataFrame(pd.DataFrame(rows, columns=[
        "sample_id", "month", "type", "station_name", "noise", "ocurrences", "fold"])).repartition(4)


def test_regression_metrics_are_exact(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0), (7.0, 9.0)], "y double, prediction double")
    got = {r.metric: r.value for r in regression_metrics(df, "y").collect()}
    err = np.array([-1.0, 0.0, 1.0, -2.0])
    mse = float((err ** 2).mean())
    assert abs(got["mse"] - mse) < 1e-12 and abs(got["rmse"] - mse ** 0.5) < 1e-12
    assert abs(got["mae"] - float(np.abs(err).mean())) < 1e-12
    assert abs(got["r2"] - (1 - mse / np.var([1.0, 3.0, 5.0, 7.0]))) < 1e-12
    assert got["n_valid"] == 4 and got["mean_residual_deviance"] == got["mse"]
