"""Shared fixtures: a local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import SparkSession
from table_helpers import duck_for, sf_dir


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("sirenflow-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sirenflow-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck01():
    return duck_for(sf_dir("sf0.01"))
