"""Declared schemas and readers for the call log, facility map and model tables.

Tables are read with an explicit schema so a scan never infers types and
Catalyst can push filters and column pruning into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sirenflow.session import ship_package

FIRE_CALLS_SCHEMA = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("report_location", T.StringType()),
    T.StructField("incident_number", T.StringType()),
    T.StructField("feed_time", T.TimestampType()),
])

CITY_FEATURES_SCHEMA = T.StructType([
    T.StructField("feature_id", T.LongType()),
    T.StructField("city_feature", T.StringType()),
    T.StructField("common_name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("website", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])

FEED_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DEMAND_SAMPLES_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("noise", T.DoubleType()),
    T.StructField("ocurrences", T.LongType()),
    T.StructField("fold", T.StringType()),
])

FORECAST_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("type", T.StringType()),
    T.StructField("station_name", T.StringType()),
])

SCHEMAS = {
    "fire_calls": FIRE_CALLS_SCHEMA,
    "city_features": CITY_FEATURES_SCHEMA,
    "feed_lines": FEED_LINES_SCHEMA,
    "demand_samples": DEMAND_SAMPLES_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``name.parquet`` inside ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema, as every job does first."""
    ship_package(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_fire_calls(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fire_calls")


def read_city_features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "city_features")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def read_demand_samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "demand_samples")


def read_forecast_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forecast_requests")
