"""Streaming jobs run over a table folder: the call log file is the feed.

Each function streams ``fire_calls`` from the folder to completion (all
available files), with sinks and checkpoints in a fresh work folder under
the session's shared checkpoint folder, and returns the final sink table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sirenflow.operators import cleaning
from sirenflow.session import work_folder
from sirenflow.sources import tables
from sirenflow.streaming import corrections


def _stations(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.load_fire_stations(tables.read_city_features(spark, folder))
