"""Reading corpus tables and keeping intermediate results.

Intermediate results go to the cluster's shared checkpoint folder as Parquet,
so a later stage reads them again after an executor is lost and no stage
repeats the work of an earlier one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.session import ship_package, work_folder

# White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


# Options for tables of long lists of numbers: neighbours are stored as small differences.
LISTS = {"parquet.writer.version": "PARQUET_2_0", "compression": "zstd"}


def stored(df: DataFrame, purpose: str, options: dict[str, str] | None = None) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = work_folder(spark, purpose)
    df.write.options(**options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
