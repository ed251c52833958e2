"""Incremental maintenance of the matches table by incident number.

For every incident the table holds the matches of its clean rows that carry
the incident's latest delivery time (``feed_time``). A batch of newly
arrived rows is matched on its own (the latest delivery per incident inside
the batch) and merged: per incident, the side with the later delivery wins,
and on equal times the batch replaces the stored rows, so re-applying a
batch changes nothing. Batches are cut by delivery time, so all rows of one
delivery time arrive in the same batch.

The table lives in numbered version folders; a version counts once its
write completed, and readers take the highest completed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.operators.matching import matched_pairs
from sirenflow.sources.stages import stage_done

UPSERT_SCHEMA = T.StructType([
    T.StructField("IncidentNumber", T.StringType()),
    T.StructField("Station_Name", T.StringType()),
    T.StructField("Type", T.StringType()),
    T.StructField("Month", T.IntegerType()),
    T.StructField("Year", T.IntegerType()),
    T.StructField("feed_time", T.TimestampType()),
    T.StructField("km", T.DoubleType()),
])


def latest_delivery_matches(clean: DataFrame, stations: DataFrame) -> DataFrame:
    """Matches of each incident's clean rows at its latest ``feed_time`` (with km)."""
    newest = F.max("feed_time").over(Window.partitionBy("IncidentNumber"))
    latest = clean.withColumn("_ft", newest).filter(F.col("feed_time") == F.col("_ft")).drop("_ft")
    return matched_pairs(latest, stations).select(*UPSERT_SCHEMA.fieldNames())


def merge(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Per incident, keep the side with the later delivery; the batch wins ties."""
    key = "IncidentNumber"
    cur_t = current.groupBy(key).agg(F.max("feed_time").alias("_cur"))
    new_t = batch.groupBy(key).agg(F.max("feed_time").alias("_new"))
    keep_current = (current.join(new_t, key, "left")
                    .filter(F.col("_new").isNull() | (F.col("feed_time") > F.col("_new")))
                    .drop("_new"))
    take_batch = (batch.join(cur_t, key, "left")
                  .filter(F.col("_cur").isNull() | (F.col("feed_time") >= F.col("_cur")))
                  .drop("_cur"))
    return keep_current.unionByName(take_batch)


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            if stage_done(spark, f"{table_dir.rstrip('/')}/{name}"):
                out.append(int(name[1:]))
    return sorted(out)


def read_current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The highest completed version of the table (empty when there is none)."""
    versions = _versions(spark, table_dir)
    if not versions:
        return spark.createDataFrame([], UPSERT_SCHEMA)
    return spark.read.schema(UPSERT_SCHEMA).parquet(f"{table_dir.rstrip('/')}/v{versions[-1]:06d}")


def write_version(spark: SparkSession, table_dir: str, df: DataFrame) -> str:
    """Write ``df`` as the next version folder and return its path."""
    versions = _versions(spark, table_dir)
    nxt = (versions[-1] + 1) if versions else 1
    path = f"{table_dir.rstrip('/')}/v{nxt:06d}"
    df.select(*UPSERT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(path)
    return path


def apply_batch(spark: SparkSession, table_dir: str, clean_batch: DataFrame,
                stations: DataFrame) -> DataFrame:
    """Merge a batch of clean rows (with ``feed_time``) into the table; returns the new table."""
    current = read_current(spark, table_dir)
    merged = merge(current, latest_delivery_matches(clean_batch, stations))
    path = write_version(spark, table_dir, merged)
    return spark.read.schema(UPSERT_SCHEMA).parquet(path)
