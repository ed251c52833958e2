"""Monthly counts that stay right while the feed corrects itself.

An incident counts by its newest clean delivery only. When a newer one arrives, what the
earlier one added is taken back and the new one is counted, perhaps in another month, type
or station. Nothing is ever too late, and older or repeated deliveries change nothing.

Two tables are kept: the valid delivery of each incident with its stations, and the counts.
Both are split by key into buckets. A batch reads and writes only the buckets that it
touches, as a new version named by the batch's number, and reads only earlier versions. So
a replayed batch writes the same again, and a restart goes on from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.operators import cleaning, feed_quality, matching
from sirenflow.sources import stages

DELIVERY = ("struct<_t: bigint, address: string, type: string, datetime: string, latitude: double, longitude: double, "
            "report_location: string, feed_time: timestamp>")
VALID_SCHEMA = f"IncidentNumber string, delivery {DELIVERY}, Type string, Year int, Month int, stations array<string>"
GROUP = ("Year", "Month", "Type", "Station_Name")
COUNTS_SCHEMA = "Year int, Month int, Type string, Station_Name string, Ocurrences bigint"
# A table keeps the number of buckets that it was begun with.
BUCKETS = 64


def _bucket(keys: tuple[str, ...], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")


def write_buckets(rows: DataFrame, keys: tuple[str, ...], table_dir: str, version: int, buckets: int = BUCKETS) -> None:
    (rows.withColumn("bucket", _bucket(keys, buckets)).repartition("bucket").write.mode("overwrite")
     .partitionBy("bucket").parquet(f"{table_dir}/v{version:08d}"))


def read_buckets(spark: SparkSession, table_dir: str, schema: str, below: int = 1 << 62, only: set[int] | None = None) -> DataFrame:
    """The newest rows of all buckets, or of those in ``only``, among completed versions before ``below``."""
    done, fs = stages._hadoop_path(spark, f"{table_dir}/v*/_SUCCESS")
    versions = {s.getPath().getParent().getName() for s in fs.globStatus(done) or []}
    newest: dict[int, tuple[int, str]] = {}
    for status in fs.globStatus(stages._hadoop_path(spark, f"{table_dir}/v*/bucket=*")[0]) or []:
        path = status.getPath()
        name, bucket = path.getParent().getName(), int(path.getName().split("=")[1])
        if name in versions and int(name[1:]) < below and (only is None or bucket in only):
            newest[bucket] = max(newest.get(bucket, (-1, "")), (int(name[1:]), path.toString()))
    if not newest:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[path for _, path in newest.values()])


def _touched(rows: DataFrame, keys: tuple[str, ...], buckets: int) -> set[int]:
    return {r[0] for r in rows.select(_bucket(keys, buckets)).distinct().collect()}


def newest_deliveries(raw: DataFrame) -> DataFrame:
    """The newest clean row of each incident, with the raw row as ``delivery``; on a tie, the least row."""
    told = raw.withColumn("delivery", feed_quality.delivery_order(newest_first=True))
    clean = cleaning.clean_calls(told, extra_columns=("delivery",))
    best = F.min(F.struct("delivery", "Type", "Year", "Month", "Incident_Latitude", "Incident_Longitude"))
    return clean.groupBy("IncidentNumber").agg(best.alias("best")).select("IncidentNumber", "best.*")


def run_corrected_counts(feed: DataFrame, stations: DataFrame, table_dir: str, checkpoint_dir: str,
                         buckets: int = BUCKETS) -> None:
    """Keep the tables under ``table_dir`` current with everything that ``feed`` has to give."""
    spark, base = feed.sparkSession, table_dir.rstrip("/")
    incident = ("IncidentNumber",)

    def write(batch: DataFrame, n: int) -> None:
        arrived_dir, changed_dir = f"{base}/arrived/v{n:08d}", f"{base}/changed/v{n:08d}"
        newest_deliveries(batch).write.mode("overwrite").parquet(arrived_dir)
        arrived = spark.read.parquet(arrived_dir)
        held = read_buckets(spark, f"{base}/valid", VALID_SCHEMA, n, _touched(arrived, incident, buckets))
        newer = (arrived.join(held.select("IncidentNumber", F.col("delivery").alias("earlier")), "IncidentNumber", "left")
                 .filter("earlier is null or delivery < earlier").drop("earlier"))
        names = matching.matched_pairs(newer, stations).groupBy("IncidentNumber").agg(F.collect_list("Station_Name").alias("stations"))
        newer.join(names, "IncidentNumber", "left").select(
            "IncidentNumber", "delivery", "Type", "Year", "Month", "stations").write.mode("overwrite").parquet(changed_dir)

        changed = spark.read.schema(VALID_SCHEMA).parquet(changed_dir)
        replaced = held.join(changed.select("IncidentNumber"), "IncidentNumber", "left_semi")
        moves = changed.withColumn("n", F.lit(1)).unionByName(replaced.withColumn("n", F.lit(-1)))
        moves = moves.select("Year", "Month", "Type", F.explode("stations").alias("Station_Name"), F.col("n").cast("long").alias("Ocurrences"))
        counts = read_buckets(spark, f"{base}/counts", COUNTS_SCHEMA, n, _touched(moves, GROUP, buckets))
        # Groups that fall to zero stay in the table, so that their bucket's newest version says so.
        write_buckets(counts.unionByName(moves).groupBy(*GROUP).agg(F.sum("Ocurrences").alias("Ocurrences")),
                      GROUP, f"{base}/counts", n, buckets)
        kept = held.join(changed.select("IncidentNumber"), "IncidentNumber", "left_anti")
        write_buckets(kept.unionByName(changed), incident, f"{base}/valid", n, buckets)

    query = (feed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_corrected_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_buckets(spark, f"{table_dir.rstrip('/')}/counts", COUNTS_SCHEMA).filter("Ocurrences > 0")
