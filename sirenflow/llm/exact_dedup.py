"""Exact deduplication of documents with keyed streaming state.

Documents arrive as micro-batches of digests. A stateful stream keeps, for each
digest and without expiry, the stable identifier of the document that stays,
where its content lies, and how many copies came. The state lives on disk in
RocksDB and is checkpointed to the shared folder. A caller who names a state folder
and passes one delivery after another has each judged against all earlier ones. Where a digest is hit again, the full texts are
compared byte by byte; texts that share a digest without being equal are
grouped by their content instead.

Texts are equal when they are identical after each run of white space becomes
one space. A null text equals an empty one. The earliest delivery's document stays,
and within a delivery the one with the smallest ``doc_id``; a
null ``doc_id`` stays only where a group has no other. Rows that repeat both
``doc_id`` and text count as copies and share one verdict, and ``deduplicated``
returns one of them. An empty table gives an empty result.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirenflow.llm.tables import SPACE, read_table, stored, whole_text
from sirenflow.session import work_folder

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
    # Reserving space ahead would take megabytes in each of many small state partitions.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    return F.regexp_replace(text, SPACE + "+", " ")


def text_digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _first(*before: str) -> Column:
    """The document of a group that stays."""
    return F.min(F.struct(*before, F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place"))


def _seen(spark: SparkSession, arrivals: str, state: str) -> DataFrame:
    """Run all arrivals through the keyed state; the newest state row of each digest they touched."""
    before = {k: spark.conf.get(k, None) for k in STATE_CONF}
    for k, v in STATE_CONF.items():
        spark.conf.set(k, v)
    schema = "doc_id long, digest string, place string, delivery long"
    keyed = (spark.readStream.schema(schema).parquet(arrivals).groupBy("digest")
             .agg(_first("delivery").alias("first"), F.count(F.lit(1)).alias("group_size")))
    try:
        (keyed.writeStream.outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", f"{state}/checkpoint")
         .foreachBatch(lambda batch, n: batch.write.mode("overwrite").parquet(f"{state}/updates/batch={n}"))
         .start().awaitTermination())
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
    updates = spark.read.schema(
        "digest string, first struct<delivery: long, unnamed: boolean, doc_id: long, place: string>, group_size long, batch long"
    ).parquet(f"{state}/updates")
    newest = F.max_by(F.struct("first.delivery", "first.doc_id", "first.place", "group_size"), "batch")
    return updates.groupBy("digest").agg(newest.alias("seen")).select(
        "digest", F.col("seen.delivery").alias("keep_delivery"), F.col("seen.doc_id").alias("keep_id"),
        F.col("seen.place").alias("keep_place"), F.col("seen.group_size").alias("group_size"))


def verdicts(docs: DataFrame, digest: Callable[[Column], Column] = text_digest, state: str | None = None) -> DataFrame:
    """One row per document: doc_id, digest, keep_id, keep_place, group_size, kept.

    ``state`` is a shared folder that keeps what was seen. Later calls with the same folder go on from there, so copies
    of earlier deliveries are found and ``group_size`` counts those too. Without it only ``docs`` are compared. Texts of
    equal digest are compared in full within a delivery; against earlier ones the digest decides, as their texts
    may be gone.
    """
    spark = docs.sparkSession
    text = normalised(whole_text())
    base = state or work_folder(spark, "exact-dedup")
    delivery = time.time_ns()
    docs.select(F.col("doc_id").cast("long"), digest(text).alias("digest"),
                F.input_file_name().alias("place"), F.lit(delivery).alias("delivery")).write.mode("append").parquet(f"{base}/arrivals")
    arrivals = (spark.read.schema("doc_id long, digest string, delivery long").parquet(f"{base}/arrivals")
                .filter(F.col("delivery") == delivery).drop("delivery"))
    seen = stored(_seen(spark, f"{base}/arrivals", base), "seen-digests")
    judged = arrivals.join(seen, "digest")
    texts = docs.select(digest(text).alias("digest"), text.alias("text"))
    unequal = stored(texts.distinct().groupBy("digest").count().filter("count > 1").select("digest"), "unequal-texts")
    if not unequal.isEmpty():
        judged = judged.join(unequal, "digest", "left_anti").unionByName(
            _by_content(docs, unequal, digest).withColumn("keep_delivery", F.lit(delivery)))
    stays = F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("keep_delivery") == delivery)
    return judged.withColumn("kept", stays).drop("keep_delivery")


def _by_content(docs: DataFrame, digests: DataFrame, digest: Callable[[Column], Column]) -> DataFrame:
    """Verdicts for documents whose digest stands for several texts."""
    text = normalised(whole_text())
    rows = docs.select("doc_id", digest(text).alias("digest"), text.alias("text"),
                       F.input_file_name().alias("place")).join(digests, "digest", "left_semi")
    groups = rows.groupBy("text").agg(_first().alias("first"), F.count(F.lit(1)).alias("group_size"))
    return rows.select("doc_id", "digest", "text").join(groups, "text").select(
        "doc_id", "digest", F.col("first.doc_id").alias("keep_id"), F.col("first.place").alias("keep_place"),
        "group_size")


def deduplicated(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with their columns as they were."""
    named = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                        text_digest(normalised(whole_text())).alias("digest"))
    kept = stored(verdicts(docs).filter("kept").select(F.col("doc_id").alias("keep"), F.col("digest").alias("kept_digest"))
                  .distinct(), "exact-dedup-kept")
    same = F.col("id").eqNullSafe(F.col("keep")) & (F.col("digest") == F.col("kept_digest"))
    return named.join(kept, same, "left_semi").dropDuplicates(["id", "digest"]).select("row.*")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, for all documents of the folder."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return verdicts(docs).select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))
