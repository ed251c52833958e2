"""Stage folders and CSV sinks.

A stage is a folder holding one intermediate table. It counts as done only
when Spark's job commit wrote the ``_SUCCESS`` marker, which happens after
every task's output was committed; a folder from a stopped run has no
marker and is recomputed. Done stages are read back with their declared
schema, so types survive the round trip even through CSV. A stage also
remembers what it was made from: when the files or settings behind it change,
or an earlier stage was computed anew, it is computed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that keep text exactly: quotes doubled inside quoted fields,
# edge spaces kept, empty strings distinct from NULL, multi-line fields.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "multiLine": "true",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _hadoop_path(spark: SparkSession, path):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stage_done(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a completed write (its ``_SUCCESS`` marker exists)."""
    p, fs = _hadoop_path(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def made_from(spark: SparkSession, *sources: DataFrame, settings: object = "") -> str:
    """A digest of the names, sizes and times of the files that ``sources`` read, and of the settings."""
    found = [repr(settings)]
    for name in sorted({f for df in sources for f in df.inputFiles()}):
        p, fs = _hadoop_path(spark, spark.sparkContext._jvm.java.net.URI(name))
        status = fs.getFileStatus(p)
        found.append(f"{name} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(found).encode()).hexdigest()[:32]


def mark_made(spark: SparkSession, path: str, origin: str) -> None:
    p, fs = _hadoop_path(spark, f"{path.rstrip('/')}/_made_from_{origin}")
    fs.createNewFile(p)


def is_current(spark: SparkSession, path: str, origin: str) -> bool:
    """True when ``path`` holds a completed write made from ``origin``."""
    p, fs = _hadoop_path(spark, f"{path.rstrip('/')}/_made_from_{origin}")
    return stage_done(spark, path) and bool(fs.exists(p))


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV folder with a header line, replacing earlier contents."""
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by ``write_csv`` with its declared schema."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_stage(df: DataFrame, path: str, fmt: str) -> None:
    if fmt == "csv":
        write_csv(df, path)
    else:
        df.write.mode("overwrite").parquet(path, compression="zstd")


def read_stage(spark: SparkSession, path: str, fmt: str, schema: T.StructType) -> DataFrame:
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def reuse_or_compute(spark: SparkSession, path: str, compute: Callable[[], DataFrame],
                     schema: T.StructType | None, fmt: str = "parquet", force: bool = False,
                     origin: str = "") -> DataFrame:
    """Read a completed stage, or compute it, write it and read it back.

    ``origin`` (see ``made_from``) must be that of the stored stage. Without a
    schema, a Parquet stage keeps the one it was written with. With ``force``
    the stage is always recomputed and overwritten. A folder
    without the completion marker is treated as absent and overwritten.
    The returned DataFrame always comes from the stored files, so later
    steps never recompute the stage's plan.
    """
    if force or not is_current(spark, path, origin):
        df = compute()
        write_stage(df if schema is None else df.select(*schema.fieldNames()), path, fmt)
        mark_made(spark, path, origin)
    return spark.read.parquet(path) if schema is None else read_stage(spark, path, fmt, schema)
