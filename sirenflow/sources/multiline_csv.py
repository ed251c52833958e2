"""CSV records whose quoted fields hold line breaks, put together from separate lines.

A line break ends a record when the quotes up to it are balanced. That depends on all
earlier lines of a file, so it is found by a prefix scan in parts: each part of a file
counts its quotes, a running sum over the parts tells each one how it begins, and then
every part finds its records on its own. One large file is thus shared among many
tasks, and no task holds more than one part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.sources import feed_csv
from sirenflow.session import stored


def stitched_records(lines: DataFrame, part_lines: int = 10_000) -> DataFrame:
    """Columns file_name, line_no (of the first line), lines (how many) and text of each record.

    ``lines`` has file_name, line_no and line, in any order. An unclosed quote takes the rest of its file.
    """
    quotes = F.length("line") - F.length(F.translate("line", '"', ""))
    cut = stored(lines.select("file_name", "line_no", "line", (quotes % 2).alias("odd"),
                              F.floor(F.col("line_no") / part_lines).alias("part")), "csv-lines")
    earlier = Window.partitionBy("file_name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("file_name", "part").orderBy("line_no")

    parts = cut.groupBy("file_name", "part").agg(F.sum("odd").alias("odd"))
    opened = parts.select("file_name", "part", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("before"))
    # The quotes before a line: those of earlier parts, and of earlier lines in its part.
    inside = F.col("before") + F.coalesce(F.sum("odd").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    told = cut.join(opened, ["file_name", "part"]).withColumn("start", F.when(inside % 2 == 0, F.col("line_no")))
    # A part may begin within a record of an earlier one.
    starts = told.groupBy("file_name", "part").agg(F.max("start").alias("last"))
    carried = starts.select("file_name", "part", F.max("last").over(earlier).alias("carried"))
    records = told.join(carried, ["file_name", "part"]).withColumn(
        "first", F.coalesce(F.max("start").over(within), F.col("carried")))
    whole = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return records.groupBy("file_name", "first").agg(whole.alias("own")).select(
        "file_name", F.col("first").alias("line_no"), F.size("own").alias("lines"), F.array_join("own.line", "\n").alias("text"))


def call_records(lines: DataFrame, part_lines: int = 10_000) -> DataFrame:
    """The call records of CSV files with a header each, typed, with line breaks kept inside fields.

    Records without exactly seven well-quoted fields are left out.
    """
    records = stitched_records(lines, part_lines).filter("line_no > 1")
    return feed_csv.parsed_rows(feed_csv.classify_lines(records.withColumnRenamed("text", "line")), "lines")
