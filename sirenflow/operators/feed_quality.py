"""Quality reports over the raw call feed.

These find what cleaning would silently hide: unreadable dates, exact
copies, re-sent incidents, late deliveries, label variants and hot
addresses. All are grouped aggregates with partial aggregation; a group of
copies or one hot address never lands whole in one task before the
map-side combine has reduced it to one row per task.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.functions import temporal

RAW_COLUMNS = ("address", "type", "datetime", "latitude", "longitude", "report_location",
               "incident_number", "feed_time")


def datetime_format_report(raw: DataFrame) -> DataFrame:
    """Raw rows per date-text class: slash, dash, null or unreadable."""
    return raw.groupBy(temporal.datetime_class(F.col("datetime")).alias("class")).agg(
        F.count(F.lit(1)).alias("rows"))


def duplicate_call_rows(raw: DataFrame) -> DataFrame:
    """Groups of two or more raw rows equal in all columns (NULL equals NULL)."""
    cols = [c for c in RAW_COLUMNS if c in raw.columns]
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") >= 2)


def repeated_incident_numbers(raw: DataFrame) -> DataFrame:
    """Incident numbers delivered in two or more differing versions."""
    cols = [c for c in RAW_COLUMNS if c in raw.columns]
    versions = (raw.filter(F.col("incident_number").isNotNull())
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")))
    per = versions.groupBy("incident_number").agg(
        F.count(F.lit(1)).alias("versions"), F.sum("_n").cast("long").alias("rows"),
        F.min("feed_time").alias("first_feed"), F.max("feed_time").alias("last_feed"))
    return per.filter(F.col("versions") >= 2)


def delivery_order(newest_first: bool):
    """A raw row as a struct whose least value is the newest (or oldest) delivery."""
    order_key = -F.unix_micros("feed_time") if newest_first else F.unix_micros("feed_time")
    return F.struct(
        order_key.alias("_t"), "address", "type", "datetime", "latitude", "longitude",
        "report_location", "feed_time")


def pick_row_per_incident(raw: DataFrame, newest: bool) -> DataFrame:
    """One row per non-NULL incident number: the newest (or oldest) delivery.

    Ties on ``feed_time`` go to the least row, comparing the columns in table
    order with NULLs first and strings by code point. It is a ``min`` over a
    struct, so it aggregates partially before the shuffle.
    """
    best = (raw.filter(F.col("incident_number").isNotNull())
            .groupBy("incident_number").agg(F.min(delivery_order(newest)).alias("_r")))
    return best.select("incident_number", "_r.address", "_r.type", "_r.datetime", "_r.latitude",
                       "_r.longitude", "_r.report_location", "_r.feed_time")


def latest_call_per_incident(raw: DataFrame) -> DataFrame:
    """The most recently delivered raw row of each incident."""
    return pick_row_per_incident(raw, newest=True)


def late_arrivals(raw: DataFrame, hours: float = 24.0) -> DataFrame:
    """Rows delivered more than ``hours`` after the call time they name."""
    event = temporal.parse_event_time(F.col("datetime"))
    delay_h = (F.unix_micros("feed_time") - F.unix_micros("event_time")) / F.lit(3.6e9)
    return (raw.select("incident_number", event.alias("event_time"), "feed_time")
            .filter(F.col("event_time").isNotNull())
            .withColumn("delay_hours", delay_h)
            .filter(F.col("delay_hours") > hours))


def delivery_latency_quantiles(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of delivery delay per event month (UTC)."""
    event = temporal.parse_event_time(F.col("datetime"))
    wall = temporal.utc_wall_clock(F.col("datetime"))
    delay = (F.unix_micros("feed_time") - F.unix_micros("event_time")) / F.lit(1e6)
    rows = (raw.select(event.alias("event_time"), wall.alias("_wall"), "feed_time")
            .filter(F.col("event_time").isNotNull())
            .select(F.year("_wall").alias("year"), F.month("_wall").alias("month"),
                    delay.alias("_delay")))
    q = F.percentile_approx("_delay", [0.5, 0.99], accuracy)
    return rows.groupBy("year", "month").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "year", "month", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p99_s"))


def feed_volume_by_day(raw: DataFrame) -> DataFrame:
    """Rows, distinct incidents and NULL incidents per UTC feed day."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("feed_time") / 86400).cast("int"))
    return raw.groupBy(day.alias("feed_day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("incident_number").alias("incidents"),
        F.sum(F.when(F.col("incident_number").isNull(), 1).otherwise(0)).cast("long")
        .alias("null_incidents"))


def top_values_with_ties(counts: DataFrame, value_col: str, k: int) -> DataFrame:
    """Rows of ``counts`` whose ``value_col`` ranks at most ``k`` (rank = 1 + strictly greater).

    The k largest values come from a distributed top-k; every row at or above
    the k-th value qualifies, and its rank follows from those k values, so no
    single-partition window over the whole table is needed.
    """
    top = [r[0] for r in counts.select(value_col).orderBy(F.col(value_col).desc()).limit(k).collect()]
    if not top:
        return counts.withColumn("rank", F.lit(1)).limit(0)
    threshold = top[-1]
    rank = F.lit(1)
    for v in top:
        rank = rank + F.when(F.col(value_col) < F.lit(v), 1).otherwise(0)
    return counts.filter(F.col(value_col) >= threshold).withColumn("rank", rank.cast("int"))


def top_addresses(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` addresses with the most raw rows, ties at the boundary included."""
    counts = (raw.filter(F.col("address").isNotNull())
              .groupBy("address").agg(F.count(F.lit(1)).alias("calls")))
    return top_values_with_ties(counts, "calls", k).select("address", "calls", "rank")


def fold_label(text: pd.Series) -> pd.Series:
    """Trim, collapse white-space runs to one space and apply full case folding."""
    return text.map(lambda s: None if s is None else " ".join(s.split()).casefold())


_fold_udf = F.pandas_udf(fold_label, T.StringType())


def folded(text: Column) -> Column:
    """The text without differences of case and white space. Spark has no full Unicode case folding."""
    return _fold_udf(text)


def type_label_variants(raw: DataFrame) -> DataFrame:
    """Raw type values that differ only in case or white space, grouped by folded form.

    Folding needs full Unicode case folding, which Spark has no built-in for,
    so a vectorised pandas UDF folds the distinct values after the rows have
    been reduced to one per value.
    """
    per_value = (raw.filter(F.col("type").isNotNull())
                 .groupBy(F.col("type").alias("variant")).agg(F.count(F.lit(1)).alias("rows")))
    folded = per_value.withColumn("folded", _fold_udf(F.col("variant")))
    multi = (folded.groupBy("folded").agg(F.count(F.lit(1)).alias("_variants"))
             .filter(F.col("_variants") >= 2).select("folded"))
    return folded.join(multi, "folded").select("folded", "variant", "rows")


def datetime_layouts(raw: DataFrame, text_col: str = "datetime") -> DataFrame:
    """The layouts of a date column, how many texts have each, and whether month or day comes first.

    A layout is the text with each run of digits as 9 and each run of letters as A. Of the first three
    numbers, the one with four digits in every text is the year; of the others, the one that exceeds 12 is the
    day. ``date_order`` is 'month_day', 'day_month', 'unclear' if neither exceeds 12, 'neither' if both do, and
    null without such a date.
    """
    layout = F.regexp_replace(F.regexp_replace(text_col, "[0-9]+", "9"), "[A-Za-z]+", "A")
    runs = F.regexp_extract_all(F.col(text_col), F.lit("[0-9]+"), F.lit(0))
    texts = raw.filter(F.col(text_col).isNotNull()).select(layout.alias("layout"), runs.alias("runs"))
    stats = [F.count(F.lit(1)).alias("rows")]
    for i in range(3):
        run = F.get("runs", F.lit(i))
        stats += [F.coalesce(F.min(F.length(run)) == 4, F.lit(False)) & (F.max(F.length(run)) == 4), F.max(run.try_cast("double"))]
    found = texts.groupBy("layout").agg(*stats).toDF("layout", "rows", "y0", "m0", "y1", "m1", "y2", "m2")
    years = sum((F.col(f"y{i}").cast("int") for i in range(3)), F.lit(0))
    first = F.when(F.col("y0"), F.col("m1")).otherwise(F.col("m0")) > 12
    second = F.when(F.col("y2"), F.col("m1")).otherwise(F.col("m2")) > 12
    order = (F.when(first & second, "neither").when(first, "day_month").when(second, "month_day").otherwise("unclear"))
    return found.select("layout", "rows", F.when((years == 1) & F.col("m2").isNotNull(), order).alias("date_order"))
