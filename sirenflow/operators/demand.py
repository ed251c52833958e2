"""Demand aggregates over matches, matched pairs and clean calls.

Counts are grouped aggregates (partial aggregation before the shuffle).
Calendar-relative measures (three-month totals, year-over-year, previous
month) use range windows over a month number ``Year * 12 + Month - 1``
inside each series, so a missing month counts as zero without building a
calendar grid. Rankings and shares are windows partitioned by month or by
station; a partition there holds at most one row per station name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COUNT_KEYS = ("Year", "Month", "Type", "Station_Name")


def month_number(year: Column | str = "Year", month: Column | str = "Month") -> Column:
    """Months since year 0: consecutive calendar months differ by one."""
    y = F.col(year) if isinstance(year, str) else year
    m = F.col(month) if isinstance(month, str) else month
    return y * 12 + (m - 1)


def monthly_counts(matches: DataFrame) -> DataFrame:
    """Match rows per (Year, Month, Type, Station_Name); ties and repeats all count."""
    return (
        matches.groupBy(*COUNT_KEYS)
        .agg(F.count("IncidentNumber").alias("Ocurrences"))
        .select(*COUNT_KEYS, "Ocurrences")
    )


def training_table(counts: DataFrame) -> DataFrame:
    """Monthly counts with Year dropped and nothing re-aggregated."""
    return counts.select("Ocurrences", "Month", "Type", "Station_Name")


def month_span(df: DataFrame, year: str = "Year", month: str = "Month") -> tuple[int, int] | None:
    """First and last month number present in ``df`` (one aggregate row)."""
    row = df.agg(F.min(month_number(year, month)).alias("lo"),
                 F.max(month_number(year, month)).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def zero_filled_counts(counts: DataFrame) -> DataFrame:
    """Monthly counts with an explicit 0 for every month of every series.

    Months run from the earliest to the latest month of ``counts``; series
    are the (Type, Station_Name) pairs present. Each series row is expanded
    by a month sequence, so no cross product is planned.
    """
    span = month_span(counts)
    schema = "Year int, Month int, Type string, Station_Name string, Ocurrences bigint"
    if span is None:
        return counts.sparkSession.createDataFrame([], schema)
    lo, hi = span
    series = counts.select("Type", "Station_Name").distinct()
    grid = series.withColumn("_ym", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    grid = grid.withColumns({
        "Year": F.floor(F.col("_ym") / 12).cast("int"),
        "Month": (F.pmod(F.col("_ym"), F.lit(12)) + 1).cast("int"),
    }).drop("_ym")
    return (
        grid.join(counts, list(COUNT_KEYS), "left")
        .select("Year", "Month", "Type", "Station_Name",
                F.coalesce(F.col("Ocurrences"), F.lit(0)).cast("long").alias("Ocurrences"))
    )


def rolling_three_month_counts(counts: DataFrame) -> DataFrame:
    """Each count with the total of its series over that month and the two before."""
    w = (Window.partitionBy("Type", "Station_Name").orderBy(month_number())
         .rangeBetween(-2, 0))
    return counts.select(
        F.col("Year").alias("year"), F.col("Month").alias("month"),
        F.col("Type").alias("type"), F.col("Station_Name").alias("station_name"),
        F.col("Ocurrences").alias("calls"),
        F.sum("Ocurrences").over(w).cast("long").alias("rolling_3m"),
    )


def year_over_year_change(counts: DataFrame) -> DataFrame:
    """Each count against the same month of the previous year (0 when absent)."""
    w = (Window.partitionBy("Type", "Station_Name").orderBy(month_number())
         .rangeBetween(-12, -12))
    prior = F.coalesce(F.sum("Ocurrences").over(w), F.lit(0)).cast("long")
    return counts.select(
        F.col("Year").alias("year"), F.col("Month").alias("month"),
        F.col("Type").alias("type"), F.col("Station_Name").alias("station_name"),
        F.col("Ocurrences").alias("calls"), prior.alias("prior_year_calls"),
    ).withColumn("change", F.col("calls") - F.col("prior_year_calls"))


def station_month_calls(matches: DataFrame) -> DataFrame:
    """Match rows per (Year, Month, Station_Name) as ``calls``."""
    return matches.groupBy("Year", "Month", "Station_Name").agg(F.count(F.lit(1)).alias("calls"))


def station_monthly_rank(matches: DataFrame) -> DataFrame:
    """Dense rank of station names by calls within each month."""
    w = Window.partitionBy("Year", "Month").orderBy(F.col("calls").desc())
    return station_month_calls(matches).select(
        F.col("Year").alias("year"), F.col("Month").alias("month"),
        F.col("Station_Name").alias("station_name"), "calls",
        F.dense_rank().over(w).alias("dense_rank"),
    )


def top_stations_per_month(matches: DataFrame, k: int = 3) -> DataFrame:
    """Station names ranked at most ``k`` by calls in each month, ties included."""
    w = Window.partitionBy("Year", "Month").orderBy(F.col("calls").desc())
    ranked = station_month_calls(matches).withColumn("rank", F.rank().over(w))
    return ranked.filter(F.col("rank") <= k).select(
        F.col("Year").alias("year"), F.col("Month").alias("month"),
        F.col("Station_Name").alias("station_name"), "calls", "rank")


def station_cumulative_calls(matches: DataFrame) -> DataFrame:
    """Running total of each station name's calls through each month."""
    w = (Window.partitionBy("Station_Name").orderBy(month_number())
         .rangeBetween(Window.unboundedPreceding, 0))
    return station_month_calls(matches).select(
        F.col("Station_Name").alias("station_name"), F.col("Year").alias("year"),
        F.col("Month").alias("month"), "calls",
        F.sum("calls").over(w).cast("long").alias("cumulative"),
    )


def station_share_of_month(matches: DataFrame) -> DataFrame:
    """Each station name's share of all match rows of its month."""
    w = Window.partitionBy("Year", "Month")
    return station_month_calls(matches).select(
        F.col("Year").alias("year"), F.col("Month").alias("month"),
        F.col("Station_Name").alias("station_name"), "calls",
        F.sum("calls").over(w).cast("long").alias("month_total"),
    ).withColumn("share", F.col("calls") / F.col("month_total"))


def station_call_totals(matches: DataFrame) -> DataFrame:
    """Match rows per station name and its share of all match rows."""
    per = matches.groupBy("Station_Name").agg(F.count(F.lit(1)).alias("calls"))
    total = F.sum("calls").over(Window.partitionBy(F.lit(0)))
    # The window runs over one row per station name: the station table bounds it.
    return per.select(F.col("Station_Name").alias("station_name"), "calls",
                      (F.col("calls") / total).alias("share"))


def station_type_mix(matches: DataFrame) -> DataFrame:
    """Match rows per (station name, exact type) and share of the station's rows."""
    per = matches.groupBy("Station_Name", "Type").agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("Station_Name")
    return per.select(
        F.col("Station_Name").alias("station_name"), F.col("Type").alias("type"), "calls",
        (F.col("calls") / F.sum("calls").over(w)).alias("share_of_station"),
    )


def distinct_call_types_per_station(matches: DataFrame) -> DataFrame:
    """Distinct exact types and match rows per station name."""
    per_type = matches.groupBy("Station_Name", "Type").agg(F.count(F.lit(1)).alias("n"))
    return per_type.groupBy("Station_Name").agg(
        F.count(F.lit(1)).alias("types"), F.sum("n").cast("long").alias("calls"),
    ).withColumnRenamed("Station_Name", "station_name")


def station_hour_profile(pairs: DataFrame) -> DataFrame:
    """Matched pairs per (station name, UTC hour) and share of the station's pairs."""
    per = pairs.groupBy("Station_Name", "HourOfDay").agg(F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("Station_Name")
    return per.select(
        F.col("Station_Name").alias("station_name"), F.col("HourOfDay").alias("hour_of_day"),
        "calls", (F.col("calls") / F.sum("calls").over(w)).alias("share_of_station"),
    )


def busiest_hour_per_station(profile: DataFrame) -> DataFrame:
    """Every hour whose calls equal its station's maximum."""
    w = Window.partitionBy("station_name")
    return (profile.withColumn("_max", F.max("calls").over(w))
            .filter(F.col("calls") == F.col("_max"))
            .select("station_name", "hour_of_day", "calls"))


def station_weekend_share(pairs: DataFrame) -> DataFrame:
    """Matched pairs per station name and the share falling on Saturday or Sunday."""
    return pairs.groupBy("Station_Name").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.when(F.col("Weekend") == 1, 1).otherwise(0)).cast("long").alias("weekend_calls"),
    ).select(F.col("Station_Name").alias("station_name"), "calls", "weekend_calls",
             (F.col("weekend_calls") / F.col("calls")).alias("weekend_share"))


def weekly_station_counts(pairs: DataFrame) -> DataFrame:
    """Matched pairs per calendar year, ISO week and station name."""
    return pairs.groupBy("Year", "WeekNum", "Station_Name").agg(
        F.count(F.lit(1)).alias("calls")
    ).select(F.col("Year").alias("year"), F.col("WeekNum").alias("week_num"),
             F.col("Station_Name").alias("station_name"), "calls")


def station_distance_stats(pairs: DataFrame) -> DataFrame:
    """Count, least, mean and greatest matched distance per station name."""
    return pairs.groupBy("Station_Name").agg(
        F.count(F.lit(1)).alias("calls"), F.min("km").alias("min_km"),
        F.avg("km").alias("mean_km"), F.max("km").alias("max_km"),
    ).withColumnRenamed("Station_Name", "station_name")


def station_distance_quantiles(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of matched distance per station name."""
    q = F.percentile_approx("km", [0.5, 0.9], accuracy)
    return pairs.groupBy("Station_Name").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        F.col("Station_Name").alias("station_name"), "n",
        F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"))


def station_catchment_summary(pairs: DataFrame) -> DataFrame:
    """Centre and bounding box of the matched calls of each station name."""
    lat, lon = F.col("Incident_Latitude"), F.col("Incident_Longitude")
    return pairs.groupBy("Station_Name").agg(
        F.count(F.lit(1)).alias("calls"), F.avg(lat).alias("mean_lat"), F.avg(lon).alias("mean_lon"),
        F.min(lat).alias("min_lat"), F.max(lat).alias("max_lat"),
        F.min(lon).alias("min_lon"), F.max(lon).alias("max_lon"),
    ).withColumnRenamed("Station_Name", "station_name")


def tied_matches(pairs: DataFrame) -> DataFrame:
    """Incidents matched to two or more distinct station rows at one shared distance."""
    per = pairs.groupBy("IncidentNumber").agg(
        F.countDistinct("Feature_ID").alias("stations"), F.min("km").alias("km"),
        F.array_sort(F.collect_set("Station_Name")).alias("station_names"),
    )
    return per.filter(F.col("stations") >= 2).select(
        F.col("IncidentNumber").alias("incident_number"), "stations", "km", "station_names")


def far_calls(pairs: DataFrame, km: float = 20.0) -> DataFrame:
    """Matched pairs farther than ``km`` from their station, repeats included."""
    return pairs.filter(F.col("km") > km).select(
        F.col("IncidentNumber").alias("incident_number"), F.col("Station_Name").alias("station_name"),
        F.col("Incident_Latitude").alias("incident_latitude"),
        F.col("Incident_Longitude").alias("incident_longitude"), "km")


def city_monthly_type_counts(calls: DataFrame) -> DataFrame:
    """Clean rows per (Year, Month, Type), with no station assignment."""
    return calls.groupBy("Year", "Month", "Type").agg(F.count(F.lit(1)).alias("calls")).select(
        F.col("Year").alias("year"), F.col("Month").alias("month"), F.col("Type").alias("type"),
        "calls")


def monthly_growth_by_type(city_counts: DataFrame) -> DataFrame:
    """Each type's calls against the previous calendar month (NULL change after 0)."""
    w = Window.partitionBy("type").orderBy(month_number("year", "month")).rangeBetween(-1, -1)
    prev = F.coalesce(F.sum("calls").over(w), F.lit(0)).cast("long")
    out = city_counts.select("year", "month", "type", "calls", prev.alias("prev_calls"))
    return out.withColumn(
        "pct_change",
        F.when(F.col("prev_calls") != 0,
               (F.col("calls") - F.col("prev_calls")) / F.col("prev_calls")))


def seasonal_index_by_type(calls: DataFrame) -> DataFrame:
    """Average calls per calendar month relative to the type's average month.

    Months with no calls count as zero. The number of months of each
    calendar month in the span is arithmetic, so no zero rows are built.
    """
    span = month_span(calls)
    schema = "type string, month int, avg_calls double, index double"
    if span is None:
        return calls.sparkSession.createDataFrame([], schema)
    lo, hi = span
    n_months = hi - lo + 1
    per = calls.groupBy("Type", "Month").agg(F.count(F.lit(1)).alias("_c"))
    types = calls.groupBy("Type").agg(F.count(F.lit(1)).alias("_total"))
    grid = types.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    # Months numbered m in [lo, hi]: count of ym with ym % 12 == m - 1.
    m0 = F.col("month") - 1
    first = F.lit(lo) + F.pmod(m0 - F.lit(lo), F.lit(12))
    n_m = F.when(first <= hi, F.floor((F.lit(hi) - first) / 12) + 1).otherwise(0)
    out = grid.join(per.withColumnRenamed("Month", "month"), ["Type", "month"], "left")
    avg = F.when(n_m > 0, F.coalesce(F.col("_c"), F.lit(0)) / n_m)
    return out.select(
        F.col("Type").alias("type"), F.col("month").cast("int").alias("month"),
        avg.alias("avg_calls"),
        (avg / (F.col("_total") / F.lit(n_months))).alias("index"),
    )


def hourly_type_windows(calls: DataFrame, time_col: str = "event_time") -> DataFrame:
    """Clean rows per type in one-hour UTC event-time windows."""
    start = F.timestamp_seconds(F.floor(F.unix_seconds(F.col(time_col)) / 3600) * 3600)
    return calls.groupBy(start.alias("window_start"), F.col("Type").alias("type")).agg(
        F.count(F.lit(1)).alias("calls"))


def weekday_hour_heatmap(calls: DataFrame) -> DataFrame:
    """Clean rows per (weekday Monday 1..Sunday 7, UTC hour)."""
    return calls.groupBy(F.col("WeekDay").alias("weekday"), F.col("HourOfDay").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("calls"))


def call_grid_density(calls: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Clean rows per grid cell of ``cell_deg`` degrees."""
    return calls.groupBy(
        F.floor(F.col("Incident_Latitude") / cell_deg).cast("long").alias("cell_lat"),
        F.floor(F.col("Incident_Longitude") / cell_deg).cast("long").alias("cell_lon"),
    ).agg(F.count(F.lit(1)).alias("calls"))


def approx_monthly_distinct_incidents(calls: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct incidents per month, with exact row counts."""
    return calls.groupBy("Year", "Month").agg(
        F.approx_count_distinct("IncidentNumber", rsd).alias("approx_incidents"),
        F.count(F.lit(1)).alias("rows"),
    ).select(F.col("Year").alias("year"), F.col("Month").alias("month"), "approx_incidents", "rows")


def peak_concurrency(pairs: DataFrame, minutes: int) -> DataFrame:
    """Per station: distinct incidents, the most active at one instant, and the first such instant.

    An incident starts at its earliest ``event_time`` at the station and is over ``minutes`` later.
    """
    started = pairs.groupBy("Feature_ID", "Station_Name", "IncidentNumber").agg(F.min("event_time").alias("start"))
    recent = (Window.partitionBy("Feature_ID").orderBy(F.unix_micros("start"))
              .rangeBetween(1 - minutes * 60_000_000, Window.currentRow))
    active = started.withColumn("active", F.count(F.lit(1)).over(recent))
    first_most = F.max(F.struct("active", (-F.unix_micros("start")).alias("earlier"), "start"))
    return (active.groupBy("Feature_ID").agg(F.first("Station_Name").alias("station_name"),
                                             F.count(F.lit(1)).alias("incidents"), first_most.alias("most"))
            .select(F.col("Feature_ID").alias("feature_id"), "station_name", "incidents",
                    F.col("most.active").alias("peak"), F.col("most.start").alias("first_peak")))
