"""Cleaning of the raw call log and the facility map.

Clean calls keep the call type, the location, the incident number and seven
calendar fields; a row with a NULL or NaN in any of them is dropped. The
address and the location text are dropped first, so a missing address never
costs a call. Stations are the facility rows of one exact category with no
NULL or NaN in any column, used or not.

All steps are projections and filters, so they run inside one scan stage and
the category filter reaches the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.functions import temporal

# Column order of a clean call row.
CLEAN_CALL_COLUMNS = (
    "Type", "Incident_Latitude", "Incident_Longitude", "IncidentNumber",
    "Day", "Month", "Year", "WeekNum", "WeekDay", "Weekend", "HourOfDay",
)

# Facility map column names and the names they take once loaded.
FACILITY_RENAMES = {
    "feature_id": "Feature_ID",
    "city_feature": "City_Feature",
    "common_name": "Station_Name",
    "address": "Address",
    "website": "Website",
    "latitude": "Station_Latitude",
    "longitude": "Station_Longitude",
    "location": "Location",
}

STATION_CATEGORY = "Fire Stations"


def _nullish(c: Column, is_double: bool) -> Column:
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim each column name and replace every space in it with ``_``."""
    return df.toDF(*[c.strip().replace(" ", "_") for c in df.columns])


def _with_parsed(raw: DataFrame, text_col: str, zone: str, event_time: bool) -> DataFrame:
    """``raw`` with ``_wall`` (zoned wall clock) and optionally ``event_time``."""
    df = raw.withColumn("_instant", temporal.parse_event_time(F.col(text_col)))
    cols = {"_wall": temporal.to_zone(temporal.utc_wall(F.col("_instant")), zone)}
    if event_time:
        cols["event_time"] = F.col("_instant")
    return df.withColumns(cols).drop("_instant")


def parse_call_datetimes(raw: DataFrame, zone: str = temporal.DEFAULT_ZONE,
                         text_col: str = "datetime") -> DataFrame:
    """Every raw row with its UTC ``event_time`` and seven calendar fields.

    Nothing is dropped; unreadable text gives NULL in all eight new columns.
    """
    parsed = _with_parsed(raw.select("incident_number", text_col), text_col, zone, True)
    cal = temporal.calendar_columns(F.col("_wall"))
    return parsed.select("incident_number", text_col, "event_time",
                         *[c.alias(name) for name, c in cal.items()])


def datetimes_by_layout(rows: DataFrame, layouts: Sequence[tuple[str, ...]], zone: str = temporal.DEFAULT_ZONE,
                        text_col: str = "text") -> DataFrame:
    """Every date text with its instant and the seven calendar fields in ``zone``.

    ``layouts`` are ordered pairs of a marker and a date pattern (see ``temporal.parse_event_time``). A text
    without a marker, or that doesn't match, gives NULL in all eight new columns.
    """
    parsed = rows.select(text_col, temporal.parse_event_time(F.col(text_col), layouts).alias("event_time"))
    cal = temporal.calendar_columns(temporal.to_zone(temporal.utc_wall(F.col("event_time")), zone))
    return parsed.select(text_col, "event_time", *[c.alias(name) for name, c in cal.items()])


def clean_calls(raw: DataFrame, zone: str = temporal.DEFAULT_ZONE,
                extra_columns: tuple[str, ...] = (),
                type_col: str = "type", lat_col: str = "latitude",
                lon_col: str = "longitude", key_col: str = "incident_number",
                text_col: str = "datetime") -> DataFrame:
    """Clean call rows: type, location, key and calendar fields, complete rows only.

    Exact repeats stay. Type and key are kept verbatim. A row is dropped when
    any of the eleven clean columns is NULL or NaN; the seven calendar fields
    are NULL together, so the test reads the parsed time once. ``extra_columns``
    of ``raw`` (such as ``feed_time``, or ``event_time`` which is derived) are
    carried along and take no part in the test.
    """
    want_event = "event_time" in extra_columns and "event_time" not in raw.columns
    keep = [F.col(type_col).alias("Type"),
            F.col(lat_col).cast("double").alias("Incident_Latitude"),
            F.col(lon_col).cast("double").alias("Incident_Longitude"),
            F.col(key_col).alias("IncidentNumber"),
            F.col(text_col)]
    keep += [F.col(c) for c in extra_columns if c != "event_time" or not want_event]
    parsed = _with_parsed(raw.select(*keep), text_col, zone, want_event)
    complete = (
        F.col("Type").isNotNull() & F.col("IncidentNumber").isNotNull()
        & F.col("Incident_Latitude").isNotNull() & ~F.isnan("Incident_Latitude")
        & F.col("Incident_Longitude").isNotNull() & ~F.isnan("Incident_Longitude")
        & F.col("_wall").isNotNull()
    )
    cal = temporal.calendar_columns(F.col("_wall"))
    return parsed.filter(complete).select(
        "Type", "Incident_Latitude", "Incident_Longitude", "IncidentNumber",
        *[c.alias(name) for name, c in cal.items()], *extra_columns)


# Drop reasons of the call quarantine, in the order they are tested.
QUARANTINE_REASONS = ("missing_incident_number", "missing_type", "bad_datetime",
                      "missing_coordinates")


def call_quarantine(raw: DataFrame, zone: str = temporal.DEFAULT_ZONE) -> DataFrame:
    """Every raw row that ``clean_calls`` drops, with the first reason that applies."""
    readable = F.col("_wall").isNotNull()
    reason = (
        F.when(F.col("incident_number").isNull(), F.lit(QUARANTINE_REASONS[0]))
        .when(F.col("type").isNull(), F.lit(QUARANTINE_REASONS[1]))
        .when(~readable, F.lit(QUARANTINE_REASONS[2]))
        .when(_nullish(F.col("latitude"), True) | _nullish(F.col("longitude"), True),
              F.lit(QUARANTINE_REASONS[3]))
    )
    parsed = _with_parsed(raw, "datetime", zone, False)
    return (parsed.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .drop("_wall"))


def facilities(city_features: DataFrame) -> DataFrame:
    """The facility map with the loaded column names."""
    return city_features.withColumnsRenamed(
        {k: v for k, v in FACILITY_RENAMES.items() if k in city_features.columns})


def load_fire_stations(city_features: DataFrame, category: str = STATION_CATEGORY) -> DataFrame:
    """Complete facility rows of exactly ``category``, with station column names.

    Case and white space matter in the category. A row with a NULL or NaN in
    any column is dropped, even in a column no later step uses. Stations that
    share a name or a location stay separate rows.
    """
    stations = facilities(city_features).filter(F.col("City_Feature") == category)
    return stations.na.drop(how="any")


def station_quality_report(city_features: DataFrame,
                           category: str = STATION_CATEGORY) -> DataFrame:
    """For each row of ``category``: kept by loading or not, and its missing columns."""
    dtypes = dict(city_features.dtypes)
    cols = list(city_features.columns)
    missing = F.filter(
        F.array(*[F.when(_nullish(F.col(c), dtypes[c] == "double"), F.lit(c)) for c in cols]),
        lambda x: x.isNotNull(),
    )
    return (
        city_features.filter(F.col("city_feature") == category)
        .select(
            F.col("feature_id"),
            F.col("common_name").alias("station_name"),
            missing.alias("missing"),
        )
        .select("feature_id", "station_name", (F.size("missing") == 0).alias("kept"), "missing")
    )


def facility_category_counts(city_features: DataFrame) -> DataFrame:
    """Rows per exact category and how many of them have no NULL or NaN anywhere."""
    dtypes = dict(city_features.dtypes)
    incomplete = F.lit(False)
    for c in city_features.columns:
        incomplete = incomplete | _nullish(F.col(c), dtypes[c] == "double")
    return city_features.groupBy("city_feature").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(incomplete, 0).otherwise(1)).cast("long").alias("complete"),
    )
