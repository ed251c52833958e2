"""Batch jobs over a folder of tables.

Each function takes a session and the folder holding the Parquet tables
(``fire_calls``, ``city_features``, ...) and returns a lazy DataFrame. They
compose the operators; nothing is collected except small fitted values
(a month span, a top-k threshold, a vocabulary).
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sirenflow.operators import (
    cleaning, clusters, coverage, demand, dispatch, feed_quality, features, level_shifts, matching, relisting, siting)
from sirenflow.plans.jobs import COUNTS_SCHEMA
from sirenflow.session import checkpoint_root
from sirenflow.sources import stages, tables


# ---------------------------------------------------------------- loading

def staged(spark: SparkSession, folder: str, name: str, compute: Callable[[], DataFrame], *sources: DataFrame,
           schema: T.StructType | None = None, fmt: str = "parquet", force: bool = False) -> DataFrame:
    """A table written once to the shared folder and read by all jobs over ``folder`` until ``sources`` change."""
    place = hashlib.sha256(folder.encode()).hexdigest()[:16]
    path = f"{checkpoint_root(spark).rstrip('/')}/stages/{place}/{name}"
    return stages.reuse_or_compute(spark, path, compute, schema, fmt, force, stages.made_from(spark, *sources))


def clean_calls(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """Raw call log to the written table of clean calls with seven calendar columns."""
    raw = tables.read_fire_calls(spark, folder)
    return staged(spark, folder, "clean-calls", lambda: cleaning.clean_calls(raw), raw, force=force)


def clean_calls_with(spark: SparkSession, folder: str, *extra: str) -> DataFrame:
    """Clean calls carrying extra raw or derived columns (``feed_time``, ``event_time``)."""
    return cleaning.clean_calls(tables.read_fire_calls(spark, folder), extra_columns=extra)


def load_fire_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Facility map to complete fire-station rows with station column names."""
    return cleaning.load_fire_stations(tables.read_city_features(spark, folder))


def parse_call_datetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw call with its UTC instant and seven calendar fields."""
    return cleaning.parse_call_datetimes(tables.read_fire_calls(spark, folder))


# ---------------------------------------------------------------- matching

def matched_pairs(spark: SparkSession, folder: str, force: bool = False) -> DataFrame:
    """The written table of clean calls paired with their nearest stations, with ``km``."""
    calls, features_map = clean_calls(spark, folder, force), tables.read_city_features(spark, folder)
    return staged(spark, folder, "matched-pairs",
                  lambda: matching.matched_pairs(calls, cleaning.load_fire_stations(features_map)),
                  calls, features_map, force=force)


def match_calls_to_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean call assigned to its nearest station(s), ties kept."""
    return matching.matches(matched_pairs(spark, folder))


def min_distance_per_incident(spark: SparkSession, folder: str) -> DataFrame:
    """Least call-to-station distance per incident number."""
    return matching.min_distance_per_incident(clean_calls(spark, folder),
                                              load_fire_stations(spark, folder))


def monthly_call_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Matched calls per year, month, call type and station name."""
    return demand.monthly_counts(match_calls_to_stations(spark, folder))


def demand_training_table(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts, written with a header, with the year dropped: the model's training table."""
    pairs = matched_pairs(spark, folder)
    counts = staged(spark, folder, "counts", lambda: demand.monthly_counts(matching.matches(pairs)), pairs,
                    schema=COUNTS_SCHEMA, fmt="csv")
    return demand.training_table(counts)


def train_valid_split(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count groups with a reproducible key-hash split."""
    return features.train_valid_split(monthly_call_counts(spark, folder))


def station_monthly_counts_by_feature_id(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly calls per type and station row, so stations that share a name stay apart."""
    return (matched_pairs(spark, folder).groupBy("Year", "Month", "Type", "Feature_ID", "Station_Name")
            .agg(F.count(F.lit(1)).alias("Ocurrences")))


def station_peak_concurrency(spark: SparkSession, folder: str, minutes: int = 60) -> DataFrame:
    """The most incidents each station had at once, if each lasts ``minutes``."""
    calls = clean_calls_with(spark, folder, "event_time")
    # The raw points tell the cells that hold calls, without reading every date text a second time.
    places = tables.read_fire_calls(spark, folder).select(
        F.col("latitude").alias("Incident_Latitude"), F.col("longitude").alias("Incident_Longitude"))
    pairs = matching.matched_pairs(calls, load_fire_stations(spark, folder), cell_source=places)
    return demand.peak_concurrency(pairs, minutes)


# ---------------------------------------------------------------- demand views

def zero_filled_monthly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return demand.zero_filled_counts(monthly_call_counts(spark, folder))


def rolling_three_month_counts(spark: SparkSession, folder: str) -> DataFrame:
    return demand.rolling_three_month_counts(monthly_call_counts(spark, folder))


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    return demand.year_over_year_change(monthly_call_counts(spark, folder))


def station_monthly_rank(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_monthly_rank(match_calls_to_stations(spark, folder))


def station_cumulative_calls(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_cumulative_calls(match_calls_to_stations(spark, folder))


def station_share_of_month(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_share_of_month(match_calls_to_stations(spark, folder))


def top_stations_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return demand.top_stations_per_month(match_calls_to_stations(spark, folder), k=3)


def station_call_totals(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_call_totals(match_calls_to_stations(spark, folder))


def station_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_type_mix(match_calls_to_stations(spark, folder))


def distinct_call_types_per_station(spark: SparkSession, folder: str) -> DataFrame:
    return demand.distinct_call_types_per_station(match_calls_to_stations(spark, folder))


def station_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_hour_profile(matched_pairs(spark, folder))


def busiest_hour_per_station(spark: SparkSession, folder: str) -> DataFrame:
    return demand.busiest_hour_per_station(station_hour_profile(spark, folder))


def station_weekend_share(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_weekend_share(matched_pairs(spark, folder))


def weekly_station_counts(spark: SparkSession, folder: str) -> DataFrame:
    return demand.weekly_station_counts(matched_pairs(spark, folder))


def station_distance_stats(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_distance_stats(matched_pairs(spark, folder))


def station_distance_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_distance_quantiles(matched_pairs(spark, folder))


def station_catchment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return demand.station_catchment_summary(matched_pairs(spark, folder))


def tied_matches(spark: SparkSession, folder: str) -> DataFrame:
    return demand.tied_matches(matched_pairs(spark, folder))


def far_calls(spark: SparkSession, folder: str) -> DataFrame:
    return demand.far_calls(matched_pairs(spark, folder), km=20.0)


def city_monthly_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    return demand.city_monthly_type_counts(clean_calls(spark, folder))


def monthly_growth_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return demand.monthly_growth_by_type(city_monthly_type_counts(spark, folder))


def seasonal_index_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return demand.seasonal_index_by_type(clean_calls(spark, folder))


def hourly_type_windows(spark: SparkSession, folder: str) -> DataFrame:
    return demand.hourly_type_windows(clean_calls_with(spark, folder, "event_time"))


def weekday_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return demand.weekday_hour_heatmap(clean_calls(spark, folder))


def call_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return demand.call_grid_density(clean_calls(spark, folder))


def approx_monthly_distinct_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return demand.approx_monthly_distinct_incidents(clean_calls(spark, folder))


def demand_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    return level_shifts.level_shifts(zero_filled_monthly_counts(spark, folder))


def call_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return clusters.call_clusters(clean_calls(spark, folder))


# ---------------------------------------------------------------- coverage

def k_nearest_stations(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.k_nearest_stations(clean_calls(spark, folder), load_fire_stations(spark, folder), k=3)


def second_nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.second_nearest_station(clean_calls(spark, folder), load_fire_stations(spark, folder))


def nearest_facility_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.nearest_facility_by_category(clean_calls(spark, folder),
                                                 tables.read_city_features(spark, folder))


def calls_within_radius_per_station(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.calls_within_radius_per_station(clean_calls(spark, folder),
                                                    load_fire_stations(spark, folder), 1.0)


def station_nearest_neighbour(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.station_nearest_neighbour(load_fire_stations(spark, folder))


def station_closure_impact(spark: SparkSession, folder: str) -> DataFrame:
    """For each station, who would take over its calls if it closed."""
    return coverage.closure_impact(matched_pairs(spark, folder), load_fire_stations(spark, folder))


def dispatch_with_busy_stations(spark: SparkSession, folder: str, busy_minutes: int = 60) -> DataFrame:
    """Which crew serves each incident if the nearest one may still be busy with an earlier one."""
    calls = clean_calls_with(spark, folder, "address", "datetime", "feed_time", "event_time")
    return dispatch.dispatch(dispatch.latest_incidents(calls), load_fire_stations(spark, folder), busy_minutes)


def station_pair_distances(spark: SparkSession, folder: str) -> DataFrame:
    return coverage.station_pair_distances(load_fire_stations(spark, folder))


def station_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Occupied grid cells more than 5 km from any station, with their share of calls."""
    return coverage.coverage_gaps(call_grid_density(spark, folder), load_fire_stations(spark, folder), 5.0)


# ---------------------------------------------------------------- feed and map quality

def datetime_format_report(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.datetime_format_report(tables.read_fire_calls(spark, folder))


def call_quality_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The written table of raw call rows that cleaning drops, with the first reason."""
    raw = tables.read_fire_calls(spark, folder)
    return staged(spark, folder, "quarantine", lambda: cleaning.call_quarantine(raw), raw)


def station_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.station_quality_report(tables.read_city_features(spark, folder))


def facility_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.facility_category_counts(tables.read_city_features(spark, folder))


def shared_station_names(spark: SparkSession, folder: str) -> DataFrame:
    stations = load_fire_stations(spark, folder)
    return (stations.groupBy(F.col("Station_Name").alias("station_name"))
            .agg(F.count(F.lit(1)).alias("stations"),
                 F.countDistinct("Station_Latitude", "Station_Longitude").alias("locations"))
            .filter(F.col("stations") >= 2))


def duplicate_call_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.duplicate_call_rows(tables.read_fire_calls(spark, folder))


def repeated_incident_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.repeated_incident_numbers(tables.read_fire_calls(spark, folder))


def latest_call_per_incident(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.latest_call_per_incident(tables.read_fire_calls(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.late_arrivals(tables.read_fire_calls(spark, folder), hours=24.0)


def delivery_latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.delivery_latency_quantiles(tables.read_fire_calls(spark, folder))


def feed_volume_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.feed_volume_by_day(tables.read_fire_calls(spark, folder))


def top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.top_addresses(tables.read_fire_calls(spark, folder), k=20)


def type_label_variants(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.type_label_variants(tables.read_fire_calls(spark, folder))


def datetime_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_quality.datetime_layouts(tables.read_fire_calls(spark, folder))


def relisted_facilities(spark: SparkSession, folder: str) -> DataFrame:
    return relisting.relisted_pairs(tables.read_city_features(spark, folder))


# ---------------------------------------------------------------- model inputs

def encode_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    encoded = features.encode_categoricals(tables.read_demand_samples(spark, folder))
    return encoded.select("sample_id", "month", "type_index", "station_index", "fold")


def new_station_sites(spark: SparkSession, folder: str, sites: int = 10, radius_km: float = 5.0) -> DataFrame:
    """Facilities at which new stations would reach most calls that are beyond ``radius_km`` of all others."""
    facilities = tables.read_city_features(spark, folder)
    placed = ~(F.col("latitude").isNull() | F.isnan("latitude") | F.col("longitude").isNull() | F.isnan("longitude"))
    is_station = F.lower(F.trim("city_feature")).isin("fire stations", "fire station")
    chosen = siting.choose_sites(clean_calls(spark, folder), load_fire_stations(spark, folder), facilities.filter(placed & ~is_station),
                                 sites, radius_km)
    return chosen.join(facilities, "feature_id").select(
        "step", "feature_id", "city_feature", "common_name", "newly_covered", "uncovered_left")
