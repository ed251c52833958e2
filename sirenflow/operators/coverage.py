"""Coverage questions answered with the grid search: k nearest stations,
backup distance, calls near each station and station spacing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.functions.geo import haversine_km
from sirenflow.operators.nearest import DEFAULT_CELL_KM, candidate_pairs, nearest_lists, within_radius_pairs

LOCATION_KEYS = ("IncidentNumber", "Incident_Latitude", "Incident_Longitude")


def call_locations(calls: DataFrame) -> DataFrame:
    """Distinct (IncidentNumber, Incident_Latitude, Incident_Longitude) of clean calls."""
    return calls.select(*LOCATION_KEYS).distinct()


def _location_out(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({
        "IncidentNumber": "incident_number", "Incident_Latitude": "incident_latitude",
        "Incident_Longitude": "incident_longitude"})


def k_nearest_stations(calls: DataFrame, stations: DataFrame, k: int = 3,
                       cell_km: float = DEFAULT_CELL_KM) -> DataFrame:
    """Stations ranked at most ``k`` by distance to each call location, ties included."""
    sites = stations.select("Feature_ID", "Station_Name", "Station_Latitude", "Station_Longitude")
    near = nearest_lists(call_locations(calls), sites, k=k,
                         point_lat="Incident_Latitude", point_lon="Incident_Longitude",
                         site_lat="Station_Latitude", site_lon="Station_Longitude",
                         cell_km=cell_km, cell_source=calls)
    # A location is one row with all its nearest stations, so they are ranked there.
    ranked = near.select(*LOCATION_KEYS, "near", F.explode("near").alias("_one")).withColumn(
        "rank", F.size(F.filter("near.far", lambda far: far < F.col("_one.far"))) + 1)
    return _location_out(ranked.filter(F.col("rank") <= k).select(
        *LOCATION_KEYS, F.col("_one.site.Feature_ID").alias("feature_id"),
        F.col("_one.site.Station_Name").alias("station_name"), F.col("_one.far").alias("km"), "rank"))


def second_nearest_station(calls: DataFrame, stations: DataFrame,
                           cell_km: float = DEFAULT_CELL_KM) -> DataFrame:
    """Nearest and second-nearest station distance for each call location, and the gap."""
    near = nearest_lists(call_locations(calls), stations.select("Station_Latitude", "Station_Longitude"), k=2,
                         point_lat="Incident_Latitude", point_lon="Incident_Longitude",
                         site_lat="Station_Latitude", site_lon="Station_Longitude",
                         cell_km=cell_km, cell_source=calls)
    per = near.withColumn("far", F.array_sort("near.far")).select(
        *LOCATION_KEYS, F.get("far", F.lit(0)).alias("nearest_km"), F.get("far", F.lit(1)).alias("second_km"))
    return _location_out(per.withColumn("gap_km", F.col("second_km") - F.col("nearest_km")))


def closure_impact(pairs: DataFrame, stations: DataFrame, far_km: float = 5.0,
                   cell_km: float = DEFAULT_CELL_KM) -> DataFrame:
    """Which stations would take over the calls of each station if it closed, and how much farther they are.

    ``pairs`` are matched pairs. A call goes to the nearest of the other station rows, or to each of them
    on a tie. ``newly_far`` counts the calls that come to lie beyond ``far_km``. Each call finds its takers among
    its own two nearest stations, so only sums per pair of stations are shuffled.
    """
    served = pairs.select("Incident_Latitude", "Incident_Longitude", F.col("Feature_ID").alias("closed_id"),
                          F.col("Station_Name").alias("closed_name"), F.col("km").alias("now"))
    sites = stations.select("Feature_ID", "Station_Name", "Station_Latitude", "Station_Longitude")
    near = nearest_lists(served, sites, k=2, point_lat="Incident_Latitude", point_lon="Incident_Longitude",
                         site_lat="Station_Latitude", site_lon="Station_Longitude", cell_km=cell_km)
    others = near.withColumn("near", F.filter("near", lambda s: s["site"]["Feature_ID"] != F.col("closed_id")))
    taken = others.withColumn("after", F.array_min("near.far")).withColumn(
        "taker", F.explode(F.filter("near", lambda s: s["far"] == F.col("after"))))
    return taken.groupBy("closed_id", "closed_name", F.col("taker.site.Feature_ID").alias("taker_id"),
                         F.col("taker.site.Station_Name").alias("taker_name")).agg(
        F.count(F.lit(1)).alias("calls"), F.avg("now").alias("km_now"), F.avg("after").alias("km_after"),
        F.sum(F.when((F.col("now") <= far_km) & (F.col("after") > far_km), 1).otherwise(0)).alias("newly_far"))


def nearest_facility_by_category(calls: DataFrame, facility_map: DataFrame,
                                 categories=("Hospitals", "Police Precincts", "Fire Stations"),
                                 cell_km: float = DEFAULT_CELL_KM) -> DataFrame:
    """For each call location and category, the facilities at the category's least distance."""
    fac = (facility_map.filter(F.col("city_feature").isin(list(categories)))
           .filter(F.col("common_name").isNotNull())
           .select(F.col("city_feature").alias("category"), "feature_id",
                   F.col("common_name").alias("facility_name"),
                   F.col("latitude").alias("_flat"), F.col("longitude").alias("_flon")))
    pairs = candidate_pairs(call_locations(calls), fac, k=1,
                            point_lat="Incident_Latitude", point_lon="Incident_Longitude",
                            site_lat="_flat", site_lon="_flon", cell_km=cell_km,
                            group_col="category", cell_source=calls)
    return _location_out(pairs.select(*LOCATION_KEYS, "category", "feature_id", "facility_name", "km"))


def calls_within_radius_per_station(calls: DataFrame, stations: DataFrame,
                                    radius_km: float = 1.0) -> DataFrame:
    """Clean call rows within ``radius_km`` of each station row (0 when none).

    Calls are first reduced to one row per exact point with its row count,
    so a point holding a large share of all rows is one row in the join.
    """
    points = calls.groupBy("Incident_Latitude", "Incident_Longitude").agg(
        F.count(F.lit(1)).alias("_rows"))
    sites = stations.select("Feature_ID", "Station_Name", "Station_Latitude", "Station_Longitude")
    near = within_radius_pairs(points, sites, radius_km,
                               point_lat="Incident_Latitude", point_lon="Incident_Longitude",
                               site_lat="Station_Latitude", site_lon="Station_Longitude")
    per = near.groupBy("Feature_ID").agg(F.sum("_rows").cast("long").alias("calls_within"))
    return (sites.join(per, "Feature_ID", "left")
            .select(F.col("Feature_ID").alias("feature_id"), F.col("Station_Name").alias("station_name"),
                    F.coalesce(F.col("calls_within"), F.lit(0)).cast("long").alias("calls_within")))


def station_nearest_neighbour(stations: DataFrame, cell_km: float = DEFAULT_CELL_KM) -> DataFrame:
    """Each station's nearest other station rows (different Feature_ID), ties included.

    The search asks for the two nearest rows: one may be the station itself,
    so the nearest other row is always among the candidates.
    """
    points = stations.select(F.col("Feature_ID").alias("feature_id"),
                             F.col("Station_Latitude").alias("_plat"),
                             F.col("Station_Longitude").alias("_plon"))
    sites = stations.select(F.col("Feature_ID").alias("neighbour_id"),
                            F.col("Station_Name").alias("neighbour_name"),
                            "Station_Latitude", "Station_Longitude")
    pairs = candidate_pairs(points, sites, k=2, point_lat="_plat", point_lon="_plon",
                            site_lat="Station_Latitude", site_lon="Station_Longitude",
                            cell_km=cell_km)
    others = pairs.filter(F.col("neighbour_id") != F.col("feature_id"))
    w = Window.partitionBy("feature_id")
    best = others.withColumn("_m", F.min("km").over(w)).filter(F.col("km") == F.col("_m"))
    return best.select("feature_id", "neighbour_id", "neighbour_name", "km")


def station_pair_distances(stations: DataFrame) -> DataFrame:
    """Distance between every unordered pair of distinct station rows.

    The output itself has one row per pair, so the work is quadratic in the
    station table by definition; the join is a broadcast of that bounded
    table with the ``a < b`` condition.
    """
    a = stations.select(F.col("Feature_ID").alias("feature_id_a"),
                        F.col("Station_Latitude").alias("_alat"), F.col("Station_Longitude").alias("_alon"))
    b = stations.select(F.col("Feature_ID").alias("feature_id_b"),
                        F.col("Station_Latitude").alias("_blat"), F.col("Station_Longitude").alias("_blon"))
    pairs = a.join(F.broadcast(b), F.col("feature_id_a") < F.col("feature_id_b"))
    return pairs.select("feature_id_a", "feature_id_b",
                        haversine_km("_alat", "_alon", "_blat", "_blon").alias("km"))


def coverage_gaps(density: DataFrame, stations: DataFrame, km: float) -> DataFrame:
    """Grid cells whose centre is farther than ``km`` from every station, with their calls and share of calls."""
    centres = density.select("cell_lat", "cell_lon", "calls", ((F.col("cell_lat") + 0.5) * 0.01).alias("centre_lat"),
                             ((F.col("cell_lon") + 0.5) * 0.01).alias("centre_lon"))
    sites = stations.select("Station_Latitude", "Station_Longitude")
    nearest = (candidate_pairs(centres, sites, point_lat="centre_lat", point_lon="centre_lon",
                               site_lat="Station_Latitude", site_lon="Station_Longitude", km_col="km")
               .groupBy("cell_lat", "cell_lon").agg(F.min("km").alias("nearest_km")))
    total = density.agg(F.sum("calls")).first()[0]
    return (centres.join(nearest, ["cell_lat", "cell_lon"], "left")
            .filter(F.col("nearest_km").isNull() | (F.col("nearest_km") > km))
            .select("cell_lat", "cell_lon", "nearest_km", "calls", (F.col("calls") / F.lit(total)).alias("call_share")))
