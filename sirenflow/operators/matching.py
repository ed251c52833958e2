"""Assignment of clean calls to their nearest station.

For each incident number, ``m`` is the least distance over all of its clean
rows and all stations. Every (call row, station) pair at distance ``m`` is
a match: equidistant stations all match, exact repeated rows each match,
and of two rows of one incident at different points only the one nearer to
its station stays. No stations gives no matches.

The grid search in ``nearest`` gives each call row its own nearest stations
after looking at a few of them; the per-incident
minimum is one window over a shuffle by incident number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sirenflow.operators.nearest import DEFAULT_CELL_KM, candidate_pairs
from sirenflow.session import stored

# Stations, of a few hundred bytes each, that are sent to every executor rather than shuffling their matches.
SENT_WHOLE = 200_000

# Columns of a match row.
MATCH_COLUMNS = ("IncidentNumber", "Station_Name", "Type", "Month", "Year")


def station_candidates(calls: DataFrame, stations: DataFrame, k: int = 1,
                       cell_km: float = DEFAULT_CELL_KM,
                       cell_source: DataFrame | None = None) -> DataFrame:
    """Clean call rows joined with their k nearest stations, ties included.

    ``cell_source`` may hold the raw locations (``Incident_Latitude``,
    ``Incident_Longitude``) of a superset of the calls, read more cheaply.
    """
    return candidate_pairs(
        calls, stations, k=k,
        point_lat="Incident_Latitude", point_lon="Incident_Longitude",
        site_lat="Station_Latitude", site_lon="Station_Longitude",
        cell_km=cell_km, cell_source=cell_source,
    )


def matched_pairs(calls: DataFrame, stations: DataFrame, key: str = "IncidentNumber",
                  cell_km: float = DEFAULT_CELL_KM, cell_source: DataFrame | None = None) -> DataFrame:
    """Every (clean call row, station) pair at its incident's least distance.

    The result carries all call columns, all station columns and ``km``. Station
    columns join the matches at the end, so their texts aren't shuffled with the calls.
    """
    numbered = stored(stations.withColumn("_site", F.monotonically_increasing_id()), "numbered-stations")
    pairs = station_candidates(calls.filter(F.col(key).isNotNull()),
                               numbered.select("_site", "Station_Latitude", "Station_Longitude"), cell_km=cell_km,
                               cell_source=cell_source).drop("Station_Latitude", "Station_Longitude")
    least = F.min("km").over(Window.partitionBy(key))
    matched = pairs.withColumn("_m", least).filter(F.col("km") == F.col("_m")).withColumnRenamed("km", "_km")
    known = F.broadcast(numbered) if numbered.count() <= SENT_WHOLE else numbered
    return matched.join(known, "_site").withColumn("km", F.col("_km")).drop("_site", "_m", "_km")


def row_matched_pairs(calls: DataFrame, stations: DataFrame, row_id: str,
                      cell_km: float = DEFAULT_CELL_KM) -> DataFrame:
    """Every (call row, station) pair at that row's own least distance.

    ``row_id`` identifies a row; the minimum is per row, not per incident.
    """
    pairs = station_candidates(calls, stations, cell_km=cell_km)
    least = F.min("km").over(Window.partitionBy(row_id))
    return pairs.withColumn("_m", least).filter(F.col("km") == F.col("_m")).drop("_m")


def matches(pairs: DataFrame) -> DataFrame:
    """The five match columns of matched pairs."""
    return pairs.select(*MATCH_COLUMNS)


def min_distance_per_incident(calls: DataFrame, stations: DataFrame,
                              key: str = "IncidentNumber",
                              cell_km: float = DEFAULT_CELL_KM,
                              cell_source: DataFrame | None = None) -> DataFrame:
    """Least call-to-station distance of each incident number (``MinDist``)."""
    pairs = station_candidates(calls.filter(F.col(key).isNotNull()), stations.select("Station_Latitude", "Station_Longitude"),
                               cell_km=cell_km, cell_source=cell_source)
    return pairs.groupBy(key).agg(F.min("km").alias("MinDist"))
