"""Choosing sites for new stations, one after another, where most calls are out of reach.

This is greedy maximum coverage. A site's gain, the uncovered calls within its reach,
only falls as others are chosen, so an older gain is an upper bound. Each step
therefore counts anew only the few sites whose bound could still win, and leaves the
others as they are. Calls are summed by point first, which also folds a busy hub into one
row, and stay on the executors; the driver sees the ids and gains of counted sites.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.geo import haversine_km
from sirenflow.operators.nearest import within_radius_pairs
from sirenflow.session import stored

# Sites whose gains are fetched or counted in one pass.
PAGE = 32
SITES = "step int, feature_id bigint, newly_covered bigint, uncovered_left bigint"


def uncovered_points(calls: DataFrame, stations: DataFrame, radius_km: float) -> DataFrame:
    """Columns lat, lon and calls of the points that no station reaches."""
    points = stored(calls.groupBy(F.col("Incident_Latitude").alias("lat"), F.col("Incident_Longitude").alias("lon"))
                    .agg(F.count(F.lit(1)).alias("calls")), "call-points")
    near = within_radius_pairs(points, stations.select("Station_Latitude", "Station_Longitude").distinct(), radius_km, point_lat="lat",
                               point_lon="lon", site_lat="Station_Latitude", site_lon="Station_Longitude")
    return points.join(near.select("lat", "lon").distinct(), ["lat", "lon"], "left_anti")


def choose_sites(calls: DataFrame, stations: DataFrame, candidates: DataFrame, sites: int = 10, radius_km: float = 5.0) -> DataFrame:
    """The chosen sites in order, with the calls each adds and those still uncovered afterwards.

    ``candidates`` has feature_id, latitude and longitude. Of equal gains, the least feature_id wins. There are
    fewer rows when no candidate covers any further call.
    """
    spark = calls.sparkSession
    points = stored(uncovered_points(calls, stations, radius_km), "uncovered-points")
    left = points.agg(F.coalesce(F.sum("calls"), F.lit(0))).first()[0]
    reach = within_radius_pairs(points, candidates.select("feature_id", "latitude", "longitude"), radius_km, point_lat="lat",
                                point_lon="lon", site_lat="latitude", site_lon="longitude")
    # Sorted by site, so that counting a few sites reads little.
    reach = stored(reach.drop("km").repartitionByRange("feature_id").sortWithinPartitions("feature_id"), "site-reach")
    first_gains = stored(reach.groupBy("feature_id", "latitude", "longitude").agg(F.sum("calls").alias("gain")), "site-gains")

    chosen: list[tuple[float, float]] = []
    rows: list[tuple[int, int, int, int]] = []
    bounds: dict[int, tuple[int, float, float]] = {}  # gain when last counted, latitude, longitude
    last: tuple[int, int] | None = None  # gain and id of the last site fetched; None once all are

    def fetch() -> tuple[int, int] | None:
        """Take the next page of sites in order of their first gain."""
        rest = first_gains
        if last is not None:
            rest = rest.filter((F.col("gain") < last[0]) | ((F.col("gain") == last[0]) & (F.col("feature_id") > last[1])))
        page = rest.orderBy(F.desc("gain"), "feature_id").limit(PAGE).collect()
        bounds.update({r.feature_id: (r.gain, r.latitude, r.longitude) for r in page})
        return (page[-1].gain, page[-1].feature_id) if len(page) == PAGE else None

    last = fetch()
    more = last is not None
    while len(rows) < sites and bounds:
        fresh = set(bounds) if not chosen else set()
        while True:
            order = sorted(bounds, key=lambda i: (-bounds[i][0], i))
            if more and bounds[order[0]][0] <= last[0]:
                last, more = (found := fetch()) or last, found is not None
                fresh |= set(bounds) if not chosen else set()
                continue
            if order[0] in fresh:
                break
            stale = [i for i in order if i not in fresh][:PAGE]
            open_calls = reach.filter(F.col("feature_id").isin(stale))
            for lat, lon in chosen:
                open_calls = open_calls.filter(haversine_km("lat", "lon", F.lit(lat), F.lit(lon)) > radius_km)
            gains = dict(map(tuple, open_calls.groupBy("feature_id").agg(F.sum("calls")).collect()))
            bounds.update({i: (gains.get(i, 0), *bounds[i][1:]) for i in stale})
            fresh.update(stale)
        gain, lat, lon = bounds.pop(order[0])
        if gain == 0:
            break
        left -= gain
        chosen.append((lat, lon))
        rows.append((len(rows) + 1, order[0], gain, left))
    return spark.createDataFrame(rows, SITES)
