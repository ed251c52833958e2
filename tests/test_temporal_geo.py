"""Date parsing, calendar fields and distances on hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenflow.functions.geo import haversine_km
from sirenflow.operators import cleaning, coverage, matching, nearest

DATES = [
    ("11/09/2011 11:33:00 PM +0000", (9, 11, 2011, 45, 3, 0, 23)),
    ("11/09/2011 12:05:00 AM +0000", (9, 11, 2011, 45, 3, 0, 0)),
    ("11/12/2011 12:00:00 PM +0000", (12, 11, 2011, 45, 6, 1, 12)),
    ("12/31/2011 08:00:00 PM -0800", (1, 1, 2012, 52, 7, 1, 4)),
    ("1/9/2011 1:33:00 PM +0000", (9, 1, 2011, 1, 7, 1, 13)),
    ("2016-01-01T00:30:00 +00:00", (1, 1, 2016, 53, 5, 0, 0)),
    ("2014-12-29T10:00:00 +0000", (29, 12, 2014, 1, 1, 0, 10)),
    ("2016-02-29T23:00:00 -0800", (1, 3, 2016, 9, 2, 0, 7)),
    ("2016-01-01T00:30:00 Z", (1, 1, 2016, 53, 5, 0, 0)),
]
UNREADABLE = [None, "", "garbage", "n/a", "02/30/2011 11:33:00 PM +0000",
              "11/09/2011 11:33:00 PM +0000 x", "2016-01-01T00:30:00+0000", "0:05:00 AM",
              "11/09/2011 0:05:00 AM +0000", "2016-01-01T24:00:00 +0000", "11/09/2011 11:33:00 pm +0000"]


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_fields_do_not_depend_on_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = [t for t, _ in DATES] + UNREADABLE
        raw = spark.createDataFrame([(f"F{i:09d}", t) for i, t in enumerate(texts)],
                                    "incident_number string, datetime string")
        out = {r["datetime"]: r for r in cleaning.parse_call_datetimes(raw).collect()}
        for text, want in DATES:
            r = out[text]
            assert (r.Day, r.Month, r.Year, r.WeekNum, r.WeekDay, r.Weekend, r.HourOfDay) == want, text
        for text in UNREADABLE:
            r = [x for x in out.values() if x["datetime"] == text][0]
            assert r.event_time is None and r.Day is None and r.Weekend is None, text
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_slash_marker_wins_over_dash(spark):
    raw = spark.createDataFrame([("F1", "12/31/2011 08:00:00 PM -0800")], "incident_number string, datetime string")
    r = cleaning.parse_call_datetimes(raw).first()
    assert r.event_time is not None and r.Year == 2012


DISTANCES = [
    (36.12, -86.67, 33.94, -118.40, 2887.259951),
    (0.0, 179.5, 0.0, -179.5, 111.226343),
    (0.0, 0.0, 0.0, 180.0, 20020.741663),
    (1.0, 1.0, 1.0, 1.0, 0.0),
]


def test_haversine_fixture_values(spark):
    df = spark.createDataFrame(DISTANCES, "a double, b double, c double, d double, km double")
    for r in df.select(haversine_km("a", "b", "c", "d").alias("got"), "km").collect():
        assert abs(r.got - r.km) < 1e-5
    nulls = spark.createDataFrame([(None, 1.0, 1.0, 1.0)], "a double, b double, c double, d double")
    assert nulls.select(haversine_km("a", "b", "c", "d")).first()[0] is None


def _np_km(lat1, lon1, lat2, lon2):
    p1, p2 = np.radians(lat1), np.radians(lat2)
    a = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin((np.radians(lon2) - np.radians(lon1)) / 2) ** 2
    return 2 * 6372.8 * np.arcsin(np.sqrt(np.minimum(a, 1.0)))


def _stations_df(spark, rows):
    return spark.createDataFrame(
        [(i, "Fire Stations", name, "addr", "site", lat, lon, "loc") for i, (name, lat, lon) in enumerate(rows)],
        "Feature_ID long, City_Feature string, Station_Name string, Address string, Website string, "
        "Station_Latitude double, Station_Longitude double, Location string")


def _calls_df(spark, rows):
    return spark.createDataFrame(
        [("Medical Aid", lat, lon, key, 1, 1, 2020, 1, 3, 0, 12) for key, lat, lon in rows],
        "Type string, Incident_Latitude double, Incident_Longitude double, IncidentNumber string, Day int, "
        "Month int, Year int, WeekNum int, WeekDay int, Weekend int, HourOfDay int")


def test_ties_and_duplicates(spark):
    stations = _stations_df(spark, [("West", 0.0, -1.0), ("East", 0.0, 1.0), ("Far", 10.0, 10.0)])
    calls = _calls_df(spark, [("plain", 0.0, 0.9), ("tie", 0.0, 0.0), ("dup_same", 0.0, -0.9),
                              ("dup_same", 0.0, -0.9), ("dup_moved", 0.0, 0.9), ("dup_moved", 9.0, 9.0),
                              ("on_site", 10.0, 10.0)])
    got = sorted((r.IncidentNumber, r.Station_Name, round(r.km, 6))
                 for r in matching.matched_pairs(calls, stations).collect())
    assert got == sorted([("plain", "East", 11.122634), ("tie", "East", 111.226343), ("tie", "West", 111.226343),
                          ("dup_same", "West", 11.122634), ("dup_same", "West", 11.122634),
                          ("dup_moved", "East", 11.122634), ("on_site", "Far", 0.0)])
    none = _stations_df(spark, [("x", 0.0, 0.0)]).limit(0)
    assert matching.matched_pairs(calls, none).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_grid_search_equals_brute_force_anywhere_on_earth(spark, seed):
    rng = np.random.default_rng(seed)
    st = [(f"s{i}", float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for i in range(40)]
    st += [("pole_n", 89.9, 0.0), ("pole_s", -89.95, 120.0), ("dateline_w", 10.0, 179.99),
           ("dateline_e", 10.0, -179.99), ("twin_a", 46.0, -122.5), ("twin_b", 46.0, -122.5)]
    pts = [(f"c{i}", float(rng.uniform(-90, 90)), float(rng.uniform(-180, 180))) for i in range(300)]
    # Odd rows: near the poles, across the date line, swapped and zero coordinates.
    pts += [("odd1", 89.99, 45.0), ("odd2", -89.99, -45.0), ("odd3", 10.0, 180.0), ("odd4", 10.0, -180.0),
            ("odd5", -122.5, 46.0), ("odd6", 0.0, 0.0), ("odd7", 46.0, -122.5)]
    stations, calls = _stations_df(spark, st), _calls_df(spark, pts)
    for k in (1, 3):
        got = coverage.k_nearest_stations(calls, stations, k=k).collect()
        got_set = sorted((r.incident_number, r.feature_id, r.rank) for r in got)
        want = []
        lat = np.array([s[1] for s in st]); lon = np.array([s[2] for s in st])
        for key, plat, plon in pts:
            d = _np_km(plat, plon, lat, lon)
            ranks = np.array([1 + int((d < x).sum()) for x in d])
            want += [(key, i, int(ranks[i])) for i in range(len(st)) if ranks[i] <= k]
        assert got_set == sorted(want)


def test_within_radius_equals_brute_force(spark):
    st = [("a", 46.0, -122.5), ("b", 46.005, -122.5), ("c", 10.0, 10.0), ("d", 89.999, 0.0)]
    pts = [("x", 46.0, -122.5), ("x", 46.0, -122.5), ("y", 46.009, -122.5), ("y2", 46.0089, -122.5),
           ("z", 46.0, -122.48), ("w", 10.0, 10.0095), ("p", 89.999, 179.0), ("q", 0.0, 0.0)]
    out = {r.feature_id: r.calls_within
           for r in coverage.calls_within_radius_per_station(_calls_df(spark, pts), _stations_df(spark, st), 1.0).collect()}
    want = {i: int(sum(_np_km(p[1], p[2], s[1], s[2]) <= 1.0 for p in pts)) for i, s in enumerate(st)}
    assert out == want


def test_calls_of_a_busy_point_are_split_between_tasks(spark):
    rng = np.random.default_rng(3)
    st = [(f"s{i}", float(rng.uniform(45, 46)), float(rng.uniform(-123, -122))) for i in range(20)]
    lat, lon = np.array([s[1] for s in st]), np.array([s[2] for s in st])
    places = [(float(rng.uniform(45, 46)), float(rng.uniform(-123, -122))) for _ in range(200)]
    nearest = [st[int(np.argmin(_np_km(a, b, lat, lon)))][0] for a, b in places]
    places = spark.createDataFrame([(i, *p) for i, p in enumerate(places)], "place int, Incident_Latitude double, Incident_Longitude double")
    # A third of the calls come from place 0.
    calls = spark.range(0, 60_000, 1, 8).selectExpr("id", "cast(if(id % 3 = 0, 0, id % 200) as int) place").join(F.broadcast(places), "place")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        pairs = matching.station_candidates(calls, _stations_df(spark, st)).withColumn("task", F.spark_partition_id())
        busy = pairs.filter("place = 0").groupBy("task").agg(F.countDistinct("id").alias("n")).collect()
        found = pairs.groupBy("id", "place").agg(F.min_by("Station_Name", "km").alias("name")).groupBy("place", "name").count().collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sum(r.n for r in busy) >= 20_000 and max(r.n for r in busy) < 10_000
    assert sum(r["count"] for r in found) == 60_000
    assert all(r.name == nearest[r.place] for r in found)


def test_dense_stations_give_no_further_pairs(spark):
    rng = np.random.default_rng(5)
    st = [(f"s{i}", float(rng.uniform(46.0, 46.05)), float(rng.uniform(-122.55, -122.5))) for i in range(500)]
    pts = [(f"c{i}", float(rng.uniform(46.0, 46.05)), float(rng.uniform(-122.55, -122.5))) for i in range(300)]
    pts += [("swapped", -122.5, 46.0), ("zero", 0.0, 0.0)]
    stations, calls = _stations_df(spark, st), _calls_df(spark, pts)
    lat, lon = np.array([s[1] for s in st]), np.array([s[2] for s in st])
    got = sorted((r.IncidentNumber, r.Feature_ID) for r in matching.station_candidates(calls, stations).collect())
    assert got == sorted((key, int(np.argmin(_np_km(a, b, lat, lon)))) for key, a, b in pts)
    assert nearest.fitting_cell_km(stations, "Station_Latitude", "Station_Longitude") < nearest.DEFAULT_CELL_KM
