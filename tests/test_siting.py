"""New sites equal a greedy choice that counts every call for every candidate at each step."""

from __future__ import annotations

import math

import pytest
from table_helpers import sf_dir

from sirenflow.operators import siting
from sirenflow.plans import batch
from sirenflow.sources import tables


def km(a, b, c, d):
    a, b, c, d = map(math.radians, (a, b, c, d))
    x = math.sin((c - a) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((d - b) / 2) ** 2
    return 2 * 6372.8 * math.asin(math.sqrt(min(1.0, x)))


def brute(calls, stations, candidates, sites, radius):
    left = [c for c in calls if all(km(*c, *s) > radius for s in stations)]
    candidates, rows = sorted(candidates), []
    while len(rows) < sites:
        gains = [(sum(km(*c, *at) <= radius for c in left), -i, at) for i, *at in candidates]
        best = max(gains, default=(0, 0, None))
        if not best[0]:
            break
        left = [c for c in left if km(*c, *best[2]) > radius]
        rows.append((len(rows) + 1, -best[1], best[0], len(left)))
    return rows


@pytest.mark.parametrize("page", [2, 32])
def test_sites_equal_brute_force_with_ties(spark, monkeypatch, page):
    monkeypatch.setattr(siting, "PAGE", page)
    # Made-up calls on a lattice, one busy point, and candidates that tie.
    calls = [(46.0 + i % 13 * 0.03, -123.0 + i % 7 * 0.05) for i in range(120)] + [(46.5, -122.5)] * 40
    stations = [(46.0, -123.0), (46.0, -123.0)]
    candidates = [(100 - i, 46.0 + i % 9 * 0.04, -123.0 + i % 5 * 0.07) for i in range(40)] + [(7, 46.5, -122.5), (3, 46.5, -122.5)]
    got = siting.choose_sites(spark.createDataFrame(calls, "Incident_Latitude double, Incident_Longitude double"),
                              spark.createDataFrame(stations, "Station_Latitude double, Station_Longitude double"),
                              spark.createDataFrame(candidates, "feature_id bigint, latitude double, longitude double"), 12)
    assert list(map(tuple, got.collect())) == brute(calls, stations, candidates, 12, 5.0)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_new_station_sites_over_tables(spark, name):
    folder = sf_dir(name)
    calls = [(r.Incident_Latitude, r.Incident_Longitude) for r in batch.clean_calls(spark, folder).collect()]
    stations = [(r.Station_Latitude, r.Station_Longitude) for r in batch.load_fire_stations(spark, folder).collect()]
    rows = {r.feature_id: r for r in tables.read_city_features(spark, folder).collect()}
    usable = [(r.feature_id, r.latitude, r.longitude) for r in rows.values()
              if r.latitude is not None and r.longitude is not None and not math.isnan(r.latitude + r.longitude)
              and r.city_feature.strip(" ").lower() not in ("fire stations", "fire station")]
    got = [tuple(r) for r in batch.new_station_sites(spark, folder).orderBy("step").collect()]
    assert got == [(s, i, rows[i].city_feature, rows[i].common_name, *n) for s, i, *n in brute(calls, stations, usable, 10, 5.0)]


def test_no_calls_and_no_candidates_give_no_sites(spark):
    none = spark.createDataFrame([], "Incident_Latitude double, Incident_Longitude double")
    stations = spark.createDataFrame([], "Station_Latitude double, Station_Longitude double")
    candidates = spark.createDataFrame([(1, 46.0, -123.0)], "feature_id bigint, latitude double, longitude double")
    assert siting.choose_sites(none, stations, candidates).count() == 0
    calls = spark.createDataFrame([(46.0, -123.0)], none.schema)
    assert siting.choose_sites(calls, stations, candidates.limit(0)).count() == 0
