"""Searches over all calls shuffle and parse no more than they need."""

from __future__ import annotations

from table_helpers import sf_dir

from sirenflow.operators import coverage, nearest
from sirenflow.plans import batch


def test_stations_are_ranked_without_a_window(spark, capsys):
    # Made-up calls and stations, two of them at one point.
    calls = spark.createDataFrame([("F1", 46.0, -122.0), ("F1", 46.0, -122.0), ("F2", 46.3, -122.0)],
                                  "IncidentNumber string, Incident_Latitude double, Incident_Longitude double")
    stations = spark.createDataFrame([(1, "A", 46.1, -122.0), (2, "B", 46.1, -122.0), (3, "C", 46.4, -122.0)],
                                     "Feature_ID bigint, Station_Name string, Station_Latitude double, Station_Longitude double")
    ranked = coverage.k_nearest_stations(calls, stations, k=2)
    got = sorted((r.incident_number, r.feature_id, r["rank"]) for r in ranked.collect())
    assert got == [("F1", 1, 1), ("F1", 2, 1), ("F2", 1, 2), ("F2", 2, 2), ("F2", 3, 1)]
    ranked.explain()
    assert "Window" not in capsys.readouterr().out


def test_occupied_cells_come_from_raw_points(spark, monkeypatch, capsys):
    plans, store = {}, nearest.stored

    def kept(df, purpose):
        df.explain()
        plans[purpose] = capsys.readouterr().out
        return store(df, purpose)

    monkeypatch.setattr(nearest, "stored", kept)
    batch.station_peak_concurrency(spark, sf_dir("sf0.001"))
    assert "latitude" in plans["point-cells"] and "datetime" not in plans["point-cells"]
