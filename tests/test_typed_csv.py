"""Types found from whole CSV files, and facility files with columns that no schema names."""

from __future__ import annotations

import math

from sirenflow.operators.cleaning import load_fire_stations
from sirenflow.plans.jobs import read_facility_csv


def test_facilities_keep_further_columns_and_drop_rows_with_gaps_in_them(spark, tmp_path):
    # Made-up stations; the second has no crew size, the third a malformed latitude.
    (tmp_path / "in.csv").write_text(
        " Crew Size ,Common Name,Feature ID,City Feature,Address,Website,Latitude,Longitude,Location\n"
        "4,Station 1,1,Fire Stations,1.50,w,47.5,-122.3,p\n,Station 2,2,Fire Stations,a,w,47.5,-122.3,p\n"
        "5,Station 3,3,Fire Stations,a,w,north,-122.3,p\n6,Clinic,4,Hospitals,a,w,47.5,-122.3,p\n")
    got = load_fire_stations(read_facility_csv(spark, str(tmp_path / "in.csv")))
    assert got.dtypes[:3] == [("Crew_Size", "bigint"), ("Station_Name", "string"), ("Feature_ID", "bigint")]
    assert [tuple(r) for r in got.collect()] == [(4, "Station 1", 1, "Fire Stations", "1.50", "w", 47.5, -122.3, "p")]
