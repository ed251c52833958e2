"""Who takes over a closed station's calls is settled in each call's own row."""

from __future__ import annotations

import re

from sirenflow.operators.coverage import closure_impact


def test_calls_are_not_shuffled_and_ties_count_for_each_taker(spark, capsys):
    stations = spark.createDataFrame(
        [(1, "A", 46.0, -122.0), (2, "B", 46.0, -122.1), (3, "C", 46.0, -121.9), (4, "A", 47.0, -122.0)],
        "Feature_ID bigint, Station_Name string, Station_Latitude double, Station_Longitude double")
    # Made-up matched calls: three at station 1, as far from 2 as from 3, and one at station 4.
    pairs = spark.createDataFrame([(46.0, -122.0, 1, "A", 0.0)] * 3 + [(47.0, -122.0, 4, "A", 0.0)],
                                  "Incident_Latitude double, Incident_Longitude double, Feature_ID bigint, Station_Name string, km double")
    impact = closure_impact(pairs, stations)
    got = {(r.closed_id, r.taker_id): (r.calls, round(r.km_now), round(r.km_after), r.newly_far) for r in impact.collect()}
    assert got == {(1, 2): (3, 0, 8, 3), (1, 3): (3, 0, 8, 3), (4, 1): (1, 0, 111, 1)}
    impact.explain()
    shuffles = re.findall(r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out)
    assert set(shuffles) == {"closed_id"}
