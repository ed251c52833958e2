"""Dispatch equals one replay of all incidents in order that looks at every station."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from table_helpers import sf_dir
from test_siting import km
from sirenflow.plans import batch

START = datetime(2023, 12, 31, 20, tzinfo=timezone.utc)
INCIDENTS = "incident_number string, event_time timestamp, latitude double, longitude double"
STATIONS = "Feature_ID bigint, Station_Latitude double, Station_Longitude double"


def replay(incidents, stations, busy=timedelta(hours=1)):
    free, rows = {}, {}
    for number, at, lat, lon in sorted(incidents, key=lambda r: (r[1], r[0])):
        order = sorted((round(km(lat, lon, *place), 9), i) for i, *place in stations)
        sent = next(((i, d) for d, i in order if free.get(i, at) <= at), (None, None))
        free[sent[0]] = at + busy
        rows[number] = (order[0][1] if order else None, sent[0], sent[1])
    return rows


def check(got, want):
    got = {r.incident_number: r for r in got.collect()}
    assert got.keys() == want.keys()
    for number, (nearest, sent, distance) in want.items():
        r = got[number]
        assert (r.nearest_id, r.sent_id) == (nearest, sent)
        assert r.sent_km is None if distance is None else math.isclose(r.sent_km, distance, abs_tol=1e-6)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_dispatch_over_tables(spark, name):
    folder = sf_dir(name)
    newest = {}
    for r in batch.clean_calls_with(spark, folder, "feed_time", "event_time", "address", "report_location").collect():
        row = tuple((v is not None, v) for v in (r.address, r.Type)), r.Incident_Latitude, r.Incident_Longitude
        known = newest.get(r.IncidentNumber)
        if known is None or r.feed_time > known[0] or r.feed_time == known[0] and row < known[1]:
            newest[r.IncidentNumber] = (r.feed_time, row, r.event_time, r.Incident_Latitude, r.Incident_Longitude)
    incidents = [(number, *r[2:]) for number, r in newest.items()]
    stations = [(r.Feature_ID, r.Station_Latitude, r.Station_Longitude) for r in batch.load_fire_stations(spark, folder).collect()]
    check(batch.dispatch_with_busy_stations(spark, folder), replay(incidents, stations))
