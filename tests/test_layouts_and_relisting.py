"""Date layouts found and given, and facilities listed twice."""

from __future__ import annotations

import datetime as dt
import math
import zoneinfo

import pytest
from table_helpers import sf_dir

from sirenflow.operators import cleaning, feed_quality, relisting
from sirenflow.plans import batch
from sirenflow.sources import tables


def test_order_of_day_and_month(spark):
    # Made-up date texts.
    texts = ["1/19/2015", "3/4/2015", "19.1.2015", "3.4.2015", "2015-01-02", "13|14|2000", "2015 2016 12", "1-2", "", "3.4.99 x", "5.6.2001 y", None]
    got = {r.layout: (r.rows, r.date_order) for r in feed_quality.datetime_layouts(spark.createDataFrame([(t,) for t in texts], "datetime string")).collect()}
    assert got == {"9/9/9": (2, "month_day"), "9.9.9": (2, "day_month"), "9-9-9": (1, "unclear"), "9|9|9": (1, "neither"),
                   "9 9 9": (1, None), "9-9": (1, None), "": (1, None), "9.9.9 A": (2, None)}


def test_given_layouts_and_zone(spark):
    layouts = ((".", "dd.MM.yyyy HH:mm:ss XX"), ("/", "yyyy/MM/dd hh:mm:ss a XX"))
    cases = {"08.03.2015 09:59:59 +0000": dt.datetime(2015, 3, 8, 9, 59, 59), "08.03.2015 10:00:00 +0000": dt.datetime(2015, 3, 8, 10),
             "2016/01/01 12:30:00 AM +0000": dt.datetime(2016, 1, 1, 0, 30), "2016/01/01 00:30:00. +0000": None,
             "30.02.2015 10:00:00 +0000": None, "20150308 100000 +0000": None, "": None}
    df = cleaning.datetimes_by_layout(spark.createDataFrame([(t,) for t in [*cases, None]], "text string"), layouts, "America/Los_Angeles")
    for r in df.collect():
        utc = cases.get(r.text)
        local = utc and utc.replace(tzinfo=dt.UTC).astimezone(zoneinfo.ZoneInfo("America/Los_Angeles"))
        want = local and (local.day, local.month, local.year, local.isocalendar()[1], local.isoweekday(), int(local.isoweekday() > 5), local.hour)
        assert tuple(r)[2:] == (want or (None,) * 7) and (r.event_time is None) == (utc is None)


def brute_pairs(rows, similarity=0.8, km=0.2):
    def pieces(name):
        name = " ".join(name.split()).casefold()
        return {name[i:i + 3] for i in range(len(name) - 2)} or {name}

    def distance(a, b):
        p, q = math.radians(a.latitude), math.radians(b.latitude)
        x = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b.longitude - a.longitude) / 2) ** 2
        return 2 * 6372.8 * math.asin(math.sqrt(min(1.0, x)))

    usable = [(r, pieces(r.common_name)) for r in rows if None not in (r.common_name, r.latitude, r.longitude)
              and not math.isnan(r.latitude + r.longitude)]
    return {(a.feature_id, b.feature_id): (len(p & q) / len(p | q), distance(a, b)) for a, p in usable for b, q in usable
            if a.feature_id < b.feature_id and len(p & q) >= similarity * len(p | q) and distance(a, b) <= km}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_relisted_pairs_equal_all_pairs(spark, name):
    want = brute_pairs(set(tables.read_city_features(spark, sf_dir(name)).collect()))
    got = batch.relisted_facilities(spark, sf_dir(name)).collect()
    assert {(r.feature_id, r.other_id) for r in got} == want.keys() and len(got) == len(want)
    assert all(abs(r.similarity - want[r.feature_id, r.other_id][0]) < 1e-12 and abs(r.km - want[r.feature_id, r.other_id][1]) < 1e-6 for r in got)


def test_short_names_and_cell_edges(spark):
    # Made-up facilities: names under three characters, and points on both sides of cell borders.
    rows = [(i, n, 46.0 + i * 0.0015, -123.0) for i, n in enumerate(["Ab", "ab ", "", "  ", "Fire Station 12", "fire  station 12", "Straße 1", "STRASSE 1"] * 4)]
    df = spark.createDataFrame([*rows, (99, None, 46.0, -123.0)], "feature_id bigint, common_name string, latitude double, longitude double")
    got = {(r.feature_id, r.other_id) for r in relisting.relisted_pairs(df).collect()}
    assert got == brute_pairs(df.collect()).keys() and got
