"""How points meet the lists of nearby sites, which are shorter for smaller cells."""

from __future__ import annotations

from pyspark.sql import functions as F
from sirenflow.operators import nearest


def test_points_are_shuffled_only_for_long_lists(spark, monkeypatch, capsys):
    points = spark.range(300).select("id", (46 + F.col("id") % 17 * 0.01).alias("lat"), (F.col("id") % 23 * 0.01 - 122).alias("lon"))
    sites = spark.range(40).select(F.col("id").alias("site"), (46 + F.col("id") % 7 * 0.02).alias("slat"), (F.col("id") % 5 * 0.03 - 122).alias("slon"))

    def search():
        pairs = nearest.candidate_pairs(points, sites, point_lat="lat", point_lon="lon", site_lat="slat", site_lon="slon")
        pairs.explain()
        return capsys.readouterr().out, sorted((r.id, r.site, r.km) for r in pairs.collect())

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan, found = search()
        monkeypatch.setattr(nearest, "SENT_WHOLE", 0)
        long_plan, same = search()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in plan and "Exchange hashpartitioning" in long_plan
    assert found == same and len(found) >= 300


def test_crowded_cells_are_halved_and_keep_all_nearest_sites(spark, monkeypatch):
    points = spark.range(600).select("id", (46 + F.col("id") % 29 * 0.0004).alias("lat"), (F.col("id") % 31 * 0.0005 - 122).alias("lon"))
    # Sites 3 and 33 stand at one point, and so do all others 30 apart.
    sites = spark.range(60).select(F.col("id").alias("site"), (46 + F.col("id") % 6 * 0.002).alias("slat"), (F.col("id") % 5 * 0.003 - 122).alias("slon"))
    sides = []
    candidates = nearest.cell_candidates
    monkeypatch.setattr(nearest, "cell_candidates", lambda *a, **b: sides.append(b["cell_km"]) or candidates(*a, **b))

    def search(k):
        pairs = nearest.candidate_pairs(points, sites, k=k, point_lat="lat", point_lon="lon", site_lat="slat", site_lon="slon")
        return sorted((r.id, r.site, r.km) for r in pairs.collect())

    every = points.crossJoin(sites).select("id", "site", nearest.haversine_km("lat", "lon", "slat", "slon").alias("km")).collect()
    for k in (1, 3):
        by_point = {}
        for r in every:
            by_point.setdefault(r.id, []).append((r.km, r.site))
        wanted = sorted((p, site, km) for p, all_ in by_point.items() for km, site in all_ if km <= sorted(all_)[k - 1][0])
        for many in (10 ** 9, 0):
            monkeypatch.setattr(nearest, "MANY_POINTS", many)
            assert search(k) == wanted
    assert sides[1] == sides[0] / 2 and sides[3] == sides[2] / 2
