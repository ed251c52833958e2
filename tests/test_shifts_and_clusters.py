"""Level shifts against all divisions of short series, and clusters against all pairs of calls."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from sirenflow.operators import level_shifts


def all_divisions(calls, weights, penalty):
    """The best division of a short series by trying every one."""
    n, found = len(calls), []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            bounds, cost = [0, *cuts, n], k * penalty
            for a, b in zip(bounds, bounds[1:]):
                c, w = sum(calls[a:b]), sum(weights[a:b])
                cost -= 2 * c * math.log(c / w) if c else 0
            found.append((round(cost, 7), k, [0, *cuts]))
    return min(found)[2]


def test_cuts_are_the_best_of_all(spark):
    rng = np.random.default_rng(1)
    series = [(rng.poisson(np.repeat(rng.uniform(0, 30, 3), 4)[:n]), rng.uniform(0.5, 2, n)) for n in [1, 2, *[10] * 30]]
    series += [(np.zeros(6, int), np.ones(6)), (np.array([0, 0, 0, 9, 9, 9]), np.ones(6)), (np.array([1, 0, 1, 0, 1]), np.ones(5))]
    for calls, weights in series:
        for penalty in (0.5, 3 * math.log(len(calls))):
            assert level_shifts.best_cuts(calls, weights, penalty) == all_divisions(calls.tolist(), weights.tolist(), penalty)


def test_planted_shift_is_found_despite_the_season(spark):
    # Made-up counts: the level of station b triples in July 2014.
    rows = [(2012 + m // 12, m % 12 + 1, "x", s, (20 + 10 * (m % 12 > 5)) * (3 if s == "b" and m >= 30 else 1)) for m in range(60) for s in "abcdefgh"]
    df = spark.createDataFrame(rows, "Year int, Month int, Type string, Station_Name string, Ocurrences bigint")
    got = [tuple(r)[:6] for r in level_shifts.level_shifts(df).orderBy("Station_Name", "stretch").collect()]
    assert [r for r in got if r[0] == "b"] == [("b", 1, 2012, 1, 30, 720), ("b", 2, 2014, 7, 30, 2340)] and len(got) == 9
    assert level_shifts.level_shifts(df.limit(0)).count() == 0


def brute_clusters(points, radius, share):
    """Clusters of (lat, lon) rows by comparing every pair."""
    lat, lon = np.radians(np.array(points).reshape(-1, 2)).T
    a = np.sin((lat[:, None] - lat) / 2) ** 2 + np.cos(lat[:, None]) * np.cos(lat) * np.sin((lon[:, None] - lon) / 2) ** 2
    near = 2 * 6372.8 * np.arcsin(np.sqrt(np.minimum(a, 1))) <= radius
    dense = [i for i in range(len(points)) if near[i].sum() >= share * len(points)]
    root = {}
    for i in dense:
        if i not in root:
            group, todo = {i}, [i]
            while todo:
                found = [j for j in np.flatnonzero(near[todo.pop()]) if j in dense_set(dense) and j not in group]
                group.update(found)
                todo += found
            for j in group:
                root[j] = (min(points[k] for k in group), len(group))
    return {(*points[i], points.count(points[i]), *root[i][0], root[i][1]) for i in dense}


def dense_set(dense, kept={}):
    if kept.get("of") is not dense:
        kept.update(of=dense, ids=set(dense))
    return kept["ids"]
