"""Lasting changes in the level of monthly series, apart from the season.

Each series is cut into stretches of one level. A stretch costs less the better a
constant rate, times the season's weight, explains its counts, and each cut costs a
fixed amount, so the least total cost finds the changes worth telling. Dynamic
programming finds the exact least over all divisions. A series has a number per
month, so a group holds at most some hundreds of rows however many calls there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHIFTS = "Station_Name string, stretch int, Year int, Month int, months int, calls bigint, level double"
# Costs that differ by less are ties: rounding mustn't decide.
TIE = 1e-9


def best_cuts(calls: np.ndarray, weights: np.ndarray, penalty: float) -> list[int]:
    """Starts of the stretches with the least total cost; of equal costs, fewer stretches and then earlier cuts.

    A stretch with C calls and weight W costs -2 C ln(C / W), or 0 without calls.
    """
    n = len(calls)
    c, w = (np.append(0, np.cumsum(x)) for x in (calls.astype(float), weights))
    # From the end, so that of equal divisions the one with the earliest next cut can be kept.
    cost, count, follow = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[n] = -penalty
    for start in range(n - 1, -1, -1):
        total, weight = c[start + 1:] - c[start], w[start + 1:] - w[start]
        with np.errstate(divide="ignore", invalid="ignore"):
            own = np.where(total > 0, -2 * total * np.log(total / weight), 0.0)
        whole = own + penalty + cost[start + 1:]
        least = np.flatnonzero(whole <= whole.min() + TIE * max(1.0, abs(whole.min())))
        stop = least[np.argmin(count[start + 1 + least])] + start + 1
        cost[start], count[start], follow[start] = whole[stop - start - 1], count[stop] + 1, stop
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = follow[at]
    return starts


def level_shifts(filled: DataFrame, cut_cost: float = 3.0) -> DataFrame:
    """Stretches of constant level of every station's monthly calls.

    ``filled`` are zero-filled monthly counts. A month weighs as much as its calendar month has calls on average
    over all stations; each cut costs ``cut_cost`` times the logarithm of the number of months.
    """
    by_month = filled.groupBy("Year", "Month").agg(F.sum("Ocurrences").alias("total"))
    weights = by_month.groupBy("Month").agg(F.avg("total").alias("weight"))
    series = filled.groupBy("Station_Name", "Year", "Month").agg(F.sum("Ocurrences").alias("calls")).join(weights, "Month")

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["Year", "Month"])
        calls, weight = rows["calls"].to_numpy(), rows["weight"].to_numpy()
        starts = best_cuts(calls, weight, cut_cost * np.log(len(rows)))
        stops = [*starts[1:], len(rows)]
        sums = [int(calls[a:b].sum()) for a, b in zip(starts, stops)]
        return pd.DataFrame({
            "Station_Name": rows["Station_Name"].iloc[0], "stretch": range(1, len(starts) + 1), "Year": rows["Year"].to_numpy()[starts],
            "Month": rows["Month"].to_numpy()[starts], "months": np.diff([*starts, len(rows)]), "calls": sums,
            "level": [s / weight[a:b].sum() if s else 0.0 for s, a, b in zip(sums, starts, stops)]})

    return series.groupBy("Station_Name").applyInPandas(divide, SHIFTS)
