"""Exact nearest-site search by equi-joins on a multi-level grid.

Spark has no spatial join, and pairing every call with every station grows
as calls x stations. This module finds, for every point, a small candidate
set of sites that provably contains its k nearest sites (ties included),
using equi-joins only:

1. Points and sites are mapped to the unit sphere. The great-circle formula
   is a monotone function of the straight-line (chord) distance in this
   space, so the nearest site by chord is the nearest by great-circle
   distance. Poles, the date line and out-of-range latitudes need no
   special case.
2. Space is cut into cubes (the base cells), and into coarser cubes of 4, 16, ...
   times their side. Where sites are dense, base cells are smaller, so that
   the number of candidates of a cell doesn't grow with the number of sites.
   They are halved once more where they hold many points.
3. Only cells that hold points are looked at, from the coarsest level down.
   A cell takes the candidates of the coarser cell around it. With ``o`` its
   centre, ``D_k(o)`` the distance of the k-th nearest site and ``r`` half its
   diagonal, every site that can be among the k nearest of some point of the
   cell lies within ``D_k(o) + 2 r`` of ``o``. The others are dropped.
4. Each point meets its cell's list in one row, where the exact formula
   distance picks its k nearest sites. So no pair of a point and a site that is
   farther off is ever shuffled.

The work grows with the points and with the sites, not with their product. The
candidate lists are written before points join them, and counted. Up to
``SENT_WHOLE`` listed sites go to every executor, so the points stay where they are. For
more, both sides of the join have a shuffle of their own, which lets adaptive execution
split a cell that holds a large share of all points.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.geo import EARTH_RADIUS_KM, haversine_km, is_finite, km_to_chord, unit_vector
from sirenflow.session import stored

# Default side of a base cell, in km.
DEFAULT_CELL_KM = 1.0
# Slack in chord units added to every pruning bound so rounding can never
# drop a site whose formula distance ties the minimum (about 0.6 mm).
CHORD_SLACK = 1e-10
# The same for products of unit vectors, which are the greater the nearer the two are.
PRODUCT_SLACK = 1e-13
# Times that a base cell can be halved where sites are dense, and halvings from one level of cells to the next.
MOST_HALVINGS, STEP = 10, 2
# The search starts at cells of at least this side, of which the Earth has a few hundred.
COARSEST_KM = 1000.0
# Cells whose candidates one task finds.
CELLS_PER_TASK = 1000
# Listed sites, of some 70 bytes each, that are sent to every executor rather than shuffling the points.
SENT_WHOLE = 1_000_000
# Points per cell of half the side from which such cells are used: their shorter lists then save more than they cost.
MANY_POINTS = 30

_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _with_base_cell(df: DataFrame, lat: str, lon: str, h0: float, prefix: str) -> DataFrame:
    x, y, z = unit_vector(lat, lon)
    return (
        df.filter(is_finite(lat) & is_finite(lon))
        .withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})
        .withColumns({
            f"{prefix}bx": F.floor(F.col(f"{prefix}x") / h0).cast("long"),
            f"{prefix}by": F.floor(F.col(f"{prefix}y") / h0).cast("long"),
            f"{prefix}bz": F.floor(F.col(f"{prefix}z") / h0).cast("long"),
        })
    )


def _shr(name: str, level) -> Column:
    """Arithmetic right shift of integer cell ``name`` by ``level`` (floor division by 2^level)."""
    if isinstance(level, int):
        return F.shiftright(F.col(name), level)
    return F.expr(f"shiftright(`{name}`, `{level}`)")


def _offsets_array():
    return F.array(*[
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
        for dx, dy, dz in _OFFSETS
    ])


def site_reach(sites: DataFrame, lat: str, lon: str, h0: float, levels: int) -> DataFrame:
    """Every site listed under the 27 cells around its own cell, at every level."""
    s = _with_base_cell(sites, lat, lon, h0, "_s")
    s = s.withColumn("_lvl", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
    s = s.withColumn("_off", F.explode(_offsets_array()))
    return s.withColumns({
        "_cx": _shr("_sbx", "_lvl") + F.col("_off.dx"),
        "_cy": _shr("_sby", "_lvl") + F.col("_off.dy"),
        "_cz": _shr("_sbz", "_lvl") + F.col("_off.dz"),
    }).drop("_off", "_sbx", "_sby", "_sbz")


def fitting_cell_km(sites: DataFrame, lat: str, lon: str, cell_km: float = DEFAULT_CELL_KM, group_col: str | None = None) -> float:
    """``cell_km``, halved until a cell holds about one site where sites are typically dense.

    Sites at one point count once, since smaller cells can't part them.
    """
    h0 = cell_km / EARTH_RADIUS_KM
    group = [group_col] if group_col else []
    places = _with_base_cell(sites, lat, lon, h0, "_s").select("_sbx", "_sby", "_sbz", lat, lon, *group).distinct()
    n = F.col("n")
    per_site = (places.groupBy("_sbx", "_sby", "_sbz", *group).agg(F.count(F.lit(1)).alias("n"))
                .agg((F.sum(n * (n - 1)) / F.sum(n)).alias("others")).first()["others"])
    return cell_km / 2 ** min(MOST_HALVINGS, max(0, round(math.log2(per_site or 1) / 2)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row and not for every element of a list."""
    return F.transform(F.array(value), use)[0]


def _chord(site: Column, point: Column) -> Column:
    dx, dy, dz = site["_sx"] - point["x"], site["_sy"] - point["y"], site["_sz"] - point["z"]
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def _near(sites: Column, distance: Callable[[Column], Column], k: int, slack: float) -> Column:
    """The sites at most ``slack`` farther than the k-th nearest, as a list of ``site`` and its distance ``far``."""
    measured = F.transform(sites, lambda s: F.struct(s.alias("site"), distance(s).alias("far")))
    return _once(measured, lambda all_: _once(
        _kth_least(all_["far"], k) + F.lit(slack), lambda most: F.filter(all_, lambda s: s["far"] <= most)))


def _straight_nearest(sites: Column, point: Column, k: int) -> Column:
    """The k nearest sites by straight distance, and all others as near up to rounding."""
    far = F.transform(sites, lambda s: -(s["_sx"] * point["x"] + s["_sy"] * point["y"] + s["_sz"] * point["z"]))
    return _once(far, lambda all_: _once(
        _kth_least(all_, k) + F.lit(PRODUCT_SLACK), lambda most: F.filter(sites, lambda s, i: all_[i] <= most)))


def _kth_least(values: Column, k: int) -> Column:
    """The k-th least of an array, or its greatest value if it has fewer."""
    return F.array_min(values) if k == 1 else F.element_at(F.slice(F.array_sort(values), 1, k), -1)


def cell_candidates(point_cells: DataFrame, sites: DataFrame, *, k: int, lat: str, lon: str,
                    cell_km: float = DEFAULT_CELL_KM, group_col: str | None = None) -> DataFrame:
    """Candidate sites for each base cell in ``point_cells``.

    ``point_cells`` has distinct ``_pbx, _pby, _pbz``. The result has those keys, ``group_col`` when given
    (candidates are then found per group) and ``_sites``, a list of sites that holds the k nearest of
    every point of the cell.
    """
    h0 = cell_km / EARTH_RADIUS_KM
    levels = [0]
    while cell_km * 2 ** levels[-1] < COARSEST_KM:
        # Coarse cells are so few that larger steps between them cost little.
        levels.append(levels[-1] + (STEP if levels[-1] < 3 * STEP else 2 * STEP))
    group = [group_col] if group_col else []
    tasks = 1 + point_cells.count() // CELLS_PER_TASK
    placed = _with_base_cell(sites, lat, lon, h0, "_s").drop("_sbx", "_sby", "_sbz")
    site = F.struct(*[c for c in placed.columns if c not in group])
    found = placed.groupBy(*group).agg(F.collect_list(site).alias("_sites")).filter(F.size("_sites") > 0)
    above = None
    for level in reversed(levels):
        cells = point_cells.select(*[_shr(f"_pb{c}", level).alias(f"_c{c}") for c in "xyz"]).distinct()
        if above is None:
            listed = cells.crossJoin(found)
        else:
            keys = [_shr(f"_c{c}", above - level).alias(f"_a{c}") for c in "xyz"]
            parents = found.withColumnsRenamed({f"_c{c}": f"_a{c}" for c in "xyz"})
            cells = cells.select("*", *keys)
            if level <= STEP:
                # Cells are few bytes but much work, so their number and not their size sets that of the tasks.
                cells, parents = [t.repartition(tasks, "_ax", "_ay", "_az") for t in (cells, parents)]
            listed = cells.join(parents, ["_ax", "_ay", "_az"])
        side = h0 * 2 ** level
        centre = F.struct(*[((F.col(f"_c{c}") + 0.5) * side).alias(c) for c in "xyz"])
        near = _once(centre, lambda o: _near(F.col("_sites"), lambda s: _chord(s, o), k, side * math.sqrt(3.0) + CHORD_SLACK))
        found, above = listed.select("_cx", "_cy", "_cz", *group, near["site"].alias("_sites")), level
    return found.withColumnsRenamed({f"_c{c}": f"_pb{c}" for c in "xyz"})


def nearest_lists(points: DataFrame, sites: DataFrame, *, k: int = 1,
                  point_lat: str, point_lon: str, site_lat: str, site_lon: str,
                  cell_km: float = DEFAULT_CELL_KM, group_col: str | None = None,
                  cell_source: DataFrame | None = None) -> DataFrame:
    """Each point row with ``near``: its k nearest sites and all others as near as the k-th, in no order.

    An element has the columns of the site as ``site`` and its great-circle distance in km as ``far``. What
    compares the sites of one point can do so in its row, without a shuffle.

    Points or sites with a NULL, NaN or infinite coordinate take no part. With ``group_col``, a column of the
    sites, the k nearest of each group are found. All columns of ``sites`` travel with the
    candidates, so pass only those that are needed.
    ``cell_source`` (same coordinate columns) may give a cheaper superset of
    the points from which the occupied cells are taken, such as the raw rows
    before an expensive cleaning step; extra cells only add unused candidates.
    """
    cell_km = fitting_cell_km(sites, site_lat, site_lon, cell_km, group_col) / 2
    h0 = cell_km / EARTH_RADIUS_KM
    pts = _with_base_cell(points, point_lat, point_lon, h0, "_p")
    source = pts if cell_source is None else _with_base_cell(
        cell_source.select(point_lat, point_lon), point_lat, point_lon, h0, "_p")
    keys = ["_pbx", "_pby", "_pbz"]
    cells = stored(source.groupBy(*keys).agg(F.count(F.lit(1)).alias("_points")), "point-cells")
    if (cells.agg(F.avg("_points")).first()[0] or 0) < MANY_POINTS:
        cell_km, wider = cell_km * 2, {c: _shr(c, 1) for c in keys}
        pts, cells = pts.withColumns(wider), cells.withColumns(wider).select(*keys).distinct()
    cands = stored(cell_candidates(cells, sites, k=k, lat=site_lat, lon=site_lon,
                                   cell_km=cell_km, group_col=group_col), "site-candidates")
    listed = cands.agg(F.sum(F.size("_sites"))).first()[0] or 0
    pairs = pts.join(F.broadcast(cands) if listed <= SENT_WHOLE else cands, keys)
    # The straight distance is cheap and leaves little more than the k nearest for the formula distance.
    point = F.struct(*[F.col(f"_p{c}").alias(c) for c in "xyz"])
    close = _once(point, lambda p: _straight_nearest(F.col("_sites"), p, k))
    near = _once(close, lambda c: _near(
        c, lambda s: haversine_km(F.col(point_lat), F.col(point_lon), s[site_lat], s[site_lon]), k, 0.0))
    return pairs.select(*points.columns, *([group_col] if group_col else []), near.alias("near"))


def candidate_pairs(points: DataFrame, sites: DataFrame, *, km_col: str = "km", group_col: str | None = None, **search) -> DataFrame:
    """The sites of ``nearest_lists`` as one row per pair of point and site, with their distance ``km_col``."""
    group = [group_col] if group_col else []
    columns = [F.col(f"_near.site.{c}").alias(c) for c in sites.columns if c not in group]
    listed = nearest_lists(points, sites, group_col=group_col, **search)
    return listed.select(*points.columns, *group, F.explode("near").alias("_near")).select(
        *points.columns, *group, *columns, F.col("_near.far").alias(km_col))


def within_radius_pairs(points: DataFrame, sites: DataFrame, radius_km: float, *,
                        point_lat: str, point_lon: str, site_lat: str, site_lon: str,
                        km_col: str = "km") -> DataFrame:
    """Every (point row, site) pair at great-circle distance <= ``radius_km``.

    Points and sites meet on cells at least as wide as the radius, so a pair
    is only formed when the two are in neighbouring cells.
    """
    h = km_to_chord(radius_km) * (1.0 + 1e-9) + CHORD_SLACK
    pts = _with_base_cell(points, point_lat, point_lon, h, "_p").drop("_px", "_py", "_pz")
    pts = pts.withColumnsRenamed({"_pbx": "_cx", "_pby": "_cy", "_pbz": "_cz"})
    reach = site_reach(sites, site_lat, site_lon, h, 1).drop("_lvl", "_sx", "_sy", "_sz")
    pairs = pts.join(reach, ["_cx", "_cy", "_cz"]).drop("_cx", "_cy", "_cz")
    pairs = pairs.withColumn(km_col, haversine_km(point_lat, point_lon, site_lat, site_lon))
    return pairs.filter(F.col(km_col) <= radius_km)


def cells_and_neighbours(rows: DataFrame, lat: str, lon: str, radius_km: float) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their grid cell (_cx, _cy, _cz), and again under that cell and all around it.

    Two rows at most ``radius_km`` apart meet in exactly one cell of the two.
    """
    h = km_to_chord(radius_km) * (1.0 + 1e-9) + CHORD_SLACK
    own = _with_base_cell(rows, lat, lon, h, "_p").drop("_px", "_py", "_pz")
    return (own.withColumnsRenamed({"_pbx": "_cx", "_pby": "_cy", "_pbz": "_cz"}),
            site_reach(rows, lat, lon, h, 1).drop("_lvl", "_sx", "_sy", "_sz"))
