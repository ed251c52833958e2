"""Facilities that are probably listed twice: nearly the same name at nearly the same place.

This is a similarity join with prefix filtering. Names are sets of three-character
pieces, each set in order from the rarest piece to the most common. Two sets that are
similar enough must share one of their first few pieces, so rows meet only on such a
piece, and only in neighbouring grid cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sirenflow.functions.geo import haversine_km
from sirenflow.operators.feed_quality import folded
from sirenflow.operators.nearest import cells_and_neighbours
from sirenflow.session import stored


def name_pieces(facilities: DataFrame, similarity: float) -> DataFrame:
    """Facilities with the ``pieces`` of their folded name, rarest first, and the ``prefix`` that similar names share in part."""
    name = F.col("name")
    runs = F.transform(F.sequence(F.lit(1), F.length(name) - 2), lambda i: F.substring(name, i, F.lit(3)))
    pieces = F.when(F.length(name) < 3, F.array(name)).otherwise(F.array_distinct(runs))
    rows = facilities.withColumn("name", folded(F.col("common_name"))).select(
        "feature_id", "latitude", "longitude", F.explode(pieces).alias("piece"))
    counts = rows.groupBy("piece").agg(F.count(F.lit(1)).alias("n"))
    sets = rows.join(counts, "piece").groupBy("feature_id", "latitude", "longitude").agg(
        F.array_sort(F.collect_list(F.struct("n", "piece")))["piece"].alias("pieces"))
    # With fewer shared pieces than this, two sets can't be similar. The slack keeps rounding from losing a pair.
    least = F.ceil(F.size("pieces") * similarity - 1e-9)
    return sets.withColumn("prefix", F.slice("pieces", F.lit(1), (F.size("pieces") - least + 1).cast("int")))


def relisted_pairs(facilities: DataFrame, similarity: float = 0.8, km: float = 0.2) -> DataFrame:
    """Pairs of facilities (lesser feature_id first) with similar names at most ``km`` apart.

    Similarity is the share of the pieces of either name that both have; case and extra white space don't
    matter. Rows without a name or a point take no part.
    """
    usable = facilities.select("feature_id", "common_name", "latitude", "longitude").na.drop()
    sets = stored(name_pieces(usable, similarity), "name-pieces")
    own, near = cells_and_neighbours(sets, "latitude", "longitude", km)
    key = ["_cx", "_cy", "_cz", "piece"]
    left = own.select("feature_id", "latitude", "longitude", "pieces", *key[:3], F.explode("prefix").alias("piece"))
    right = near.select(F.col("feature_id").alias("other_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                        F.col("pieces").alias("others"), *key[:3], F.explode("prefix").alias("piece"))
    shared = F.size(F.array_intersect("pieces", "others"))
    pairs = left.join(right, key).filter("feature_id < other_id").select(
        "feature_id", "other_id", (shared / (F.size("pieces") + F.size("others") - shared)).alias("similarity"),
        haversine_km("latitude", "longitude", "lat", "lon").alias("km"))
    return pairs.filter((F.col("similarity") >= similarity) & (F.col("km") <= km)).distinct()
