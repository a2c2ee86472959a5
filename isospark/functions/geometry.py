"""Vector geometry as native array expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def euclidean_distance(a: Column, b: Column) -> Column:
    """Square root of the summed squared differences of two equal-width arrays."""
    sq = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def nearest_center(features: Column, centres: Column) -> Column:
    """Struct(distance, nearest) to the closest centre; lowest index wins ties."""
    dists = F.transform(
        centres, lambda c, i: F.struct(euclidean_distance(features, c).alias("distance"), i.alias("nearest"))
    )
    return F.array_min(dists)
