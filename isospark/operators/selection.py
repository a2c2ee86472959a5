"""Picking points by position and measuring distances to given centres."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.functions.geometry import nearest_center
from isospark.runtime import broadcast_small


def subset_points(points: DataFrame, keys: DataFrame, key: str, positions: list[int]) -> DataFrame:
    """Points by 0-based position (= point_id) in the order asked, repeats kept.

    Every group in ``keys`` gets one row per entry of ``positions``. A position
    that is negative or past a group's last point fails the job, naming the
    group and the position.

    The asked list (groups x positions) is a parameter table, so it is
    broadcast and the points are only streamed past it; the matches are then
    laid back onto the asked list, which keeps repeats and exposes misses.
    """
    wanted = F.array(*[F.struct(F.lit(i).alias("ordinal"), F.lit(int(p)).cast("long").alias("position"))
                       for i, p in enumerate(positions)]) if positions else F.array().cast(
        "array<struct<ordinal:int,position:bigint>>")
    asked = keys.select(F.col(key).alias("_asked_key"), F.inline(wanted))
    distinct_asked = asked.select("_asked_key", "position").distinct()
    have = points.select(F.col(key).alias("_have_key"), F.col("point_id").alias("_have_id"), "features", "label")
    found = have.join(
        F.broadcast(distinct_asked),
        (F.col("_have_key") == F.col("_asked_key")) & (F.col("_have_id") == F.col("position")),
        "inner",
    ).select(F.col("_asked_key").alias("_found_key"), F.col("position").alias("_found_pos"), "_have_id",
             "features", "label")
    got = asked.join(
        found, (F.col("_asked_key") == F.col("_found_key")) & (F.col("position") == F.col("_found_pos")), "left"
    )
    missing = F.raise_error(
        F.concat(F.lit(f"position out of range for {key} "), F.col("_asked_key").cast("string"), F.lit(": "),
                 F.col("position").cast("string"))
    )
    checked = F.when(F.col("_have_id").isNull(), missing.cast("long")).otherwise(F.col("_have_id"))
    return got.select(
        F.col("_asked_key").alias(key), F.col("ordinal").cast("int"), checked.alias("point_id"), "features", "label"
    )


def nearest_center_distance(points: DataFrame, centres: DataFrame, key: str) -> DataFrame:
    """Distance from each point to its nearest centre, and that centre's index.

    ``centres`` has one row per group: key and a non-empty array of centre
    vectors. Groups without centres are skipped; a centre whose width differs
    from a point's fails the job.
    """
    joined = points.join(broadcast_small(centres.select(key, "centres")), key, "inner")
    bad = F.exists("centres", lambda c: F.size(c) != F.size("features"))
    best = nearest_center(F.col("features"), F.col("centres"))
    checked = F.when(bad, F.raise_error(F.lit("a centre's width differs from the points'"))).otherwise(best)
    out = joined.select(key, "point_id", checked.alias("_best"))
    return out.select(key, "point_id", F.col("_best.nearest").cast("int").alias("nearest"),
                      F.col("_best.distance").alias("distance"))
