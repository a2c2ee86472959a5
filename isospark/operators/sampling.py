"""Exact uniform sampling without replacement, keyed by seed and point id.

``sample_exact`` draws one sample of any size, ``sample_draws`` many of bounded
size, such as one for each tree of a forest.

For many samples, every (group, draw, point) gets a keyed uniform draw; a draw's sample is the
k points with the smallest draws, which is an exact uniform sample of
min(k, n) points, and the samples of different draws are independent.

Hashing every point once per draw would cost n x draws hashes. Instead each
point first draws only the minimum of its draws: with one uniform h, the
minimum of T independent uniforms is m = 1 - (1 - h)^(1/T). Only points whose
minimum falls under the largest draw threshold go further; for them a second
uniform picks which draw holds the minimum and the others are drawn uniformly
above it. That is exactly the joint law of T independent uniforms, at the cost
of about one hash per point.

The threshold is chosen so that the expected number of survivors per draw is
k plus a wide margin (eight standard deviations). Draws that still come up
short, which essentially never happens, are redone over all points of their
group with the same draws, so the result is exact. The survivors per
(group, draw) are bounded by k plus the margin, and the final top-k runs on
them alone.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isospark.functions.draws import permuted, uniform
from isospark.runtime import broadcast_small, stored

MARGIN_SIGMAS = 8.0
MARGIN_FLOOR = 16.0
# Points whose draws share a bin when one large sample is drawn.
BIN_POINTS = 1_000


def _threshold(k: Column, n: Column, boost: Column) -> Column:
    """Draw threshold whose expected survivors are k plus a wide margin."""
    kd = k.cast("double")
    want = kd + F.lit(MARGIN_SIGMAS) * F.sqrt(kd) + F.lit(MARGIN_FLOOR)
    # An infinite boost marks the redraw pass, which keeps every point.
    return F.when(boost == F.lit(float("inf")), F.lit(1.0)).otherwise(
        F.least(F.lit(1.0), want * boost / n.cast("double"))
    )


def sample_draws(
    points: DataFrame,
    params: DataFrame,
    key: str,
    id_col: str,
    tag: str,
    count_col: str,
    size_of: Callable[[Column], Column],
    payload: list[str],
) -> DataFrame:
    """Exact samples of each group, one per draw index.

    ``params`` has one row per group ``key`` with ``seed``, ``n`` (the group's
    point count), ``count_col`` (how many draws, e.g. trees) and whatever
    ``size_of`` reads. ``size_of`` maps a draw-index column to that draw's
    sample size, at most n. Returns key, draw_id, id_col and ``payload``.

    One marker row per (group, draw) travels with the thresholded candidates,
    so a single exchange serves the candidate count, the shortfall check and
    the top-k window. A (group, draw) that falls short, which in practice
    never happens, is redrawn over all of its group's points; when there is
    none, adaptive execution skips that branch because its input is empty.
    """
    spark = points.sparkSession
    parallel = max(spark.sparkContext.defaultParallelism, 1) * 2
    first = _candidates(points, params.withColumn("_boost", F.lit(1.0)), key, id_col, tag, _draw_ids(count_col),
                        size_of, payload, count_col)
    markers = params.select(
        key, F.explode(_draw_ids(count_col)).alias("draw_id"), *[c for c in params.columns if c != key]
    ).select(
        key,
        F.col("draw_id").cast("int").alias("draw_id"),
        size_of(F.col("draw_id")).cast("long").alias("_k"),
        F.lit(-1.0).alias("_u"),
    )
    stream = first.unionByName(markers, allowMissingColumns=True).repartition(parallel, key, "draw_id")
    group = Window.partitionBy(key, "draw_id")
    ordered = group.orderBy("_u", id_col)
    flagged = stream.withColumn("_got", F.count(id_col).over(group)).withColumn(
        "_rank", F.row_number().over(ordered) - 1
    )
    good = flagged.where((F.col("_got") >= F.col("_k")) & F.col(id_col).isNotNull() & (F.col("_rank") <= F.col("_k")))
    short = flagged.where((F.col("_got") < F.col("_k")) & F.col(id_col).isNull())
    redo = short.groupBy(key).agg(F.collect_list("draw_id").alias("_redo"))
    full = params.join(redo, key, "inner").withColumn("_boost", F.lit(float("inf")))
    second = _candidates(points, full, key, id_col, tag, F.col("_redo"), size_of, payload, count_col)
    top_second = second.withColumn("_rank", F.row_number().over(ordered)).where(F.col("_rank") <= F.col("_k"))
    cols = [key, "draw_id", id_col, *payload]
    return good.select(*cols).unionByName(top_second.select(*cols))


def _draw_ids(count_col: str) -> Column:
    return F.when(F.col(count_col) > 0, F.sequence(F.lit(0), F.col(count_col) - 1)).otherwise(
        F.array().cast("array<int>")
    )


def _candidates(points, params, key, id_col, tag, ids: Column, size_of, payload, count_col: str) -> DataFrame:
    """Per (point, draw) rows whose draw falls under that draw's threshold.

    ``count_col`` is the group's total number of draws, which fixes the law
    of the minimum; ``ids`` lists the draws to consider (all of them, or the
    ones being redone).
    """
    prm = params.withColumn(
        "_tau_max",
        F.coalesce(F.array_max(F.transform(ids, lambda t: _threshold(size_of(t), F.col("n"), F.col("_boost")))),
                   F.lit(-1.0)),
    )
    joined = points.join(F.broadcast(prm), key, "inner")
    draws = F.col(count_col).cast("double")
    # Minimum of the group's draws for this point, by the inverse of its law.
    lowest = -F.expm1(F.log1p(-uniform(F.col("seed"), f"{tag}-min", F.col(key), F.col(id_col))) / draws)
    holder = F.least(
        F.floor(uniform(F.col("seed"), f"{tag}-argmin", F.col(key), F.col(id_col)) * draws),
        draws - F.lit(1.0),
    ).cast("int")
    survivors = joined.withColumn("_m", lowest).where(F.col("_m") < F.col("_tau_max")).withColumn("_j", holder)
    # One row per surviving point and draw, built with explode and plain
    # column expressions so the whole step stays in generated code.
    per_draw = survivors.select("*", F.explode(ids).alias("_t"))
    t = F.col("_t")
    k = size_of(t)
    rest = F.col("_m") + (F.lit(1.0) - F.col("_m")) * uniform(F.col("seed"), tag, F.col(key), t, F.col(id_col))
    u = F.when(t == F.col("_j"), F.col("_m")).otherwise(rest)
    kept = per_draw.where(u < _threshold(k, F.col("n"), F.col("_boost")))
    return kept.select(key, id_col, *payload, t.cast("int").alias("draw_id"), u.alias("_u"), k.cast("long").alias("_k"))


def group_sizes(points: DataFrame, key: str) -> DataFrame:
    """Point count per group, combined on the map side before the shuffle."""
    return points.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def sample_exact(points: DataFrame, params: DataFrame, key: str, id_col: str, payload: list[str]) -> DataFrame:
    """One exact uniform sample of min(k, n) points per group.

    ``params``: key, seed and k. Returns the sampled points' key, id and payload.

    Every point has one draw. A histogram of the draws, in bins of about
    ``BIN_POINTS`` points, shows the bin that holds a group's k-th smallest;
    only points up to that bin are shuffled, and no task orders more than a bin.
    """
    sizes = group_sizes(points, key)
    prm = broadcast_small(stored(params.select(key, "seed", "k").join(sizes, key), "sample-sizes"))
    draw = uniform(F.col("seed"), "exact", F.col(key), F.col(id_col))
    drawn = points.select(key, id_col, *payload).join(prm, key).withColumn("_u", draw).withColumn(
        "_bin", F.floor(F.col("_u") * F.col("n") / F.lit(BIN_POINTS)))
    before = Window.partitionBy(key).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    bins = drawn.groupBy(key, "_bin").agg(F.count(F.lit(1)).alias("_count"), F.first("k").alias("_k")).withColumn(
        "_before", F.coalesce(F.sum("_count").over(before), F.lit(0))).where("_before < _k").select(key, "_bin", "_before")
    place = F.row_number().over(Window.partitionBy(key, "_bin").orderBy("_u", id_col))
    chosen = drawn.join(broadcast_small(stored(bins, "bins")), [key, "_bin"]).withColumn("_place", F.col("_before") + place)
    return chosen.where("_place <= k").select(key, id_col, *payload)


def shuffle_positions(points: DataFrame, seeds: DataFrame, key: str, id_col: str) -> DataFrame:
    """Seeded random permutation of each group: adds ``new_position`` 0..n-1.

    ``id_col`` numbers each group's points from 0. New positions come from
    arithmetic on that number, so the points are neither shuffled nor sorted.
    """
    prm = broadcast_small(stored(seeds.select(key, "seed").join(group_sizes(points, key), key), "shuffle-sizes"))
    position = permuted(F.col(id_col), F.col("n"), F.col("seed"), F.col(key))
    return points.join(prm, key).withColumn("new_position", position).drop("seed", "n")
