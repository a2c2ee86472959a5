"""Fitting isolation forests: sample per tree, then grow trees on executors.

A forest is fitted per group key (one per detection request, or one for a
whole table). Its parameters follow the isolation-forest paper: with n points
and nominal sample size s, psi = min(s, n) rows per tree, depth limit
ceil(log2(psi)) and score normaliser c(psi). Only the per-tree samples, whose
size is bounded by the sample size, are shuffled; the node table that comes
out is bounded by trees x (2 psi - 1) whatever n is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isospark.functions.pathlen import depth_limit, expected_path_length
from isospark.operators.sampling import sample_draws
from isospark.operators.trees import build_trees
from isospark.runtime import local_frame

FOREST_PARAM_COLUMNS = ["num_trees", "sample_size", "seed", "n", "psi", "depth_limit", "c_psi"]


def forest_params(points: DataFrame, params: DataFrame, key: str, features: str = "features") -> DataFrame:
    """Per-key fit parameters: n, psi = min(sample_size, n), depth limit, c(psi).

    ``params`` has key, num_trees, sample_size and seed. Keys with no points
    get n = 0 and no trees. ``width`` is the vector length of the key's points.
    """
    sizes = points.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size(features)).alias("width")
    )
    out = params.select(key, "num_trees", "sample_size", "seed").join(sizes, key, "left")
    out = out.withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("long"))
    out = out.withColumn("width", F.coalesce(F.col("width"), F.lit(0)))
    out = out.withColumn("psi", F.least(F.col("sample_size").cast("long"), F.col("n")))
    return out.withColumn("depth_limit", depth_limit(F.col("psi"))).withColumn(
        "c_psi", expected_path_length(F.col("psi"))
    )


def variable_tree_size(tree: Column) -> Column:
    """Sample size of tree ``tree`` in a mixed-size forest.

    2s for every third tree, s/2 (rounded down) for remaining multiples of
    five, s otherwise; raised to at least 10, then capped at n so that it can
    always be drawn without replacement.
    """
    s = F.col("sample_size").cast("long")
    base = F.when(tree % 3 == 0, s * 2).when(tree % 5 == 0, F.floor(s / 2)).otherwise(s)
    return F.least(F.greatest(F.least(base, F.col("n")), F.lit(10)), F.col("n"))


def sample_trees(
    points: DataFrame, fparams: DataFrame, key: str, id_col: str, features: str, variable: bool = False
) -> DataFrame:
    """The sampled rows of every tree: key, tree_id, id, features."""
    prm = fparams.where((F.col("n") > 0) & (F.col("num_trees") > 0))
    if variable:
        size_of = variable_tree_size
    else:

        def size_of(_t: Column) -> Column:
            return F.col("psi")

    drawn = sample_draws(points, prm, key, id_col, "tree", "num_trees", size_of, [features])
    return drawn.withColumnRenamed("draw_id", "tree_id")


def largest_sample(fparams_rows, variable: bool = False) -> int:
    """Upper bound of the rows that any tree samples."""
    return max((min(int(r["n"]), max(2 * int(r["sample_size"]), 10)) if variable else int(r["psi"] or 0) for r in fparams_rows), default=0)


def fit_forests(
    points: DataFrame,
    params: DataFrame,
    key: str,
    id_col: str = "point_id",
    features: str = "features",
    variable: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Fit one forest per key. Returns (nodes, forest parameters).

    nodes: key, tree_id, node_id, depth, is_leaf, split_feature, split_value,
    size. Zero trees, or no points, give no nodes.
    """
    spark = points.sparkSession
    fparams = forest_params(points, params, key, features)
    # One small row per forest; planning the rest against the collected rows
    # keeps the per-key counts from being recomputed in every branch.
    rows = fparams.collect()
    local = local_frame(spark, rows, fparams.schema)
    samples = sample_trees(points.select(key, id_col, features), local, key, id_col, features, variable)
    grow_in = samples.join(F.broadcast(local.select(key, "seed", "depth_limit")), key, "inner")
    total_trees = sum(max(int(r["num_trees"] or 0), 0) for r in rows if int(r["n"] or 0) > 0)
    nodes = build_trees(grow_in, key, features, trees=total_trees, largest=largest_sample(rows, variable))
    return nodes, local


def node_bounds(fparams_rows, key: str, variable: bool = False) -> dict[int, int]:
    """Upper bound of node rows per fitted forest: trees x (2 x largest sample - 1)."""
    out = {}
    for r in fparams_rows:
        trees = max(int(r["num_trees"] or 0), 0)
        largest = int(r["n"]) if variable else int(r["psi"] or 0)
        largest = max(largest, 1)
        out[int(r[key])] = trees * (2 * largest - 1)
    return out
