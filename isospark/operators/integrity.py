"""Structural checks of saved isolation trees before they are used to score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.functions.pathlen import depth_limit


def tree_integrity(models: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per model and tree 0..num_trees-1 with counts and an ``ok`` flag.

    A tree is ok when it has root node 1; every node's depth is
    floor(log2(node_id)); every non-root node's parent exists and is internal;
    every internal node has both children, a split feature inside the model's
    feature vector, a split value and a size equal to its children's sum;
    leaves carry no split; the deepest node is within ceil(log2(sample_size));
    and the root size equals the sum of leaf sizes.
    """
    k = ["model_id", "tree_id"]
    width = models.select("model_id", F.size("feature_pos").alias("_width"))
    n = nodes.select(*k, "node_id", "depth", "is_leaf", "split_feature", "split_value", "size")
    nid = F.col("node_id").cast("double")
    depth_ok = (F.pow(F.lit(2.0), F.col("depth")) <= nid) & (nid < F.pow(F.lit(2.0), F.col("depth") + 1))
    parents = n.select(*k, F.col("node_id").alias("_pid"), F.col("is_leaf").alias("_p_leaf"))
    children = n.where(F.col("node_id") > 1).groupBy(*k, F.floor(F.col("node_id") / 2).alias("_pid")).agg(
        F.max(F.when(F.col("node_id") % 2 == 0, 1).otherwise(0)).alias("_has_left"),
        F.max(F.when(F.col("node_id") % 2 == 1, 1).otherwise(0)).alias("_has_right"),
        F.sum("size").alias("_child_size"),
    )
    joined = (
        n.withColumn("_parent", F.floor(F.col("node_id") / 2))
        .join(parents.withColumnRenamed("_pid", "_parent"), [*k, "_parent"], "left")
        .join(children.withColumnRenamed("_pid", "node_id"), [*k, "node_id"], "left")
        .join(width, "model_id", "left")
    )
    parent_ok = (F.col("node_id") == 1) | (F.col("_p_leaf").isNotNull() & ~F.col("_p_leaf"))
    internal_ok = (
        (F.col("_has_left") == 1)
        & (F.col("_has_right") == 1)
        & F.col("split_feature").isNotNull()
        & (F.col("split_feature") >= 0)
        & (F.col("split_feature") < F.col("_width"))
        & F.col("split_value").isNotNull()
        & (F.col("size") == F.col("_child_size"))
    )
    leaf_ok = F.col("split_feature").isNull() & F.col("split_value").isNull()
    node_ok = F.coalesce(depth_ok & parent_ok & F.when(F.col("is_leaf"), leaf_ok).otherwise(internal_ok), F.lit(False))
    per_tree = joined.groupBy(*k).agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum(F.col("is_leaf").cast("long")).alias("leaves"),
        F.max("depth").alias("max_depth"),
        F.sum(F.when(F.col("is_leaf"), F.col("size")).otherwise(0)).alias("leaf_size_sum"),
        F.max(F.when(F.col("node_id") == 1, F.col("size"))).alias("_root_size"),
        F.min(node_ok.cast("int")).alias("_all_ok"),
    )
    trees = models.select(
        "model_id",
        "sample_size",
        F.explode(F.when(F.col("num_trees") > 0, F.sequence(F.lit(0), F.col("num_trees") - 1)).otherwise(
            F.array().cast("array<int>"))).alias("tree_id"),
    ).withColumn("limit", depth_limit(F.col("sample_size")))
    out = trees.join(per_tree, k, "left")
    ok = (
        F.col("_root_size").isNotNull()
        & (F.col("_all_ok") == 1)
        & (F.col("max_depth") <= F.col("limit"))
        & (F.col("_root_size") == F.col("leaf_size_sum"))
    )
    return out.select(
        "model_id",
        F.col("tree_id").cast("int"),
        F.coalesce("nodes", F.lit(0)).cast("long").alias("nodes"),
        F.coalesce("leaves", F.lit(0)).cast("long").alias("leaves"),
        F.col("max_depth").cast("int"),
        F.coalesce("leaf_size_sum", F.lit(0)).cast("long").alias("leaf_size_sum"),
        F.col("limit").cast("int"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
    )
