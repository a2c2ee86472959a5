"""Scoring rows against fitted or saved forests.

A forest is compiled into flat arrays (feature, threshold, child indexes and
each node's path contribution depth + c(size)), and every row of an Arrow batch
walks down all of its trees at once with NumPy. Path lengths are added in tree
order, so both ways to bring rows and forests together give the same bits:

* forests of at most ``MAX_BROADCAST_NODES`` nodes in all are sent to every
  task, and the scored rows stay where they are;
* more are dealt to tasks by forest together with their rows, and a forest with
  many rows goes to several tasks, each with its own share of them, so that a
  task holds one forest at a time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

from isospark.functions.pathlen import c_array
from isospark.runtime import broadcast_small, ship_package, stored

# Largest node count broadcast to executors (about 40 bytes each).
MAX_BROADCAST_NODES = 4_000_000

# Rows of one forest that a task takes at once beyond that, and how many of them walk down the trees together.
ROWS_PER_GROUP = 250_000
WALKED_AT_ONCE = 5_000

NODE_COLUMNS = ["tree_id", "node_id", "depth", "is_leaf", "split_feature", "split_value", "size"]


@dataclass
class CompiledForest:
    """One forest as flat arrays; node index -1 means "no node".

    A row at an internal node goes left when its value of the split feature
    is strictly below the split value; a missing or out-of-range feature or
    a null split value is "not below", so the row goes right. A row sent to a
    node that does not exist is lost for that tree and adds nothing to its
    path total.
    """

    num_trees: int
    width: int
    roots: np.ndarray
    node_id: np.ndarray
    feature: np.ndarray
    usable: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    leaf: np.ndarray
    contribution: np.ndarray
    steps: int

    def walk(self, x: np.ndarray) -> np.ndarray:
        """Node index reached by each row in each tree (rows x trees); -1 when lost."""
        b = x.shape[0]
        idx = np.broadcast_to(self.roots, (b, self.num_trees)).copy()
        if self.node_id.size == 0 or b == 0:
            return idx
        rows = np.arange(b)[:, None]
        for _ in range(self.steps):
            safe = np.where(idx >= 0, idx, 0)
            moving = (idx >= 0) & ~self.leaf[safe]
            if not moving.any():
                break
            values = x[rows, self.feature[safe]] if self.width else np.zeros(idx.shape)
            go_left = self.usable[safe] & (values < self.threshold[safe])
            nxt = np.where(go_left, self.left[safe], self.right[safe])
            idx = np.where(moving, nxt, idx)
        return idx

    def path_lengths(self, idx: np.ndarray) -> np.ndarray:
        """Path length of each (row, tree); 0 where the walk ended off the tree."""
        safe = np.where(idx >= 0, idx, 0)
        done = (idx >= 0) & self.leaf[safe]
        return np.where(done, self.contribution[safe], 0.0)

    def reached_leaf(self, idx: np.ndarray) -> np.ndarray:
        safe = np.where(idx >= 0, idx, 0)
        return (idx >= 0) & self.leaf[safe]


def compile_forest(tree_ids, node_ids, depths, is_leaf, features, values, sizes, num_trees: int, width: int):
    """Build a CompiledForest from the node columns of one forest."""
    order = np.lexsort((node_ids, tree_ids))
    tree_ids = np.asarray(tree_ids, dtype=np.int64)[order]
    node_ids = np.asarray(node_ids, dtype=np.int64)[order]
    depths = np.asarray(depths, dtype=np.float64)[order]
    is_leaf = np.asarray(is_leaf, dtype=bool)[order]
    features = np.asarray(features, dtype=np.float64)[order]
    values = np.asarray(values, dtype=np.float64)[order]
    sizes = np.asarray(sizes, dtype=np.float64)[order]
    m = node_ids.size
    # Look children up by (tree, node id) through a sorted composite key.
    composite = tree_ids * (1 << 40) + node_ids

    def find(targets: np.ndarray) -> np.ndarray:
        keys = tree_ids * (1 << 40) + targets
        pos = np.searchsorted(composite, keys)
        pos_c = np.minimum(pos, max(m - 1, 0))
        hit = (pos < m) & (composite[pos_c] == keys)
        return np.where(hit, pos_c, -1).astype(np.int64)

    left = find(node_ids * 2) if m else np.zeros(0, np.int64)
    right = find(node_ids * 2 + 1) if m else np.zeros(0, np.int64)
    feat_ok = ~np.isnan(features)
    feat = np.where(feat_ok, features, -1).astype(np.int64)
    usable = feat_ok & (feat >= 0) & (feat < width) & ~np.isnan(values)
    feat = np.where(usable, feat, 0)
    roots = np.full(num_trees, -1, dtype=np.int64)
    if m:
        for r in np.nonzero(node_ids == 1)[0]:
            t = int(tree_ids[r])
            if 0 <= t < num_trees:
                roots[t] = r
    contribution = depths + c_array(sizes)
    steps = int(np.max(np.floor(np.log2(np.maximum(node_ids, 1))))) + 1 if m else 0
    return CompiledForest(
        num_trees=num_trees,
        width=width,
        roots=roots,
        node_id=node_ids,
        feature=feat,
        usable=usable,
        threshold=np.where(np.isnan(values), 0.0, values),
        left=left,
        right=right,
        leaf=is_leaf,
        contribution=contribution,
        steps=steps,
    )


def compile_forests(nodes: DataFrame, models: DataFrame, key: str) -> dict:
    """Collect and compile every forest. ``models``: key, num_trees, width."""
    node_tab = nodes.select(
        F.col(key).cast("long").alias("k"), "tree_id", "node_id", "depth", "is_leaf", "split_feature", "split_value", "size"
    ).toArrow()
    model_tab = models.select(F.col(key).cast("long").alias("k"), "num_trees", "width").toArrow()
    cols = {name: node_tab.column(name).to_numpy(zero_copy_only=False) for name in node_tab.column_names}
    for name in ("split_feature", "split_value"):
        cols[name] = np.asarray(
            node_tab.column(name).cast(pa.float64()).fill_null(float("nan")).to_numpy(zero_copy_only=False)
        )
    order = np.argsort(cols["k"], kind="stable")
    cols = {name: values[order] for name, values in cols.items()}
    keys = cols["k"].astype(np.int64)
    out = {}
    for k, t, w in zip(
        model_tab.column("k").to_pylist(), model_tab.column("num_trees").to_pylist(), model_tab.column("width").to_pylist()
    ):
        sel = slice(*np.searchsorted(keys, [k, k + 1]))
        out[int(k)] = compile_forest(
            cols["tree_id"][sel],
            cols["node_id"][sel],
            cols["depth"][sel],
            cols["is_leaf"][sel],
            cols["split_feature"][sel],
            cols["split_value"][sel],
            cols["size"][sel],
            max(int(t or 0), 0),
            int(w or 0),
        )
    return out


def _batch_rows(keys: pa.Array, feats: pa.Array, forests: dict):
    """Yield (forest, row positions, feature matrix) per forest in a batch."""
    key_np = np.asarray(keys.fill_null(-(2**62)).to_numpy(zero_copy_only=False), dtype=np.int64)
    lengths = np.asarray(feats.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False), dtype=np.int64)
    offsets = np.asarray(feats.offsets.to_numpy(zero_copy_only=False), dtype=np.int64)
    flat = np.asarray(feats.values.fill_null(float("nan")).to_numpy(zero_copy_only=False), dtype=np.float64)
    for k in np.unique(key_np):
        forest = forests.get(int(k))
        if forest is None:
            continue
        pos = np.nonzero((key_np == k) & (lengths == forest.width))[0]
        if pos.size == 0:
            continue
        starts = offsets[pos]
        gather = starts[:, None] + np.arange(forest.width)[None, :]
        x = flat[gather] if forest.width else np.zeros((pos.size, 0))
        finite = np.isfinite(x).all(axis=1)
        pos, x = pos[finite], x[finite]
        yield forest, pos, x


def _mean_paths(keys: pa.Array, feats: pa.Array, forests: dict) -> pa.Array:
    """The mean path length of each row; null where its vector does not fit its forest."""
    out = np.zeros(len(keys))
    valid = np.zeros(len(keys), dtype=bool)
    for forest, pos, x in _batch_rows(keys, feats, forests):
        valid[pos] = True
        if forest.node_id.size:
            paths = forest.path_lengths(forest.walk(x))
            total = np.zeros(len(pos))
            for t in range(forest.num_trees):
                total += paths[:, t]
            out[pos] = total / max(forest.num_trees, 1)
    return pa.array(out, mask=~valid)


def _mean_paths_of_parts(keys: pa.Array, feats: pa.Array, forests: dict, sizes: tuple[int, ...]) -> pa.Array:
    """The mean path length of each row over each run of ``sizes`` trees; null where its vector does not fit."""
    out = np.zeros((len(keys), len(sizes)))
    valid = np.zeros(len(keys), dtype=bool)
    for forest, pos, x in _batch_rows(keys, feats, forests):
        valid[pos] = True
        if forest.node_id.size:
            for start in range(0, len(pos), WALKED_AT_ONCE):
                some = slice(start, start + WALKED_AT_ONCE)
                paths = forest.path_lengths(forest.walk(x[some]))
                first = 0
                for part, size in enumerate(sizes):
                    total = np.zeros(paths.shape[0])
                    for t in range(first, first + size):
                        total += paths[:, t]
                    out[pos[some], part] = total / max(size, 1)
                    first += size
    offsets = pa.array(np.arange(len(keys) + 1) * len(sizes), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(out.reshape(-1)), mask=pa.array(~valid))


_PATH_TYPE = "array<struct<tree_id:int,leaf_node_id:bigint,path_length:double>>"


def _tree_paths(keys: pa.Array, feats: pa.Array, forests: dict) -> pa.Array:
    """The leaf and path length of each row in each tree of its forest."""
    n = len(keys)
    per_row: list = [None] * n
    for forest, pos, x in _batch_rows(keys, feats, forests):
        if not forest.node_id.size:
            continue
        idx = forest.walk(x)
        paths = forest.path_lengths(idx)
        reached = forest.reached_leaf(idx)
        ids = forest.node_id[np.where(idx >= 0, idx, 0)] if forest.node_id.size else np.zeros(idx.shape, np.int64)
        leaf = np.where(reached, ids, -1)
        for j, p in enumerate(pos):
            per_row[p] = (leaf[j], paths[j])
    lengths = np.zeros(n, dtype=np.int64)
    tree_col, leaf_col, path_col = [], [], []
    for i, item in enumerate(per_row):
        if item is None:
            continue
        leaf, path = item
        keep = leaf >= 0
        t_ids = np.nonzero(keep)[0]
        lengths[i] = t_ids.size
        tree_col.append(t_ids.astype(np.int32))
        leaf_col.append(leaf[keep].astype(np.int64))
        path_col.append(path[keep])
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    values = pa.StructArray.from_arrays(
        [
            pa.array(np.concatenate(tree_col) if tree_col else np.zeros(0, np.int32), pa.int32()),
            pa.array(np.concatenate(leaf_col) if leaf_col else np.zeros(0, np.int64), pa.int64()),
            pa.array(np.concatenate(path_col) if path_col else np.zeros(0), pa.float64()),
        ],
        names=["tree_id", "leaf_node_id", "path_length"],
    )
    mask = np.array([item is None for item in per_row], dtype=bool)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=pa.array(mask))


def node_counts(nodes: DataFrame, key: str) -> dict[int, int]:
    """Node rows per forest (one small aggregate job)."""
    return {int(r[0]): int(r[1]) for r in nodes.groupBy(key).agg(F.count(F.lit(1))).collect()}


def _with_paths(points: DataFrame, nodes: DataFrame, models: DataFrame, key: str, features: str, out: str, kind: str,
                measure: Callable, counts: dict[int, int]) -> DataFrame:
    """``points`` with ``measure(keys, features, forests)`` of type ``kind`` as column ``out``."""
    ship_package(points.sparkSession)
    if sum(counts.values()) <= MAX_BROADCAST_NODES:
        shared = points.sparkSession.sparkContext.broadcast(compile_forests(nodes, models, key))

        @arrow_udf(kind)
        def measured(keys: pa.Array, feats: pa.Array) -> pa.Array:
            return measure(keys, feats, shared.value)

        return points.withColumn(out, measured(F.col(key).cast("long"), F.col(features)))

    forest = F.col(key).cast("long").alias("_forest")
    shares = stored(points.groupBy(forest).agg(F.ceil(F.count(F.lit(1)) / ROWS_PER_GROUP).alias("_shares")), "forest-shares")
    shapes = shares.join(models.select(forest, "num_trees", F.col("width").alias("_width")), "_forest", "left")
    dealt = shares.select(F.col("_forest").alias("_of"), F.col("_shares").alias("_among"))
    rows = points.withColumn("_forest", forest)
    rows = rows.join(broadcast_small(dealt), rows["_forest"] == dealt["_of"], "left").withColumn(
        "_share", F.pmod(F.xxhash64(*points.columns), F.coalesce("_among", F.lit(1)))).drop("_of", "_among")
    trees = nodes.select(forest, *NODE_COLUMNS)
    # A forest without nodes keeps one row, which says how many trees it has.
    trees = shapes.join(trees, "_forest", "left").withColumn(
        "_share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_shares") - 1)))
    columns = points.columns
    schema = StructType([*points.schema.fields, StructField(out, DataType.fromDDL(kind))])

    def score(rows: pa.Table, trees: pa.Table) -> pa.Table:
        forests = {}
        if trees.num_rows and trees["num_trees"][0].is_valid:
            shape = {n: trees[n][0].as_py() for n in ("_forest", "num_trees", "_width")}
            trees = trees.filter(pc.is_valid(trees["node_id"]))
            forests[shape["_forest"]] = compile_forest(
                *[trees[c].cast(pa.float64() if c.startswith("split") else trees[c].type).to_numpy() for c in NODE_COLUMNS],
                max(shape["num_trees"], 0), shape["_width"] or 0)
        results = [measure(b.column("_forest"), b.column(features), forests) for b in rows.to_batches(WALKED_AT_ONCE)]
        target = to_arrow_type(schema[out].dataType)
        return rows.select(columns).append_column(out, pa.chunked_array([r.cast(target) for r in results], target))

    return rows.groupBy("_forest", "_share").cogroup(trees.groupBy("_forest", "_share")).applyInArrow(score, schema)


def mean_path_lengths(
    points: DataFrame,
    nodes: DataFrame,
    models: DataFrame,
    key: str,
    features: str = "features",
    out: str = "avg_path_length",
    counts: dict[int, int] | None = None,
) -> DataFrame:
    """Add ``out``: mean path length of each row over its forest's trees.

    ``models`` has one row per forest: key, num_trees and width (the feature
    count the forest expects). Rows whose vector has another width or a
    non-finite value get null; forests with no trees give 0. ``counts`` bounds
    each forest's node rows; when absent the nodes are counted.
    """
    counts = node_counts(nodes, key) if counts is None else counts
    return _with_paths(points, nodes, models, key, features, out, "double", _mean_paths, counts)


def mean_path_lengths_of_parts(points: DataFrame, nodes: DataFrame, models: DataFrame, key: str, sizes: tuple[int, ...],
                               counts: dict[int, int], features: str = "features", out: str = "avg_path_lengths") -> DataFrame:
    """Add ``out``: the mean path lengths of each row over several forests of its key, in one walk.

    The forests follow one another in the key's tree ids; ``sizes`` gives how
    many trees each has. Otherwise as ``mean_path_lengths``.
    """
    return _with_paths(points, nodes, models, key, features, out, "array<double>", partial(_mean_paths_of_parts, sizes=sizes), counts)


def tree_path_lengths(
    points: DataFrame, nodes: DataFrame, models: DataFrame, key: str, features: str = "features"
) -> DataFrame:
    """One row per input row and tree: tree_id, leaf_node_id, path_length."""
    with_trees = _with_paths(points, nodes, models, key, features, "_paths", _PATH_TYPE, _tree_paths, node_counts(nodes, key))
    return with_trees.select(*points.columns, F.inline("_paths"))


def anomaly_score(avg_path: Column, c_psi: Column, num_trees: Column | None = None) -> Column:
    """2^(-avg_path / c(psi)); 0 when c(psi) is 0 or the forest has no trees."""
    trees_ok = F.lit(True) if num_trees is None else (num_trees > 0)
    return F.when(avg_path.isNull(), F.lit(None).cast("double")).when(
        trees_ok & (c_psi > 0), F.pow(F.lit(2.0), -avg_path / c_psi)
    ).otherwise(F.lit(0.0))
