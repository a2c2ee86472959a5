"""Scores do not depend on Arrow batch size or row order, and equal a plain tree walk."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from isospark.functions.pathlen import c_value
from isospark.operators.detection import fit_and_score


def _points(spark):
    rng = np.random.default_rng(21)
    normal = rng.normal(size=(180, 3))
    odd = rng.uniform(6, 9, size=(8, 3))
    # Repeated vectors, and one column where half the values are equal, give ties.
    repeated = np.tile([[0.5, 0.5, 0.5]], (12, 1))
    x = np.vstack([normal, odd, repeated])
    x[:, 2] = np.where(np.arange(len(x)) % 2 == 0, x[:, 2], 1.0)
    rows = [(0, i, [float(v) for v in x[i]]) for i in range(len(x))]
    return spark.createDataFrame(rows, "k long, point_id long, features array<double>")


def _params(spark):
    return spark.createDataFrame([(0, 25, 64, 13)], "k long, num_trees int, sample_size int, seed long")


def _scores(df):
    return {r["point_id"]: (r["avg_path_length"], r["anomaly_score"]) for r in df.collect()}


def test_batch_size_and_row_order_do_not_change_scores(spark):
    pts = _points(spark)
    base = _scores(fit_and_score(pts, _params(spark), "k")[0])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        small_batches = _scores(fit_and_score(pts, _params(spark), "k")[0])
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    reordered = _scores(fit_and_score(pts.orderBy(F.rand(3)).repartition(5), _params(spark), "k")[0])
    assert base == small_batches == reordered
    assert all(0.0 <= s <= 1.0 for _, s in base.values())


def test_scores_equal_a_plain_walk_of_the_node_table(spark):
    pts = _points(spark)
    scored, nodes, rows = fit_and_score(pts, _params(spark), "k")
    c_psi = rows[0]["c_psi"]
    tree = {}
    for r in nodes.collect():
        tree[(r["tree_id"], r["node_id"])] = r
    got = _scores(scored)
    for p in pts.collect():
        total = 0.0
        for t in range(25):
            node = tree[(t, 1)]
            while not node["is_leaf"]:
                go_left = p["features"][node["split_feature"]] < node["split_value"]
                node = tree[(t, 2 * node["node_id"] + (0 if go_left else 1))]
            total += node["depth"] + c_value(node["size"])
        mean = total / 25
        path, score = got[p["point_id"]]
        assert math.isclose(path, mean, rel_tol=1e-12, abs_tol=1e-12)
        assert math.isclose(score, 2.0 ** (-mean / c_psi), rel_tol=1e-12)
