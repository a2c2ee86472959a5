"""Results do not depend on broadcast size, nor on what a session has computed before."""

import os

import numpy as np
from pyspark.sql import functions as F

from isospark.operators import scoring
from isospark.operators.detection import fit_and_score
from isospark.plans import requests


def test_forests_dealt_to_tasks_give_the_same_bits(spark, monkeypatch):
    rng = np.random.default_rng(3)
    rows = [(k, i, [float(x) for x in rng.normal(size=3)]) for k in (1, 2) for i in range(200)]
    points = spark.createDataFrame(rows, "k long, point_id long, features array<double>").cache()
    params = spark.createDataFrame([(1, 12, 64, 1), (2, 5, 32, 1)], "k long, num_trees int, sample_size int, seed long")
    models = spark.createDataFrame([(1, 12, 3), (2, 5, 3)], "k long, num_trees int, width int")
    whole, nodes, _ = fit_and_score(points, params, "k")
    nodes = nodes.cache()
    paths = {tuple(r) for r in scoring.tree_path_lengths(points.drop("features").join(points, ["k", "point_id"]), nodes, models, "k")
             .select("k", "point_id", "tree_id", "leaf_node_id", "path_length").collect()}
    expected = {(r["k"], r["point_id"]): r["avg_path_length"] for r in whole.collect()}
    monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", 150)
    monkeypatch.setattr(scoring, "ROWS_PER_GROUP", 60)
    monkeypatch.setattr(scoring, "WALKED_AT_ONCE", 7)
    got = scoring.mean_path_lengths(points, nodes, models, "k").collect()
    assert {(r["k"], r["point_id"]): r["avg_path_length"] for r in got} == expected
    blocks = scoring.tree_path_lengths(points, nodes, models, "k")
    assert {tuple(r) for r in blocks.select("k", "point_id", "tree_id", "leaf_node_id", "path_length").collect()} == paths


def test_rows_that_no_forest_fits(spark, monkeypatch):
    rows = [(1, [1.0]), (1, [1.0, 2.0]), (1, None), (1, [float("nan")]), (2, [1.0]), (3, [1.0]), (None, [1.0])]
    points = spark.createDataFrame(rows, "k int, features array<double>")
    nodes = spark.createDataFrame([(1, 0, 1, 0, True, None, None, 2)], (
        "k int, tree_id int, node_id long, depth int, is_leaf boolean, split_feature int, split_value double, size long"))
    models = spark.createDataFrame([(1, 1, 1), (2, 0, 1)], "k int, num_trees int, width int")
    for limit in (10, 0):
        monkeypatch.setattr(scoring, "MAX_BROADCAST_NODES", limit)
        out = scoring.mean_path_lengths(points, nodes, models, "k")
        found = sorted(((r["k"] or 0, r["avg_path_length"]) for r in out.collect()), key=repr)
        assert found == [(0, None), (1, 1.0), (1, None), (1, None), (1, None), (2, 0.0), (3, None)]



def test_new_lines_are_seen_in_the_same_session(spark, sf_small, tmp_path):
    for name in ("source_files", "detect_requests"):
        os.symlink(os.path.join(sf_small, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    lines = spark.read.parquet(os.path.join(sf_small, "file_rows.parquet"))
    target = str(tmp_path / "file_rows.parquet")
    lines.write.parquet(target)
    points, rejected = (f(spark, str(tmp_path)).count() for f in (requests.load_request_points, requests.quarantine_invalid_lines))
    # Made-up arrivals: every line once more, as a new delivery further down its file.
    lines.withColumns({"row_id": F.col("row_id") + 10**9, "line_no": F.col("line_no") + 10**9}).write.mode("append").parquet(target)
    assert requests.load_request_points(spark, str(tmp_path)).count() == 2 * points
    assert requests.quarantine_invalid_lines(spark, str(tmp_path)).count() == 2 * rejected
