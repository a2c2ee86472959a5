"""Fitting and scoring: known-value fixtures, invariants and detection quality."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from isospark.operators.detection import fit_and_score
from isospark.operators.forest import fit_forests


def _frame(spark, vectors, labels=None, key=0):
    rows = [(key, i, [float(v) for v in vec], (labels[i] if labels else "normal")) for i, vec in enumerate(vectors)]
    return spark.createDataFrame(rows, "k long, point_id long, features array<double>, label string")


def _params(spark, rows, seed=42):
    """Forest parameters (key, trees, sample size), all fitted with ``seed``."""
    return spark.createDataFrame([(*r, seed) for r in rows], "k long, num_trees int, sample_size int, seed long")


def test_forest_parameters_and_node_invariants(spark):
    rng = np.random.default_rng(0)
    pts = _frame(spark, rng.uniform(0, 100, size=(200, 5)))
    nodes, fparams = fit_forests(pts, _params(spark, [(0, 10, 50)]), "k")
    p = fparams.first()
    assert (p["psi"], p["depth_limit"]) == (50, 6)
    assert p["c_psi"] == pytest.approx(6.9780719260, abs=1e-9)
    rows = nodes.collect()
    assert {r["tree_id"] for r in rows} == set(range(10))
    for t in range(10):
        tree = [r for r in rows if r["tree_id"] == t]
        root = [r for r in tree if r["node_id"] == 1][0]
        assert root["size"] == 50
        assert sum(r["size"] for r in tree if r["is_leaf"]) == 50
        assert max(r["depth"] for r in tree) <= 6


def test_default_limits_for_256(spark):
    pts = _frame(spark, np.random.default_rng(1).normal(size=(300, 3)))
    _, fparams = fit_forests(pts, _params(spark, [(0, 100, 256)]), "k")
    p = fparams.first()
    assert p["depth_limit"] == 8 and p["c_psi"] > 0


def test_same_seed_same_forest_under_any_partitioning(spark):
    pts = _frame(spark, np.random.default_rng(2).normal(size=(150, 4)))
    prm = _params(spark, [(0, 8, 32)])
    a = sorted(tuple(r) for r in fit_forests(pts, prm, "k")[0].collect())
    b = sorted(tuple(r) for r in fit_forests(pts.repartition(7), prm, "k")[0].collect())
    assert a == b
    s1 = {r["point_id"]: r["anomaly_score"] for r in fit_and_score(pts, prm, "k")[0].collect()}
    s2 = {r["point_id"]: r["anomaly_score"] for r in fit_and_score(pts.repartition(5), prm, "k")[0].collect()}
    assert s1 == s2


def test_variable_sample_sizes(spark):
    pts = _frame(spark, np.random.default_rng(3).uniform(size=(200, 5)))
    nodes, _ = fit_forests(pts, _params(spark, [(0, 15, 50)]), "k", variable=True)
    roots = {r["tree_id"]: r["size"] for r in nodes.where("node_id = 1").collect()}
    assert len(roots) == 15
    for t, size in roots.items():
        want = 100 if t % 3 == 0 else 25 if t % 5 == 0 else 50
        assert size == want


def test_fewer_rows_than_sample_size(spark):
    pts = _frame(spark, [[1.0], [2.0], [3.0], [10.0]])
    scored, nodes, rows = fit_and_score(pts, _params(spark, [(0, 20, 256)]), "k")
    assert rows[0]["psi"] == 4 and rows[0]["depth_limit"] == 2
    roots = nodes.where("node_id = 1").select("size").distinct().collect()
    assert [r[0] for r in roots] == [4]
    scores = [r["anomaly_score"] for r in scored.collect()]
    assert all(0.0 <= s <= 1.0 for s in scores)


def test_constant_table_scores_one_half(spark):
    pts = _frame(spark, [[5.0, 5.0]] * 12)
    scored, _, _ = fit_and_score(pts, _params(spark, [(0, 10, 256)]), "k")
    assert {round(r["anomaly_score"], 12) for r in scored.collect()} == {0.5}


def test_zero_trees_score_zero_and_no_nodes(spark):
    pts = _frame(spark, [[1.0], [2.0], [3.0]])
    scored, nodes, _ = fit_and_score(pts, _params(spark, [(0, 0, 256)]), "k")
    assert nodes.count() == 0
    assert {(r["avg_path_length"], r["anomaly_score"]) for r in scored.collect()} == {(0.0, 0.0)}


def test_anomalies_outscore_normal_points(spark):
    rng = np.random.default_rng(4)
    normal = rng.uniform(45, 55, size=(90, 3))
    outliers = rng.uniform(200, 250, size=(10, 3))
    labels = ["normal"] * 90 + ["anomaly"] * 10
    pts = _frame(spark, np.vstack([normal, outliers]), labels)
    scored, _, _ = fit_and_score(pts, _params(spark, [(0, 50, 50)]), "k")
    means = dict(scored.groupBy("label").agg(F.avg("anomaly_score")).collect())
    assert means["anomaly"] > means["normal"]
    assert all(0.0 <= r["anomaly_score"] <= 1.0 for r in scored.collect())


def test_several_forests_at_once(spark):
    rng = np.random.default_rng(5)
    a = _frame(spark, rng.normal(size=(80, 2)), key=1)
    b = _frame(spark, rng.normal(size=(30, 4)), key=2)
    scored, nodes, rows = fit_and_score(a.unionByName(b), _params(spark, [(1, 5, 64), (2, 7, 16)]), "k")
    trees = dict(nodes.groupBy("k").agg(F.countDistinct("tree_id")).collect())
    assert trees == {1: 5, 2: 7}
    assert scored.where("anomaly_score is null").count() == 0
    assert scored.count() == 110
