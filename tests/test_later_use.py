"""Saved forests, explanations and tuning."""

import os

import numpy as np

from isospark.operators.detection import fit_and_score
from isospark.operators.forest import fit_forests
from isospark.plans.explanations import explain_top_anomalies, lower_medians
from isospark.plans.later_lines import score_later_lines, score_with_saved
from isospark.sources.runs import save_forests

SMALL = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def points(spark, n, shift=0.0):
    rng = np.random.default_rng(3)
    rows = [(1, i, [float(x) + shift for x in rng.normal(size=3)]) for i in range(n)]
    return spark.createDataFrame(rows, "k long, point_id long, features array<double>")


def test_a_loaded_forest_scores_like_the_fitted_one(spark, tmp_path):
    data = points(spark, 200)
    params = spark.createDataFrame([(1, 20, 64, 5)], "k long, num_trees int, sample_size int, seed long")
    fitted = {r["point_id"]: r["anomaly_score"] for r in fit_and_score(data, params, "k")[0].collect()}
    path = str(tmp_path / "forests")
    save_forests(*fit_forests(points(spark, 200, 50.0), params, "k"), path)
    save_forests(*fit_forests(data, params, "k"), path)  # replaces the first
    assert {r["point_id"]: r["anomaly_score"] for r in score_with_saved(data, path, "k").collect()} == fitted


def test_lower_medians_equal_sorted_middles(spark):
    for n in (1, 6, 7):
        data = points(spark, n)
        want = np.sort(np.array([r["features"] for r in data.collect()]), axis=0)[(n - 1) // 2]
        got = lower_medians(data, "k", "point_id").orderBy("feature_index").collect()
        assert [r["typical_value"] for r in got] == list(want)


def test_typical_features_leave_scores_unchanged(spark):
    rows = explain_top_anomalies(spark, SMALL, 3).collect()
    assert rows and len({(r["model_id"], r["rank"], r["feature_index"]) for r in rows}) == len(rows)
    assert all(r["score_without"] == r["anomaly_score"] for r in rows if r["feature_value"] == r["typical_value"])
    assert any(r["score_without"] < r["anomaly_score"] for r in rows)


def test_later_anomalies_score_higher(spark):
    rows = score_later_lines(spark, SMALL).where("anomaly_score > 0 and label in ('normal', 'anomaly')").collect()
    mean = {label: np.mean([r["anomaly_score"] for r in rows if r["label"] == label]) for label in ("normal", "anomaly")}
    assert mean["anomaly"] > mean["normal"]
