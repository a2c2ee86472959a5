"""Detection measured on generated data: counts against a brute-force recount, and a quality bar."""

from __future__ import annotations

from pyspark.sql import functions as F

from isospark.operators.detection import fit_and_score
from isospark.plans.synthetic import detection_quality
from isospark.sources.synthetic import generate, spec_frame


def _data(spark):
    specs = spec_frame(spark, [(1, "gaussian", 600, 4, 0.05, 3), (2, "clusters", 400, 3, 0.1, 4)], "k")
    return generate(specs, "k").select("k", F.col("row_id").alias("point_id"), "features", "label")


def _params(spark):
    return spark.createDataFrame([(1, 50, 128, 9), (2, 50, 128, 9)], "k long, num_trees int, sample_size int, seed long")


def test_counts_match_a_recount_of_the_scores(spark):
    data = _data(spark)
    got = {r["k"]: r for r in detection_quality(data, _params(spark), "k").collect()}
    scored, _, _ = fit_and_score(data, _params(spark), "k")
    rows = scored.select("k", "point_id", "label", "anomaly_score").collect()
    for k in (1, 2):
        mine = sorted((r for r in rows if r["k"] == k), key=lambda r: (-r["anomaly_score"], r["point_id"]))
        m = sum(r["label"] == "anomaly" for r in mine)
        tp = sum(r["label"] == "anomaly" for r in mine[:m])
        assert (got[k]["n"], got[k]["anomalies"], got[k]["true_positives"]) == (len(mine), m, tp)
        assert got[k]["recall"] == tp / m


def test_generated_anomalies_are_found(spark):
    for r in detection_quality(_data(spark), _params(spark), "k").collect():
        assert r["mean_score_anomaly"] > r["mean_score_normal"]
        assert r["recall"] >= 0.8
