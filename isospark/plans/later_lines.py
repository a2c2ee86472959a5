"""Forests fitted on the past, saved, loaded again and used on the lines measured since."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.operators.forest import fit_forests
from isospark.operators.scoring import anomaly_score, mean_path_lengths
from isospark.plans.requests import RequestData
from isospark.runtime import job_output_root
from isospark.sources.runs import load_forests, save_forests


def score_with_saved(points: DataFrame, path: str, key: str) -> DataFrame:
    """Score ``points`` (key, features) with the forests last saved under ``path``; keys without one are left out."""
    nodes, params = load_forests(points.sparkSession, path)
    fitted = params.where("n > 0").select(key, "c_psi", F.col("num_trees").alias("_trees"))
    known = points.join(F.broadcast(fitted), key)
    scored = mean_path_lengths(known, nodes, params.select(key, "num_trees", "width"), key)
    score = anomaly_score(F.col("avg_path_length"), F.col("c_psi"), F.col("_trees"))
    return scored.withColumn("anomaly_score", score).drop("c_psi", "_trees")


def score_later_lines(spark: SparkSession, data_dir: str, forest_path: str | None = None) -> DataFrame:
    """Per valid request, fit on the lines measured before it was made and score those measured since.

    Forests are saved under ``forest_path`` (a fresh job folder when not given),
    where a later save replaces them. Requests without earlier lines are
    reported and give no rows.
    """
    d = RequestData(spark, data_dir, ("observed_at",))
    asked = d.valid.select("request_id", "requested_at")
    points = d.assessed.where("reason is null").join(F.broadcast(asked), "request_id").select(
        "request_id", "row_id", "features", "label", (F.col("observed_at") < F.col("requested_at")).alias("_earlier"))
    nodes, params = fit_forests(points.where("_earlier"), d.forest_inputs(), "request_id", id_col="row_id")
    path = forest_path or job_output_root(spark, "earlier-forests")
    save_forests(nodes, params, path)
    for r in params.where("n = 0").orderBy("request_id").toLocalIterator():
        print(f"request {r['request_id']}: no lines measured before it was made")
    return score_with_saved(points.where("not _earlier"), path, "request_id").select(
        "request_id", "row_id", "label", "avg_path_length", "anomaly_score")
