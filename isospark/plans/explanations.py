"""Why a point is unusual: its score again with one feature made typical."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.operators.indexing import dense_index
from isospark.operators.ranking import top_n
from isospark.plans.saved_models import DEFAULT_TOP_N, ModelData, score_lines


def lower_medians(points: DataFrame, key: str, id_col: str) -> DataFrame:
    """(key, feature_index, typical_value): each feature's value at place floor((n - 1) / 2) in ascending order.

    The values are range-partitioned, so a hot group is sorted by many tasks.
    """
    values = points.select(key, id_col, F.posexplode("features").alias("feature_index", "typical_value"))
    placed = dense_index(values, [key, "feature_index"], ["typical_value", id_col], "_place", keep_input=False)
    middle = points.groupBy(key).agg(F.floor((F.count(F.lit(1)) - 1) / 2).alias("_place"))
    return placed.join(F.broadcast(middle), [key, "_place"]).select(key, "feature_index", "typical_value")


def explain_top_anomalies(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per saved model, top anomaly and feature: the score left when only that feature takes its median."""
    d = ModelData(spark, data_dir)
    top = top_n(d.scored, ["model_id"], "anomaly_score", "point_id", n)
    one = top.select("model_id", F.col("rank").cast("int"), "point_id", "features", "anomaly_score",
                     F.posexplode("features").alias("feature_index", "feature_value"))
    changed = one.join(lower_medians(d.points, "model_id", "point_id"), ["model_id", "feature_index"]).withColumn(
        "features", F.transform("features", lambda x, i: F.when(i == F.col("feature_index"), F.col("typical_value")).otherwise(x)))
    again = score_lines(changed.withColumnRenamed("anomaly_score", "_score"), d.nodes, d.model_shapes)
    return again.select("model_id", "rank", "point_id", "feature_index", "feature_value", "typical_value",
                        F.col("_score").alias("anomaly_score"), F.col("anomaly_score").alias("score_without"))
