"""Embedding outliers: copies moved far outside the data outrank every original vector."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from isospark.operators.scoring import anomaly_score, mean_path_lengths
from isospark.plans.table_outliers import embedding_points, score_vectors
from isospark.sources.tables import read_table
from tests.conftest import data_root


def test_shifted_copies_rank_above_all_originals(spark):
    points = embedding_points(read_table(spark, os.path.join(data_root(), "sf0.001"), "embeddings"))
    scored, nodes, rows = score_vectors(points)
    width = rows[0]["width"]
    models = spark.createDataFrame([(0, 100, width)], "forest long, num_trees int, width int")
    shifted = points.select(
        F.lit(0).cast("long").alias("forest"), (F.col("point_id") + F.lit(10**9)).alias("point_id"),
        F.transform("features", lambda x: x + F.lit(100.0)).alias("features"),
    )
    moved = mean_path_lengths(shifted, nodes, models, "forest").withColumn(
        "anomaly_score", anomaly_score(F.col("avg_path_length"), F.lit(rows[0]["c_psi"]), F.lit(100))
    )
    lowest_moved = moved.agg(F.min("anomaly_score")).first()[0]
    highest_original = scored.agg(F.max("anomaly_score")).first()[0]
    assert lowest_moved > highest_original
    assert 0.0 <= highest_original <= 1.0 and lowest_moved <= 1.0
