"""Physical plans: scoring adds no shuffle, and lines are never shuffled on their file key."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

from isospark.operators.detection import fit_and_score
from isospark.operators.prepare import request_lines
from isospark.runtime import broadcast_small

SHUFFLE = re.compile(r"Exchange (hashpartitioning|rangepartitioning|SinglePartition|RoundRobinPartitioning)")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_is_a_narrow_map_over_the_points(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(0, i, [float(x) for x in rng.normal(size=3)]) for i in range(300)]
    path = str(tmp_path / "points")
    spark.createDataFrame(rows, "k long, point_id long, features array<double>").write.parquet(path)
    points = spark.read.parquet(path)
    params = spark.createDataFrame([(0, 10, 64, 1)], "k long, num_trees int, sample_size int, seed long")
    scored, _, _ = fit_and_score(points, params, "k")
    plan = _plan(scored.select("point_id", "anomaly_score"))
    assert "ArrowEvalPython" in plan
    assert not SHUFFLE.search(plan), plan


def test_lines_meet_requests_through_a_broadcast(spark):
    lines = spark.range(2000).select(
        F.col("id").alias("row_id"), (F.col("id") % 3).alias("file_id"), F.array(F.lit("1")).alias("cells")
    )
    requests = spark.createDataFrame([(1, 0), (2, 1)], "request_id long, file_id long")
    joined = request_lines(lines, requests, ["request_id"])
    plan = _plan(joined)
    assert "BroadcastHashJoin" in plan
    assert not SHUFFLE.search(plan), plan
    assert joined.count() == 2000 * 2 // 3 + (1 if 2000 % 3 == 2 else 0)


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(5)
    big_side = spark.range(1000).withColumnRenamed("id", "k")
    hinted = big_side.join(broadcast_small(small, max_rows=10), big_side["k"] == small["id"])
    assert "BroadcastHashJoin" in _plan(hinted)
    assert broadcast_small(small, max_rows=2) is small
