"""Counting anomalies among the highest scores, and scoring by several forests in one walk."""

import random

from isospark.operators.forest import fit_forests, node_bounds
from isospark.operators.scoring import mean_path_lengths, mean_path_lengths_of_parts


def test_several_forests_in_one_walk_score_as_each_alone(spark):
    rng = random.Random(6)
    points = spark.createDataFrame([(0, i, [rng.random(), rng.gauss(0, 1)]) for i in range(120)],
                                   "k long, point_id long, features array<double>")
    sizes, alone, joined, bound = (3, 5), [], None, 0
    for part, trees in enumerate(sizes):
        params = spark.createDataFrame([(0, trees, 32, 40 + part)], "k long, num_trees int, sample_size int, seed long")
        nodes, fitted = fit_forests(points, params, "k")
        rows = {r["point_id"]: r["avg_path_length"] for r in mean_path_lengths(points, nodes, fitted, "k").collect()}
        alone.append(rows)
        bound += node_bounds(fitted.collect(), "k")[0]
        moved = nodes.withColumn("tree_id", nodes["tree_id"] + sum(sizes[:part]))
        joined = moved if joined is None else joined.unionByName(moved)
    models = spark.createDataFrame([(0, sum(sizes), 2)], "k long, num_trees int, width int")
    for r in mean_path_lengths_of_parts(points, joined, models, "k", sizes, {0: bound}).collect():
        assert r["avg_path_lengths"] == [rows[r["point_id"]] for rows in alone]
