"""A forest fitted on past orders and used on new ones; all orders are made up for the tests."""

import datetime
import math

from pyspark.sql import functions as F

from isospark.operators.detection import fit_and_score, fit_one
from isospark.plans.order_audit import order_vectors, score_new_orders


def test_vectors(spark):
    day = datetime.date(2001, 5, 1)
    orders = spark.createDataFrame([(1, day, 10.0), (2, day, 5.0), (3, None, 1.0), (4, day, None), (5, day, math.inf)],
                                   "o_orderkey long, o_orderdate date, o_totalprice double")
    items = spark.createDataFrame([(1, 2.0, 3.5), (1, 2.0, 3.5), (1, None, math.nan), (9, 1.0, 1.0)],
                                  "l_orderkey long, l_quantity double, l_extendedprice double")
    got = {r["o_orderkey"]: list(r["features"]) for r in order_vectors(orders, items).collect()}
    assert got == {1: [10.0, 3.0, 4.0, 7.0], 2: [5.0, 0.0, 0.0, 0.0]}


def test_a_fitted_forest_scores_any_table(spark):
    points = spark.createDataFrame([(i, [float(i % 17), float(i % 5)]) for i in range(300)], "point_id long, features array<double>")
    forest = fit_one(points, num_trees=20, sample_size=64, seed=3)
    params = spark.createDataFrame([(0, 20, 64, 3)], "k long, num_trees int, sample_size int, seed long")
    at_once, _, _ = fit_and_score(points.withColumn("k", F.lit(0).cast("long")), params, "k")
    expected = {r["point_id"]: r["anomaly_score"] for r in at_once.collect()}
    assert {r["point_id"]: r["anomaly_score"] for r in forest.score(points).collect()} == expected
    odd = spark.createDataFrame([("far", [500.0, -500.0]), ("wide", [1.0, 1.0, 1.0])], "name string, features array<double>")
    scores = {r["name"]: r["anomaly_score"] for r in forest.score(odd).collect()}
    assert scores["far"] > sorted(expected.values())[-10] and scores["wide"] is None
    assert [r["anomaly_score"] for r in fit_one(points.limit(0)).score(odd).where("name = 'far'").collect()] in ([0.0], [None])


def test_removing_new_orders_changes_no_score(spark, sf_small, tmp_path):
    first = {r["o_orderkey"]: r["anomaly_score"] for r in score_new_orders(spark, sf_small).collect()}
    spark.read.parquet(f"{sf_small}/lineitem.parquet").write.parquet(str(tmp_path / "lineitem.parquet"))
    orders = spark.read.parquet(f"{sf_small}/orders.parquet")
    orders.where("o_orderdate < '2001-01-01' OR o_orderkey % 3 = 0").write.parquet(str(tmp_path / "orders.parquet"))
    fewer = {r["o_orderkey"]: r["anomaly_score"] for r in score_new_orders(spark, str(tmp_path)).collect()}
    assert fewer and len(fewer) < len(first) and fewer == {k: first[k] for k in fewer}
