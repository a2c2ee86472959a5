"""Table reports find what they should: extreme events and an inflated line item stand out.

A value far outside the fitted range shortens a row's path only at splits on
that feature, so a line item with one inflated column behaves like the most
extreme real rows in that column: above its own score and the median, though
not always above the 99th percentile when the other three columns are typical.
"""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from isospark.operators.scoring import anomaly_score, mean_path_lengths
from isospark.plans.table_outliers import event_outliers, lineitem_points, score_vectors
from isospark.sources.tables import read_table
from tests.conftest import data_root


def _dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


def test_extreme_event_values_score_higher_on_average(spark):
    data_dir = _dir("sf0.01")
    scores = event_outliers(spark, data_dir)
    values = read_table(spark, data_dir, "events").groupBy("event_id").agg(F.min("value").alias("value"))
    joined = scores.join(values, "event_id")
    cut = joined.agg(F.percentile_approx("value", 0.999, 100000)).first()[0]
    means = {r["high"]: r["m"] for r in joined.groupBy((F.col("value") > cut).alias("high"))
             .agg(F.avg("anomaly_score").alias("m")).collect()}
    assert means[True] > means[False]


def test_a_line_item_with_a_hundredfold_price_outscores_itself_and_the_median(spark):
    points = lineitem_points(read_table(spark, _dir("sf0.001"), "lineitem")).select("point_id", "features")
    scored, nodes, rows = score_vectors(points)
    models = spark.createDataFrame([(0, 100, rows[0]["width"])], "forest long, num_trees int, width int")
    first = points.orderBy("point_id").limit(1)
    inflated = first.select(
        F.lit(0).cast("long").alias("forest"), F.lit(-1).cast("long").alias("point_id"),
        F.array(F.col("features")[0], F.col("features")[1] * 100, F.col("features")[2], F.col("features")[3])
        .alias("features"),
    )
    moved = mean_path_lengths(inflated, nodes, models, "forest").select(
        anomaly_score(F.col("avg_path_length"), F.lit(rows[0]["c_psi"]), F.lit(100)).alias("s")
    ).first()["s"]
    own = scored.where(F.col("point_id") == first.first()["point_id"]).first()["anomaly_score"]
    median = scored.agg(F.percentile_approx("anomaly_score", 0.5, 100000)).first()[0]
    assert moved > own and moved > median


def test_line_items_are_ordered_by_columns_that_are_not_kept(spark, monkeypatch):
    from isospark.operators import indexing

    write, written = indexing.materialize, []
    monkeypatch.setattr(indexing, "materialize", lambda df, label: (written.append(df.columns), write(df, label))[1])
    items = spark.createDataFrame([(1, 1, 5.0, 2.0, 0.1, 0.0, c) for c in "cab"], "l_orderkey long, l_linenumber int, l_quantity double, "
                                  "l_extendedprice double, l_discount double, l_tax double, l_comment string")
    assert sorted(r["point_id"] for r in lineitem_points(items).collect()) == [0, 1, 2]
    assert "l_comment" not in written[0]
