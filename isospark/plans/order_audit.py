"""Picking out new orders worth an audit, with a forest fitted on past ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.operators.detection import fit_one
from isospark.operators.ranking import rank_by_score
from isospark.runtime import stored
from isospark.sources.tables import read_table

NEW_FROM = "2001-01-01"


def _finite(value: str) -> Column:
    v = F.col(value).cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def order_vectors(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Each dated order's total price, number of items, their quantity and their price, also as ``features``.

    Missing and non-finite item values add nothing; orders without a date or a
    finite total price are left out. Items are added up before they meet their
    orders, as decimals, so sums do not depend on the order of rows.
    """
    total = lambda c: F.coalesce(F.sum(_finite(c).try_cast("decimal(38,6)")), F.lit(0)).cast("double")
    items = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.lit(1)).alias("items"), total("l_quantity").alias("quantity"), total("l_extendedprice").alias("items_price"))
    dated = orders.select("o_orderkey", "o_orderdate", _finite("o_totalprice").alias("o_totalprice")).dropna()
    joined = dated.join(items, "o_orderkey", "left").fillna(0, ["items", "quantity", "items_price"])
    return joined.withColumn("features", F.array(
        "o_totalprice", F.col("items").cast("double"), "quantity", "items_price"))


def score_new_orders(spark: SparkSession, data_dir: str, new_from: str = NEW_FROM) -> DataFrame:
    """Orders dated ``new_from`` or later, scored and ranked by a forest fitted on all earlier ones."""
    vectors = stored(order_vectors(read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")), "orders")
    is_new = F.col("o_orderdate") >= F.lit(new_from).cast("date")
    forest = fit_one(vectors.where(~is_new), id_col="o_orderkey")
    scored = forest.score(vectors.where(is_new)).withColumn("_one", F.lit(0))
    return rank_by_score(scored, ["_one"], "anomaly_score", "o_orderkey").select(
        "o_orderkey", "o_totalprice", F.col("items").cast("long"), "quantity", "items_price", "anomaly_score",
        F.col("rank").cast("long"))
