"""Isolation-forest outlier reports over ordinary tables.

Each job turns a table's numeric columns into vectors, fits one forest of 100
trees with 256 rows per tree and seed 42 (psi = min(256, n)), scores every
row and ranks rows by score, highest first, with the row id breaking ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from isospark.operators.detection import finite_vector, fit_and_score
from isospark.operators.ranking import rank_by_score
from isospark.runtime import local_frame
from isospark.sources.tables import read_table

NUM_TREES = 100
SAMPLE_SIZE = 256
SEED = 42


def single_forest_params(spark: SparkSession, key: str = "forest", num_trees: int = NUM_TREES,
                         sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """A one-row parameter table for a single forest keyed 0."""
    schema = StructType(
        [
            StructField(key, LongType()),
            StructField("num_trees", IntegerType()),
            StructField("sample_size", IntegerType()),
            StructField("seed", LongType()),
        ]
    )
    return local_frame(spark, [(0, num_trees, sample_size, seed)], schema)


def score_vectors(points: DataFrame, num_trees: int = NUM_TREES, sample_size: int = SAMPLE_SIZE,
                  seed: int = SEED) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit one forest on ``points`` (point_id, features) and score them all."""
    keyed = points.withColumn("forest", F.lit(0).cast("long"))
    params = single_forest_params(points.sparkSession, "forest", num_trees, sample_size, seed)
    scored, nodes, fparams = fit_and_score(keyed, params, "forest")
    return scored, nodes, fparams


def embedding_points(embeddings: DataFrame) -> DataFrame:
    """Embedding vectors as points: vec_id is the id, elements cast to double."""
    return embeddings.select(
        F.col("vec_id").cast("long").alias("point_id"), F.col("embedding").cast("array<double>").alias("features")
    ).where(finite_vector())


def embedding_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding scored by a forest fitted on all embeddings, ranked."""
    points = embedding_points(read_table(spark, data_dir, "embeddings"))
    scored, _, _ = score_vectors(points)
    ranked = rank_by_score(scored.drop("features"), ["forest"], "anomaly_score", "point_id")
    return ranked.select(
        F.col("point_id").alias("vec_id"), "avg_path_length", "anomaly_score", F.col("rank").cast("long").alias("rank")
    )


def event_vectors(events: DataFrame) -> DataFrame:
    """Each event's id, time and vector [value, hour of ts, props.k]."""
    k = F.get_json_object(F.col("props"), "$.k").try_cast("double")
    feats = F.array(F.col("value").cast("double"), F.hour(F.col("ts")).cast("double"), k)
    return events.select(F.col("event_id").cast("long").alias("point_id"), feats.alias("features"), F.col("ts"))


def event_points(events: DataFrame) -> DataFrame:
    """Event vectors; events lacking a finite value or k are dropped.

    Repeated event ids keep one deterministic row (the smallest by timestamp,
    value and k).
    """
    kept = event_vectors(events).where(finite_vector())
    return kept.groupBy("point_id").agg(F.min(F.struct("ts", "features"))["features"].alias("features"))


def event_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unusual events by value, hour of day and the numeric property k; prints how many events lack one of them."""
    events = read_table(spark, data_dir, "events")
    points = event_points(events)
    dropped = event_vectors(events).where(~finite_vector()).count()
    print(f"events dropped for a missing or non-finite value or k: {dropped}")
    scored, _, _ = score_vectors(points)
    ranked = rank_by_score(scored.drop("features"), ["forest"], "anomaly_score", "point_id")
    return ranked.select(F.col("point_id").alias("event_id"), "anomaly_score", F.col("rank").cast("long"))


LINEITEM_FEATURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def lineitem_points(lineitem: DataFrame) -> DataFrame:
    """Line items as points numbered 0..n-1 in the order of all their columns."""
    from isospark.operators.indexing import dense_index

    cols = lineitem.columns
    feats = F.array(*[F.col(c).cast("double") for c in LINEITEM_FEATURES])
    rows = lineitem.where(F.forall(feats, lambda x: x.isNotNull())).withColumn("features", feats)
    rows = rows.where(finite_vector()).withColumn("forest", F.lit(0).cast("long"))
    # All columns give the order, but only these go on; the table is cheaper to read twice than to keep.
    numbered = dense_index(rows, ["forest"], cols, "point_id", keep_input=False, kept=["l_orderkey", "l_linenumber", "features"])
    return numbered.select("point_id", "l_orderkey", "l_linenumber", "features")


def lineitem_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line item scored on quantity, price, discount and tax."""
    points = lineitem_points(read_table(spark, data_dir, "lineitem"))
    scored, _, _ = score_vectors(points)
    ranked = rank_by_score(scored.drop("features"), ["forest"], "anomaly_score", "point_id")
    return ranked.select(
        "point_id", F.col("l_orderkey").cast("long"), F.col("l_linenumber").cast("int"), "anomaly_score",
        F.col("rank").cast("long"),
    )


SMALL_TABLES = (("customer", "c_custkey", "c_acctbal"), ("supplier", "s_suppkey", "s_acctbal"))


def small_table_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests on tables that may hold fewer rows than the sample size.

    One forest per table, keyed by its position in the list; psi is
    min(256, n), so every tree then uses all rows.
    """
    parts = []
    for i, (name, id_col, value) in enumerate(SMALL_TABLES):
        t = read_table(spark, data_dir, name)
        parts.append(
            t.select(
                F.lit(i).cast("long").alias("forest"),
                F.lit(name).alias("table_name"),
                F.col(id_col).cast("long").alias("point_id"),
                F.array(F.col(value).cast("double")).alias("features"),
            ).where(finite_vector())
        )
    points = parts[0]
    for p in parts[1:]:
        points = points.unionByName(p)
    schema = StructType(
        [StructField("forest", LongType()), StructField("num_trees", IntegerType()),
         StructField("sample_size", IntegerType()), StructField("seed", LongType())]
    )
    params = local_frame(spark, [(i, NUM_TREES, SAMPLE_SIZE, SEED) for i in range(len(SMALL_TABLES))], schema)
    scored, _, _ = fit_and_score(points, params, "forest")
    return scored.select("table_name", F.col("point_id").alias("id"), "anomaly_score")


def orders_sample_exact(spark: SparkSession, data_dir: str, k: int = 256, seed: int = SEED) -> DataFrame:
    """Exactly min(k, n) distinct orders drawn uniformly, reproducibly from ``seed``."""
    from isospark.operators.sampling import sample_exact

    orders = read_table(spark, data_dir, "orders").select(
        F.lit(0).cast("long").alias("forest"), F.col("o_orderkey").cast("long"), "o_totalprice"
    )
    schema = StructType([StructField("forest", LongType()), StructField("seed", LongType()), StructField("k", LongType())])
    params = local_frame(spark, [(0, seed, k)], schema)
    got = sample_exact(orders, params, "forest", "o_orderkey", ["o_totalprice"])
    return got.select("o_orderkey", "o_totalprice")


def orders_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order amounts written as labelled six-decimal CSV and loaded back as points."""
    from isospark.operators.indexing import dense_index
    from isospark.runtime import job_output_root
    from isospark.sources.csv_points import read_csv_points, write_points_csv

    orders = read_table(spark, data_dir, "orders")
    feats = F.array(F.col("o_totalprice").cast("double"), F.col("o_custkey").cast("double"))
    rows = orders.select(
        F.lit(0).cast("long").alias("_set"), F.col("o_orderkey").cast("long"), feats.alias("features"),
        F.coalesce(F.col("o_orderstatus"), F.lit("")).alias("label"),
    ).where(F.forall("features", lambda x: x.isNotNull()))
    ordered = dense_index(rows, ["_set"], ["o_orderkey"], "position")
    root = job_output_root(spark, "orders-csv")
    write_points_csv(ordered, "_set", "position", root)
    back = read_csv_points(spark, f"{root}/_set=0", [0, 1], 2, header=True)
    keys = ordered.select(F.col("position").alias("point_id"), "o_orderkey")
    return back.join(keys, "point_id").select("point_id", "o_orderkey", "features", "label")
