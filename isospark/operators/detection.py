"""Fit-and-score in one call: forests per key, then every row scored."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from isospark.operators.forest import fit_forests, node_bounds
from isospark.operators.scoring import anomaly_score, mean_path_lengths
from isospark.runtime import local_frame, stored


def _model_schema(key: str) -> StructType:
    return StructType(
        [
            StructField(key, LongType()),
            StructField("num_trees", IntegerType()),
            StructField("width", IntegerType()),
            StructField("c_psi", DoubleType()),
        ]
    )


def finite_vector(features: str = "features") -> F.Column:
    """True when the vector is non-null and every element is a finite number."""
    return F.coalesce(
        F.forall(features, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))), F.lit(False)
    )


def fit_and_score(
    points: DataFrame,
    params: DataFrame,
    key: str,
    id_col: str = "point_id",
    features: str = "features",
    variable: bool = False,
) -> tuple[DataFrame, DataFrame, list]:
    """Fit a forest per key and score every point of that key.

    ``params``: key, num_trees, sample_size, seed. Returns (scored points with
    avg_path_length and anomaly_score, nodes, forest parameter rows).
    """
    nodes, fparams = fit_forests(points, params, key, id_col, features, variable)
    rows = fparams.collect()
    spark = points.sparkSession
    models = local_frame(
        spark,
        [(int(r[key]), int(r["num_trees"]), int(r["width"]), float(r["c_psi"])) for r in rows],
        _model_schema(key),
    )
    scored = mean_path_lengths(
        points, nodes, models.drop("c_psi"), key, features, counts=node_bounds(rows, key, variable)
    )
    norm = F.broadcast(models.select(key, "c_psi", F.col("num_trees").alias("_trees")))
    scored = scored.join(norm, key, "left")
    scored = scored.withColumn(
        "anomaly_score", anomaly_score(F.col("avg_path_length"), F.col("c_psi"), F.col("_trees"))
    ).drop("c_psi", "_trees")
    return scored, nodes, rows


class FittedForest(NamedTuple):
    """One forest, ready to score any table of vectors as wide as those it was fitted on."""

    nodes: DataFrame
    shape: DataFrame

    def score(self, points: DataFrame, features: str = "features") -> DataFrame:
        """``points`` with avg_path_length and anomaly_score; both null where a vector does not fit."""
        shape = self.shape.first()
        keyed = points.withColumn("_one", F.lit(0).cast("long"))
        scored = mean_path_lengths(keyed, self.nodes, self.shape.drop("c_psi"), "_one", features).drop("_one")
        return scored.withColumn("anomaly_score", anomaly_score(
            F.col("avg_path_length"), F.lit(shape["c_psi"]), F.lit(shape["num_trees"])))


def fit_one(points: DataFrame, num_trees: int = 100, sample_size: int = 256, seed: int = 42,
            id_col: str = "point_id", features: str = "features") -> FittedForest:
    """Fit a forest on the vectors of one table, to score others with; ``id_col`` tells its rows apart.

    Without points, or with a single one, every score is 0.
    """
    spark = points.sparkSession
    fields = [StructField("_one", LongType()), StructField("num_trees", IntegerType()),
              StructField("sample_size", IntegerType()), StructField("seed", LongType())]
    params = local_frame(spark, [(0, num_trees, sample_size, seed)], StructType(fields))
    keyed = stored(points.select(F.lit(0).cast("long").alias("_one"), id_col, features), "fit-points")
    nodes, fitted = fit_forests(keyed, params, "_one", id_col, features)
    r = fitted.first()
    shape = (0, num_trees, int(r["width"] or 0), float(r["c_psi"] or 0)) if r else (0, 0, 0, 0.0)
    return FittedForest(stored(nodes, "forest"), local_frame(spark, [shape], _model_schema("_one")))
