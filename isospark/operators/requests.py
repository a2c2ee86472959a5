"""Detection request checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def request_failures(requests: DataFrame, source_files: DataFrame) -> DataFrame:
    """Requests that cannot run, each with the first failing check.

    Checks in order: unknown_file, bad_trees (num_trees < 0), bad_sample
    (sample_size < 1), bad_top_n (top_n < 1), no_features (empty feature_pos),
    feature_out_of_range (a position < 0 or >= the file's n_columns).
    Zero trees is allowed.
    """
    files = source_files.select("file_id", F.col("n_columns").alias("_n_columns"))
    joined = requests.join(files, "file_id", "left")
    out_of_range = F.exists("feature_pos", lambda p: (p < 0) | (p >= F.col("_n_columns")))
    reason = (
        F.when(F.col("_n_columns").isNull(), F.lit("unknown_file"))
        .when(F.col("num_trees") < 0, F.lit("bad_trees"))
        .when(F.col("sample_size") < 1, F.lit("bad_sample"))
        .when(F.col("top_n") < 1, F.lit("bad_top_n"))
        .when(F.coalesce(F.size("feature_pos"), F.lit(0)) < 1, F.lit("no_features"))
        .when(out_of_range, F.lit("feature_out_of_range"))
    )
    return joined.select("request_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def valid_requests(requests: DataFrame, source_files: DataFrame) -> DataFrame:
    """Requests passing every check, with their file's layout attached.

    Adds ``n_columns`` and ``label_field``: the label position when it is
    non-negative, else null.
    """
    failures = request_failures(requests, source_files).select("request_id")
    files = source_files.select("file_id", "n_columns")
    return (
        requests.join(failures, "request_id", "left_anti")
        .join(files, "file_id", "inner")
        .withColumn("label_field", F.when(F.col("label_pos") >= 0, F.col("label_pos")))
    )
