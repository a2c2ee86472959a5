"""Aggregations over points, lines and timing logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def feature_ranges(points: DataFrame, widths: DataFrame, key: str) -> DataFrame:
    """Min and max of every feature index per key; (0, 0) for keys with no points.

    ``widths`` has one row per key with ``width``, the vector length.
    """
    exploded = points.select(key, F.posexplode("features").alias("feature_index", "v"))
    agg = exploded.groupBy(key, "feature_index").agg(F.min("v").alias("min_value"), F.max("v").alias("max_value"))
    slots = widths.select(
        key,
        F.explode(F.when(F.col("width") > 0, F.sequence(F.lit(0), F.col("width") - 1)).otherwise(
            F.array().cast("array<int>"))).alias("feature_index"),
    )
    return slots.join(agg, [key, "feature_index"], "left").select(
        key,
        F.col("feature_index").cast("int").alias("feature_index"),
        F.coalesce("min_value", F.lit(0.0)).alias("min_value"),
        F.coalesce("max_value", F.lit(0.0)).alias("max_value"),
    )


def identical_groups(points: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Per key: point count, whether all vectors are equal, distinct vectors.

    Distinct vectors are found by grouping on the vector itself, so a hot key
    is spread over many tasks by its vectors.
    """
    per_vector = points.groupBy(key, "features").agg(F.count(F.lit(1)).alias("c"))
    per_key = per_vector.groupBy(key).agg(F.sum("c").alias("points"), F.count(F.lit(1)).alias("distinct_vectors"))
    return keys.select(key).join(per_key, key, "left").select(
        key,
        F.coalesce("points", F.lit(0)).cast("long").alias("points"),
        (F.coalesce("distinct_vectors", F.lit(0)) <= 1).alias("all_identical"),
        F.coalesce("distinct_vectors", F.lit(0)).cast("long").alias("distinct_vectors"),
    )


def run_time_summary(runs: DataFrame) -> DataFrame:
    """Mean time and run count per (dataset, mode, threads), ignoring null times.

    Strings are compared exactly and repeated rows count each time.
    """
    return (
        runs.where(F.col("time_seconds").isNotNull())
        .groupBy("dataset", "mode", "threads")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("time_seconds").alias("mean_time"))
    )


def speedup_vs_baseline(summary: DataFrame) -> DataFrame:
    """Each row's speedup over its data set's (sequential, 1 thread) mean.

    Data sets without that baseline are dropped; a zero mean gives null.
    """
    base = summary.where((F.col("mode") == "sequential") & (F.col("threads") == 1)).select(
        "dataset", F.col("mean_time").alias("_base")
    )
    return summary.join(base, "dataset", "inner").select(
        "dataset",
        "mode",
        "threads",
        "mean_time",
        F.when(F.col("mean_time") != 0, F.col("_base") / F.col("mean_time")).alias("speedup"),
    )


def throughput(summary: DataFrame, datasets: DataFrame) -> DataFrame:
    """Rows per second and speedup of each ``run_time_summary`` row, with times in seconds.

    ``datasets`` gives each data set's size and the unit of its sequential
    times; all others are in milliseconds. Data sets that it lacks keep their
    rows with nulls. Speedups are over (sequential, 1 thread).
    """
    sized = summary.join(datasets.select("dataset", "n_rows", "n_features", "sequential_unit"), "dataset", "left")
    in_seconds = (F.col("sequential_unit") == "s") & (F.lower(F.trim("mode")) == "sequential")
    timed = sized.withColumn("mean_seconds", F.when(in_seconds, F.col("mean_time")).when(
        F.col("sequential_unit").isNotNull(), F.col("mean_time") / 1000))
    base = timed.where((F.col("mode") == "sequential") & (F.col("threads") == 1)).select(
        "dataset", F.col("mean_seconds").alias("_base"))
    took = F.when(F.col("mean_seconds") != 0, F.col("mean_seconds"))
    return timed.join(base, "dataset", "left").select(
        "dataset", "mode", "threads", "n_rows", "n_features", "mean_seconds",
        (F.col("n_rows") / took).alias("rows_per_second"), (F.col("_base") / took).alias("speedup"))


def throughput_by_size(rates: DataFrame) -> DataFrame:
    """Mean rows per second for each data size, and its ratio to that of the smallest size of the same setting."""
    setting = ["mode", "threads", "n_features"]
    sizes = rates.where("rows_per_second is not null").groupBy(*setting, "n_rows").agg(
        F.count(F.lit(1)).alias("data_sets"), F.avg("rows_per_second").alias("rows_per_second"))
    smallest = sizes.groupBy(*setting).agg(F.min_by("rows_per_second", "n_rows").alias("_first"))
    return sizes.join(smallest, setting).select(
        *setting, "n_rows", "data_sets", "rows_per_second",
        F.when(F.col("_first") != 0, F.col("rows_per_second") / F.col("_first")).alias("vs_smallest"))


# Scores from 0 to 1 are cut into this many ranges, so that no window holds a whole hot group.
SCORE_RANGES = 10_000


def pairwise_auc(scores: DataFrame, key: str) -> DataFrame:
    """Per key: ``anomalies``, ``others`` and ``auc`` from rows of (key, score, anomaly).

    Equal scores are counted together first. The others below each score are
    those in lower ranges plus those below it within its own range.
    """
    hit = F.col("anomaly").cast("long")
    per_score = scores.groupBy(key, "score").agg(F.sum(hit).alias("a"), F.sum(1 - hit).alias("o")).withColumn(
        "_range", F.floor(F.col("score") * SCORE_RANGES))
    lower = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = per_score.groupBy(key, "_range").agg(F.sum("o").alias("_o")).select(
        key, "_range", F.coalesce(F.sum("_o").over(lower), F.lit(0)).alias("_lower"))
    within = Window.partitionBy(key, "_range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    below = F.col("_lower") + F.coalesce(F.sum("o").over(within), F.lit(0))
    won = per_score.join(ranges, [key, "_range"]).withColumn("_won", F.col("a") * (below + F.col("o") / 2))
    totals = won.groupBy(key).agg(F.sum("a").alias("anomalies"), F.sum("o").alias("others"), F.sum("_won").alias("_won"))
    pairs = F.col("anomalies").cast("double") * F.col("others")
    return totals.select(key, "anomalies", "others", F.when(pairs > 0, F.col("_won") / pairs).alias("auc"))
