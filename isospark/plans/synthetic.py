"""Synthetic labelled data sets for registered files, and CSV round trips.

A registered synthetic file fixes the generator, the width (its field count
minus the label) and the anomaly ratio; these jobs generate fresh data sets
with those parameters, write them as CSV and read CSV back as points.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.plans.requests import RequestData
from isospark.runtime import job_output_root, results_root, stored
from isospark.sources.csv_points import read_csv_points, write_points_csv
from isospark.sources.synthetic import generate, spec_frame
from isospark.sources.tables import read_table

DEFAULT_N = 10000
DEFAULT_SEED = 42
# Anomaly share the generators use when none is given.
DEFAULT_RATIO = 0.05
# Forest used to check generated data: the detector's default trees and sample size.
QUALITY_TREES = 100
QUALITY_SAMPLE = 256


def _ratio(value) -> float:
    """A registered anomaly ratio, or the generators' default when it is missing."""
    return DEFAULT_RATIO if value is None else float(value)


def _usable_width(generator: str, d: int) -> bool:
    """Whether a generator can make rows of ``d`` features (mixed needs two)."""
    return d >= (2 if generator == "mixed" else 1)


def _file_spec(spark: SparkSession, data_dir: str, generator: str, file_id: int | None, n: int, seed: int):
    files = read_table(spark, data_dir, "source_files")
    if file_id is None:
        first = files.where(F.col("generator") == generator).agg(F.min("file_id")).first()[0]
        if first is None:
            raise ValueError(f"no registered {generator} file")
        file_id = int(first)
    row = files.where(F.col("file_id") == file_id).select("generator", "n_columns", "anomaly_ratio").first()
    if row is None:
        raise ValueError(f"unknown file {file_id}")
    if row["generator"] != generator:
        raise ValueError(f"file {file_id} is a {row['generator']} file, not {generator}")
    return spec_frame(spark, [(file_id, generator, n, int(row["n_columns"]) - 1, _ratio(row["anomaly_ratio"]), seed)])


def generate_gaussian(spark: SparkSession, data_dir: str, file_id: int | None = None, n: int = DEFAULT_N,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """n labelled gaussian rows with the width and ratio of a registered file."""
    out = generate(_file_spec(spark, data_dir, "gaussian", file_id, n, seed))
    return out.select("row_id", "features", "label")


def generate_clusters(spark: SparkSession, data_dir: str, file_id: int | None = None, n: int = DEFAULT_N,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """n labelled rows around five centres, with the width and ratio of a registered file."""
    out = generate(_file_spec(spark, data_dir, "clusters", file_id, n, seed))
    return out.select("row_id", "features", "label", "centres")


def generate_mixed(spark: SparkSession, data_dir: str, file_id: int | None = None, n: int = DEFAULT_N,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """n labelled rows of mixed normal shapes and anomaly kinds."""
    out = generate(_file_spec(spark, data_dir, "mixed", file_id, n, seed))
    return out.select("row_id", "features", "label", "kind")


def registered_specs(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, quiet: bool = False) -> DataFrame:
    """Generator specs of the registered synthetic files, one row per file.

    n is the file's count of distinct lines, d its field count minus one and
    the ratio its registered anomaly ratio (the generators' default 0.05 when
    the registry has none). Files too narrow for their generator are reported
    and skipped. Only the small per-file table of counts reaches the driver.
    """
    files = read_table(spark, data_dir, "source_files").where(F.col("generator").isin("gaussian", "clusters", "mixed"))
    lines = RequestData(spark, data_dir).lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    specs_rows = files.join(lines, "file_id", "left").select(
        "file_id", "generator", F.coalesce("n", F.lit(0)).alias("n"), (F.col("n_columns") - 1).alias("d"),
        "anomaly_ratio",
    ).collect()
    say = (lambda *_: None) if quiet else print
    for r in specs_rows:
        if not _usable_width(r["generator"], int(r["d"])):
            say(f"file {r['file_id']}: {r['d']} features is too few for the {r['generator']} generator; skipped")
    return spec_frame(
        spark, [(r["file_id"], r["generator"], int(r["n"]), int(r["d"]), _ratio(r["anomaly_ratio"]), seed)
                for r in specs_rows if _usable_width(r["generator"], int(r["d"]))], "file_id"
    )


def generate_registered_files(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                              output_root: str | None = None, quiet: bool = False) -> DataFrame:
    """A fresh data set per registered synthetic file, written as CSV folders.

    Each data set has the generator, width, anomaly ratio and line count of
    its file (see ``registered_specs``). Prints each file's anomaly count and
    share.
    """
    specs = registered_specs(spark, data_dir, seed, quiet)
    data = generate(specs, "file_id").select("file_id", "row_id", "features", "label")
    from isospark.operators.indexing import materialize

    data = materialize(data, "generated")
    root = output_root or job_output_root(spark, "generated")
    write_points_csv(data, "file_id", "row_id", root)
    if not quiet:
        stats = data.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("n"), F.sum((F.col("label") == "anomaly").cast("long")).alias("a")
        )
        for r in stats.orderBy("file_id").collect():
            print(f"file {r['file_id']}: {r['a']} anomalies of {r['n']} ({100.0 * r['a'] / max(r['n'], 1):.2f}%)")
    return data


def detection_quality(points: DataFrame, params: DataFrame, key: str) -> DataFrame:
    """Fit a forest per group of labelled points, score them, and measure it.

    ``points`` has key, point_id, features and a label of 'anomaly' or
    'normal'; ``params`` has key, num_trees, sample_size and seed. Per group:
    point count, anomaly count m, true positives among the m highest scores
    (ties by point_id), recall at m (which equals precision at m), and the
    mean score of anomalies and of normal points.
    """
    from isospark.operators.detection import fit_and_score
    from isospark.operators.ranking import rank_by_score

    scored, _, _ = fit_and_score(points, params, key)
    ranked = rank_by_score(scored, [key], "anomaly_score", "point_id", "rank")
    is_anom = (F.col("label") == "anomaly").cast("long")
    counts = ranked.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.sum(is_anom).alias("anomalies"))
    flagged = ranked.join(F.broadcast(counts.select(key, "anomalies")), key)
    return flagged.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.first("anomalies").alias("anomalies"),
        F.sum(F.when(F.col("rank") <= F.col("anomalies"), is_anom).otherwise(0)).alias("true_positives"),
        F.avg(F.when(is_anom == 1, F.col("anomaly_score"))).alias("mean_score_anomaly"),
        F.avg(F.when(is_anom == 0, F.col("anomaly_score"))).alias("mean_score_normal"),
    ).withColumn("recall", F.try_divide(F.col("true_positives").cast("double"), F.col("anomalies").cast("double")))


def generated_detection_quality(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate each registered synthetic file's data set again and detect on it.

    The generators and the detector checked together: per file, a fresh data
    set of its generator, width, ratio and line count, one forest of 100 trees
    of 256 rows fitted on it, and recall at the file's anomaly count.
    """
    specs = registered_specs(spark, data_dir, seed, quiet=True)
    data = generate(specs, "file_id").select(
        "file_id", F.col("row_id").alias("point_id"), "features", "label"
    )
    params = specs.select(
        "file_id", F.lit(QUALITY_TREES).alias("num_trees"), F.lit(QUALITY_SAMPLE).alias("sample_size"),
        F.lit(seed).cast("long").alias("seed"),
    )
    quality = detection_quality(data, params, "file_id")
    return quality.join(F.broadcast(specs.select("file_id", "generator")), "file_id").select(
        F.col("file_id").cast("long"), "generator", F.col("n").cast("long"), F.col("anomalies").cast("long"),
        F.col("true_positives").cast("long"), "recall", "mean_score_anomaly", "mean_score_normal",
    )


def generated_csv_roundtrip(spark: SparkSession, data_dir: str, file_id: int | None = None, n: int = DEFAULT_N,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Gaussian data written as six-decimal CSV, read back strictly and compared with what was written.

    Rows are written in the order of their ids, so the n-th line read belongs
    to row n. A missing row, another label or a value that is off by more than
    rounding fails the job.
    """
    data = generate_gaussian(spark, data_dir, file_id, n, seed).withColumn("_set", F.lit(0).cast("long"))
    root = job_output_root(spark, "roundtrip")
    write_points_csv(data, "_set", "row_id", root)
    d = data.select(F.max(F.size("features"))).first()[0] or 0
    back = read_csv_points(spark, f"{root}/_set=0", list(range(d)), d, header=True)
    met = stored(data.select("row_id", "features", "label").join(
        back.select(F.col("point_id").alias("read_id"), F.col("features").alias("features_read"), F.col("label").alias("label_read")),
        F.col("row_id") == F.col("read_id"), "full"), "roundtrip")
    same = F.forall(F.arrays_zip("features", "features_read"), lambda v: F.abs(v["features"] - v["features_read"]) <= 5.1e-7)
    lost = met.where(~F.coalesce(same & (F.col("label") == F.col("label_read")), F.lit(False))).count()
    if lost:
        raise ValueError(f"{lost} rows differ after writing and reading")
    return met.select("row_id", "read_id", "features_read", "label_read")


def points_csv_sink(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Each valid request's points written as a CSV folder at its output path, in place of an earlier one.

    Relative paths lie under ``output_root``, by default this job's results folder.
    """
    d = RequestData(spark, data_dir)
    root = output_root or results_root(spark, "points-csv")
    paths = {r["request_id"]: r["output_path"] for r in d.valid.select("request_id", "output_path").collect()}
    lines = write_points_csv(d.points, "request_id", "point_id", root, paths)
    return lines.select("request_id", "point_id", "line")
