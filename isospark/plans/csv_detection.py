"""Detection on CSV files: from a path and column names to scored rows, top N, metrics and a results folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from isospark.functions.labels import is_anomaly_label
from isospark.operators.detection import fit_and_score
from isospark.operators.ranking import rank_by_score
from isospark.plans.detect import PARAMETERS, detect_requests
from isospark.runtime import local_frame, stored
from isospark.sources.csv_files import CsvFile, number_fields, read_fields, scan_csv
from isospark.sources.csv_text import csv_field, fixed, write_ordered_folders
from isospark.sources.runs import new_run

HEADER = "PointID,AnomalyScore,AvgPathLength,Label"


def detect_by_position(spark: SparkSession, requests: DataFrame, root: str, strict: bool = False) -> DataFrame:
    """Detect on the CSV files that ``requests`` name, with fields chosen by position.

    ``requests`` has request_id, path, has_header, feature_pos, label_pos and
    the forest and output parameters of ``detect.detect_requests``, which
    does the work under ``root`` once the files are read. Each path is read
    once, however many requests use it. Lines without a number in every chosen
    field are skipped and counted; with ``strict``, a line with another field
    count than the first fails the job.
    """
    files = [CsvFile(r["request_id"], r["path"], r["feature_pos"], r["label_pos"], r["has_header"])
             for r in requests.orderBy("request_id").collect()]
    fields = number_fields(read_fields(spark, files, strict))
    skipped = fields.groupBy("file_id").agg(F.count_if(F.col("point_id").isNull()).alias("skipped"), F.count(F.lit(1)).alias("lines"))
    for r in skipped.orderBy("file_id").toLocalIterator():
        print(f"request {r['file_id']}: {r['skipped']} of {r['lines']} lines skipped")
    points = fields.where("point_id IS NOT NULL").withColumnRenamed("file_id", "request_id")
    labelled = F.coalesce(F.col("label_pos") >= 0, F.lit(False))
    return detect_requests(points, requests.select("request_id", *PARAMETERS, labelled.alias("labelled")), root)


def detect_csv_files(
    spark: SparkSession, files: list[CsvFile], results: str, num_trees: int = 100, sample_size: int = 256,
    top_n: int = 10, seed: int = 42
) -> DataFrame:
    """Fit a forest on each file and score its rows; returns every row with its rank.

    Prints what was loaded, the top N and precision and recall at N. All rows
    are written by rank as CSV under ``results``, one folder per file, in a new
    run that takes the place of earlier ones (``sources.runs.latest_run``).
    Files without valid rows are reported as failed.
    """
    points = scan_csv(spark, files)
    loaded = {r["file_id"]: r for r in points.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("width")).collect()}
    for f in files:
        r = loaded.get(f.file_id)
        print(f"{f.path}: {r['n']} points, {r['width']} features" if r else f"{f.path}: failed, no valid rows")
    schema = StructType([StructField("file_id", LongType()), StructField("num_trees", IntegerType()),
                         StructField("sample_size", IntegerType()), StructField("seed", LongType())])
    params = local_frame(spark, [(k, num_trees, sample_size, seed) for k in loaded], schema)
    scored, _, _ = fit_and_score(points, params, "file_id")
    scored = scored.select("file_id", "point_id", "label", "avg_path_length", "anomaly_score")
    ranked = stored(rank_by_score(scored, ["file_id"], "anomaly_score", "point_id").withColumn(
        "rank", F.col("rank").cast("long")), "csv-scores")

    run = new_run(results)
    line = F.concat_ws(",", F.col("point_id").cast("string"), fixed(F.col("anomaly_score"), 6),
                       fixed(F.col("avg_path_length"), 4), csv_field(F.col("label")))
    write_ordered_folders(ranked.select("file_id", F.col("rank").alias("position"), line.alias("line")), "file_id",
                          params.select("file_id", F.lit(HEADER).alias("line")), f"{run}/scores")
    params.write.parquet(f"{run}/parameters")

    for r in ranked.where(F.col("rank") <= top_n).orderBy("file_id", "rank").toLocalIterator():
        print(f"file {r['file_id']} #{r['rank']}: point {r['point_id']} score {r['anomaly_score']:.6f} label {r['label']!r}")
    labelled = [f.file_id for f in files if f.label]
    hits = ranked.where(F.col("file_id").isin(labelled) & is_anomaly_label(F.col("label"))).groupBy("file_id").agg(
        F.count_if(F.col("rank") <= top_n).alias("found"), F.count(F.lit(1)).alias("anomalies"))
    for r in hits.orderBy("file_id").toLocalIterator():
        print(f"file {r['file_id']}: precision {r['found'] / top_n:.2%}, recall {r['found'] / r['anomalies']:.2%} at {top_n}")
    return ranked
