"""Streaming jobs run to the end of the delivered lines, returning their final state.

Each job reads ``<data_dir>/file_rows*.parquet`` as a stream, drains it with
an available-now trigger into a fresh output folder with its own checkpoint,
and returns what the job's sink holds afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.runtime import job_output_root
from isospark.sources.tables import read_table
from isospark.streaming import jobs
from isospark.streaming.lines import run_to_end


def _paths(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    root = job_output_root(spark, name)
    return f"{data_dir.rstrip('/')}/file_rows*.parquet", f"{root}/out", f"{root}/checkpoint"


def stream_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that arrived more than an hour after measurement, once each."""
    src, out, ck = _paths(spark, data_dir, "late-lines")
    run_to_end(jobs.start_late_lines(spark, src, out, ck))
    return jobs.late_lines_result(spark, out)


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and anomaly-labelled lines per file and hour, counted from the stream."""
    src, out, ck = _paths(spark, data_dir, "hourly")
    files = read_table(spark, data_dir, "source_files")
    run_to_end(jobs.start_hourly_counts(spark, src, files, out, ck))
    return jobs.hourly_counts_result(spark, out)


def stream_ingest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's valid lines, ingested once each from the stream."""
    src, out, ck = _paths(spark, data_dir, "ingest")
    reqs = read_table(spark, data_dir, "detect_requests")
    files = read_table(spark, data_dir, "source_files")
    run_to_end(jobs.start_ingest_points(spark, src, reqs, files, out, ck))
    return jobs.ingest_points_result(spark, out)


def _model_inputs(spark: SparkSession, data_dir: str):
    return (
        read_table(spark, data_dir, "forest_models"),
        read_table(spark, data_dir, "forest_nodes"),
        read_table(spark, data_dir, "source_files"),
    )


def stream_score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model's score of each delivered valid line, once per line."""
    src, out, ck = _paths(spark, data_dir, "stream-score")
    models, nodes, files = _model_inputs(spark, data_dir)
    run_to_end(jobs.start_score_lines(spark, src, models, nodes, files, out, ck))
    return jobs.score_lines_result(spark, out)


def stream_top_anomalies(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Running top N per saved model, as it stands after every line arrived."""
    src, out, ck = _paths(spark, data_dir, "stream-top")
    models, nodes, files = _model_inputs(spark, data_dir)
    run_to_end(jobs.start_running_top(spark, src, models, nodes, files, out, ck, n))
    return jobs.running_top_result(spark, out).select("model_id", "rank", "row_id", "anomaly_score")


def stream_precision_recall(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Running precision and recall at N per labelled saved model, final state."""
    src, out, ck = _paths(spark, data_dir, "stream-pr")
    models, nodes, files = _model_inputs(spark, data_dir)
    run_to_end(jobs.start_running_top(spark, src, models, nodes, files, out, ck, n))
    return jobs.running_metrics_result(spark, out, n).select(
        "model_id", "n", "tp", "total_anomalies", "precision_pct", "recall_pct"
    ).where(F.col("model_id").isNotNull())
