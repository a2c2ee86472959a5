"""Summaries of the fit-plus-score timing log.

Times are averaged as recorded; only the throughput reports bring them to
seconds. Mode strings are compared exactly so misspelled modes form their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isospark.operators import summaries
from isospark.sources.tables import read_table


def run_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean time and run count per data set, mode and thread count."""
    return summaries.run_time_summary(read_table(spark, data_dir, "bench_runs"))


def speedup_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speedup of every mode and thread count over the sequential single-thread mean."""
    return summaries.speedup_vs_baseline(run_time_summary(spark, data_dir))


def throughput_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per second and speedup of every mode and thread count, with all times in seconds."""
    return summaries.throughput(run_time_summary(spark, data_dir), read_table(spark, data_dir, "bench_datasets"))


def throughput_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rows per second hold up as data sets grow, against the smallest size."""
    return summaries.throughput_by_size(throughput_report(spark, data_dir))
