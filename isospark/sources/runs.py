"""Outputs that replace earlier ones without deleting anything.

Every save under a path is a run in its own subfolder, and readers take the
newest finished run. A save that stops halfway is never read.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession

from isospark.runtime import list_children, path_exists


def new_run(path: str) -> str:
    """A new folder under ``path`` whose name sorts after all earlier ones."""
    return f"{path.rstrip('/')}/run-{time.time_ns():020d}"


def latest_run(spark: SparkSession, path: str) -> str:
    """The newest run under ``path`` whose ``parameters`` table, written last, is complete."""
    for name in sorted(list_children(spark, path), reverse=True):
        run = f"{path.rstrip('/')}/{name}"
        if name.startswith("run-") and path_exists(spark, f"{run}/parameters/_SUCCESS"):
            return run
    raise FileNotFoundError(f"no finished run under {path}")


def save_forests(nodes: DataFrame, params: DataFrame, path: str) -> None:
    """Save fitted forests: their nodes, then psi, depth limit, c(psi) and the other parameters of each."""
    run = new_run(path)
    nodes.write.parquet(f"{run}/nodes")
    params.write.parquet(f"{run}/parameters")


def load_forests(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Nodes and parameters of the forests last saved under ``path``."""
    run = latest_run(spark, path)
    return spark.read.parquet(f"{run}/nodes"), spark.read.parquet(f"{run}/parameters")
