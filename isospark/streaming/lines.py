"""The delivered-lines stream and helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isospark.sources.lines import LINE_COLUMNS

LINE_SCHEMA = (
    "row_id bigint, file_id bigint, line_no bigint, cells array<string>, "
    "observed_at timestamp, received_at timestamp"
)


def line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """Delivered lines from a folder or glob of Parquet files, as a stream."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source).select(*LINE_COLUMNS)


def delay_seconds() -> F.Column:
    """Seconds from measurement to arrival, microseconds kept."""
    return (F.unix_micros("received_at") - F.unix_micros("observed_at")).cast("double") / F.lit(1e6)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def batch_writer(path: str):
    """foreachBatch writer that stores each micro-batch under its own id.

    A retried batch overwrites its own folder only, which keeps the output
    exactly-once across restarts.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write
