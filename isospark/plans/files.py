"""Reports about delivered files and their lines.

Lines arrive with a delivery key (row_id); a replayed delivery repeats a row
exactly. These jobs count replays, late arrivals, field-count mismatches and
label vocabularies per registered file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.functions.labels import is_anomaly_label
from isospark.functions.numbers import array_cell
from isospark.runtime import broadcast_small
from isospark.sources.lines import LINE_COLUMNS, dedupe_lines
from isospark.sources.tables import read_table

LATE_AFTER_SECONDS = 3600


def _label_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct lines of labelled files with their label cell ('' when missing)."""
    files = read_table(spark, data_dir, "source_files").where(F.col("label_pos").isNotNull())
    lines = dedupe_lines(read_table(spark, data_dir, "file_rows"), ("row_id", "file_id", "cells"))
    joined = lines.join(broadcast_small(files.select("file_id", "label_pos")), "file_id", "inner")
    return joined.withColumn("label", F.coalesce(array_cell(F.col("cells"), F.col("label_pos")), F.lit("")))


def dedupe_replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery key, with that row's columns unchanged."""
    return dedupe_lines(read_table(spark, data_dir, "file_rows"), LINE_COLUMNS)


def field_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines whose field count differs from the first line's."""
    files = read_table(spark, data_dir, "source_files")
    lines = dedupe_lines(read_table(spark, data_dir, "file_rows"), ("row_id", "file_id", "line_no", "cells"))
    per_line = lines.select("file_id", "line_no", "row_id", F.size("cells").alias("cnt"))
    first = per_line.groupBy("file_id").agg(
        F.min_by("cnt", F.struct("line_no", "row_id")).alias("first_count")
    )
    # Lines per (file, field count) first: both aggregates combine on the map
    # side, so a file holding most lines never lands in one task, and only
    # these small tables are joined.
    per_count = per_line.groupBy("file_id", "cnt").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_count.join(first, "file_id")
    stats = joined.groupBy("file_id").agg(
        F.sum("_n").alias("lines"),
        F.sum(F.when(F.col("cnt") != F.col("first_count"), F.col("_n")).otherwise(0)).alias("mismatched"),
        F.sum(F.when(F.col("cnt") < F.col("first_count"), F.col("_n")).otherwise(0)).alias("short_lines"),
        F.sum(F.when(F.col("cnt") > F.col("first_count"), F.col("_n")).otherwise(0)).alias("long_lines"),
    )
    out = files.select("file_id", "n_columns").join(first, "file_id", "left").join(stats, "file_id", "left")
    lines_c = F.coalesce("lines", F.lit(0)).cast("long")
    mism = F.coalesce("mismatched", F.lit(0)).cast("long")
    return out.select(
        "file_id",
        F.col("first_count").cast("int"),
        lines_c.alias("lines"),
        mism.alias("mismatched"),
        F.coalesce("short_lines", F.lit(0)).cast("long").alias("short_lines"),
        F.coalesce("long_lines", F.lit(0)).cast("long").alias("long_lines"),
        F.coalesce(F.col("first_count") != F.col("n_columns"), F.lit(True)).alias("declared_mismatch"),
        ((mism == 0) & (lines_c > 0)).alias("strict_ok"),
    )


def file_ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: delivered, distinct, replayed, repeated-content and late lines, time range."""
    files = read_table(spark, data_dir, "source_files")
    rows = read_table(spark, data_dir, "file_rows")
    delivered = rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("delivered"))
    lines = dedupe_lines(rows, ("row_id", "file_id", "cells", "observed_at", "received_at"))
    late = (F.unix_micros("received_at") - F.unix_micros("observed_at")) > LATE_AFTER_SECONDS * 1_000_000
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum(late.cast("long")).alias("late_lines"),
        F.min("observed_at").alias("first_observed"),
        F.max("observed_at").alias("last_observed"),
    )
    by_content = lines.groupBy("file_id", "cells").agg(F.count(F.lit(1)).alias("c"))
    repeated = by_content.where(F.col("c") > 1).groupBy("file_id").agg(F.sum("c").alias("repeated_content"))
    out = files.select("file_id").join(delivered, "file_id", "left").join(per_file, "file_id", "left").join(
        repeated, "file_id", "left"
    )
    deliv = F.coalesce("delivered", F.lit(0)).cast("long")
    dist = F.coalesce("distinct_lines", F.lit(0)).cast("long")
    return out.select(
        "file_id",
        deliv.alias("delivered"),
        dist.alias("distinct_lines"),
        (deliv - dist).alias("replays"),
        F.coalesce("repeated_content", F.lit(0)).cast("long").alias("repeated_content"),
        F.coalesce("late_lines", F.lit(0)).cast("long").alias("late_lines"),
        "first_observed",
        "last_observed",
    )


def anomaly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled file: lines, lines labelled exactly 'anomaly', and their share."""
    files = read_table(spark, data_dir, "source_files").where(F.col("label_pos").isNotNull()).select("file_id")
    lab = _label_lines(spark, data_dir)
    hit = F.coalesce(array_cell(F.col("cells"), F.col("label_pos")) == F.lit("anomaly"), F.lit(False))
    agg = lab.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"), F.sum(hit.cast("long")).alias("anomalies"))
    out = files.join(agg, "file_id", "left")
    lines = F.coalesce("lines", F.lit(0)).cast("long")
    anomalies = F.coalesce("anomalies", F.lit(0)).cast("long")
    share = F.when(lines > 0, F.lit(100.0) * anomalies / lines).otherwise(F.lit(0.0))
    return out.select("file_id", lines.alias("lines"), anomalies.alias("anomalies"), share.alias("share_pct"))


def flag_anomaly_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each labelled line's label and the anomaly flag it implies."""
    lab = _label_lines(spark, data_dir)
    return lab.select("row_id", "file_id", "label", is_anomaly_label(F.col("label")).alias("is_anomaly"))


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct label text per labelled file, its count and implied flag."""
    lab = _label_lines(spark, data_dir)
    counts = lab.groupBy("file_id", "label").agg(F.count(F.lit(1)).alias("lines"))
    return counts.select("file_id", "label", "lines", is_anomaly_label(F.col("label")).alias("is_anomaly"))
