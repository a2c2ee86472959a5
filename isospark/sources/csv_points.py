"""Delimited text in and out as labelled feature points.

Reading is strict: every field is read as text, a malformed record fails the
load, and a row is kept only when its chosen feature cells are strict finite
numbers. Kept rows are numbered 0..n-1 in file order. Writing formats each
value with a fixed number of decimals and writes ordered folders with a
header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.functions.numbers import cell_value
from isospark.operators.indexing import dense_index
from isospark.sources.csv_text import csv_field, fixed, write_ordered_folders


def read_csv_points(
    spark: SparkSession, path: str, feature_cols: list[int], label_col: int | None = None, header: bool = True
) -> DataFrame:
    """Load a CSV file or folder as (point_id, features, label).

    ``feature_cols`` are 0-based field positions, in order, repeats allowed;
    ``label_col`` is the label field (None or negative for none). Rows whose
    chosen cells are not strict finite numbers are dropped; ids count the
    kept rows in file order. Fails on a missing path, a malformed record or
    when no row is valid.
    """
    raw = (
        spark.read.option("header", False)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    names = raw.columns
    width = len(names)
    if any(c < 0 or c >= width for c in feature_cols):
        raise ValueError(f"feature columns {feature_cols} outside the file's {width} fields")
    cells = [F.col(f"`{n}`") for n in names]
    feats = F.array(*[cell_value(cells[c]) for c in feature_cols])
    label: Column = F.lit("")
    if label_col is not None and 0 <= label_col < width:
        label = F.coalesce(cells[label_col], F.lit(""))
    # Every field is referenced so a ragged record cannot slip past the parser.
    whole = F.concat_ws("\u0001", *cells)
    rows = raw.select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        feats.alias("features"),
        label.alias("label"),
        whole.alias("_whole"),
    )
    if header:
        # The header is the first line in file order: the first line of the
        # first part of a folder written with one header.
        first = rows.agg(F.min(F.struct("_file", "_block", "_seq")).alias("f")).first()["f"]
        if first is not None:
            rows = rows.where(
                ~((F.col("_file") == first["_file"]) & (F.col("_block") == first["_block"]) & (F.col("_seq") == first["_seq"]))
            )
    rows = rows.where(F.forall("features", lambda x: x.isNotNull())).withColumn("_one", F.lit(0))
    numbered = dense_index(rows, ["_one"], ["_file", "_block", "_seq"], "point_id")
    out = numbered.select("point_id", "features", "label")
    if out.limit(1).count() == 0:
        raise ValueError(f"no valid rows in {path}")
    return out


def point_line(features: Column, label: Column, decimals: int = 6) -> Column:
    """'v1,...,vd,label' with each value at ``decimals`` decimals."""
    values = F.array_join(F.transform(features, lambda x: fixed(x, decimals)), ",")
    return F.concat(values, F.lit(","), csv_field(label))


def feature_header(d: Column) -> Column:
    """'feature_0,...,feature_{d-1},label'."""
    names = F.transform(F.sequence(F.lit(0), d - 1), lambda i: F.concat(F.lit("feature_"), i.cast("string")))
    return F.concat(F.array_join(names, ","), F.lit(",label"))


def write_points_csv(points: DataFrame, key: str, order: str, root: str, paths: dict | None = None) -> DataFrame:
    """Write points (key, order, features, label) as one CSV folder per key, at ``paths`` where given.

    Returns (key, order, line) for the written data lines.
    """
    lines = points.select(key, F.col(order), point_line(F.col("features"), F.col("label")).alias("line"))
    widths = points.groupBy(key).agg(F.max(F.size("features")).alias("_d"))
    headers = widths.select(key, feature_header(F.col("_d")).alias("line"))
    positioned = lines.select(key, (F.col(order) + 1).alias("position"), "line")
    write_ordered_folders(positioned, key, headers, root, paths)
    return lines
