"""From delivered lines to numbered feature points.

A request names a file, the 0-based fields to use as features (in order,
repeats allowed) and an optional label field. Each distinct line of the file
becomes one candidate point; a line is loaded only if it has the file's
declared field count and every chosen cell is a strict finite number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.functions.numbers import array_cell, cell_value
from isospark.operators.indexing import line_block, number_pieces
from isospark.operators.requests import valid_requests
from isospark.runtime import broadcast_small


def request_lines(lines: DataFrame, requests: DataFrame, request_cols: list[str]) -> DataFrame:
    """Pair every line with every request on its file.

    The request side is a parameter table, broadcast after a size check, so
    the lines are never shuffled on their (skewed) file key.
    """
    return lines.join(broadcast_small(requests.select("file_id", *request_cols)), "file_id", "inner")


def assemble_features(df: DataFrame, positions: str = "feature_pos", out: str = "features") -> DataFrame:
    """``out``: the chosen cells as doubles in ``positions`` order, null where not a number."""
    return df.withColumn(out, F.transform(positions, lambda p: cell_value(array_cell(F.col("cells"), p))))


def attach_label(df: DataFrame, label_pos: str = "label_pos", out: str = "label") -> DataFrame:
    """``out``: the label cell exactly as stored, '' when there is none."""
    pos = F.col(label_pos)
    cell = F.coalesce(array_cell(F.col("cells"), pos), F.lit(""))
    return df.withColumn(out, F.when(pos >= 0, cell).otherwise(F.lit("")))


def features_complete(features: str = "features") -> F.Column:
    """True when every assembled feature holds a number."""
    return F.forall(features, lambda x: x.isNotNull())


def drop_invalid_rows(df: DataFrame, features: str = "features") -> DataFrame:
    """Keep rows whose assembled features are all numbers."""
    return df.where(features_complete(features))


ASSESSED_COLUMNS = ["request_id", "file_id", "row_id", "line_no", "features", "label", "reason", "bad_pos",
                    "bad_value"]


def assess_lines(
    lines: DataFrame, requests: DataFrame, source_files: DataFrame, carried: tuple[str, ...] = ()
) -> DataFrame:
    """Every line of every request's file with the load's verdict, in one pass.

    Columns: request_id, file_id, row_id, line_no, features, label, and the
    first reason the load rejects the line (null when it is kept):
    'field_count' when the line's cell count differs from the file's
    n_columns, else 'not_numeric' with bad_pos the first chosen position whose
    cell is missing or not a number and bad_value that cell's text. Requests
    on unknown files have no lines. Loading and quarantine both read this one
    assessment, so each cell is parsed once per request. ``carried`` names
    further line columns to keep.
    """
    files = source_files.select("file_id", "n_columns")
    reqs = requests.join(files, "file_id", "inner")
    rl = request_lines(lines, reqs, ["request_id", "feature_pos", "label_pos", "n_columns"])
    rl = attach_label(assemble_features(rl))
    # The partition-id column is nondeterministic, so the optimizer keeps the
    # filters on the verdict above this projection and every cell is parsed
    # once instead of once per filter and again for the output.
    rl = rl.withColumn("_task", F.spark_partition_id())
    field_bad = F.size("cells") != F.col("n_columns")
    first_bad = F.array_position(F.transform("features", lambda x: x.isNull()), True)
    bad_pos = F.when(~field_bad & (first_bad > 0), F.element_at("feature_pos", first_bad.cast("int")))
    reason = F.when(field_bad, F.lit("field_count")).when(first_bad > 0, F.lit("not_numeric"))
    return rl.select(
        "request_id", "file_id", "row_id", "line_no", "features", "label",
        reason.alias("reason"),
        bad_pos.cast("int").alias("bad_pos"),
        array_cell(F.col("cells"), bad_pos).alias("bad_value"),
        *carried,
    )


def assess_in_order(
    lines: DataFrame, requests: DataFrame, source_files: DataFrame, carried: tuple[str, ...] = ()
) -> DataFrame:
    """``assess_lines``, written once, with ``point_id`` 0..n-1 in line order among a request's kept lines.

    The lines are dealt to tasks by blocks of line numbers before they are
    paired with requests, so each one is shuffled once however many requests
    its file has.
    """
    dealt = lines.withColumn("_block", line_block()).repartition("file_id", "_block")
    assessed = assess_lines(dealt, requests, source_files, ("_block", *carried))
    return number_pieces(assessed, "request_id", ["_block"], ["line_no", "row_id"], "point_id",
                         F.col("reason").isNull()).drop("_block")


def points_from(assessed: DataFrame, valid_ids: DataFrame) -> DataFrame:
    """Numbered feature points of the valid requests from ``assess_in_order``.

    Columns: request_id, point_id, row_id, line_no, features, label.
    ``valid_ids`` (request_id) is small and broadcast.
    """
    kept = assessed.where(F.col("reason").isNull()).join(F.broadcast(valid_ids.select("request_id")), "request_id",
                                                         "left_semi")
    return kept.select("request_id", "point_id", "row_id", "line_no", "features", "label")


def quarantine_from(assessed: DataFrame) -> DataFrame:
    """The rejected lines of an assessment, with their first reason."""
    return assessed.where(F.col("reason").isNotNull()).select(
        "request_id", "row_id", "file_id", "line_no", "reason", "bad_pos", "bad_value"
    )


def load_points(lines: DataFrame, requests: DataFrame, source_files: DataFrame) -> DataFrame:
    """Numbered feature points of every valid request (see ``points_from``)."""
    valid = valid_requests(requests, source_files)
    return points_from(assess_in_order(lines, valid, source_files), valid.select("request_id"))


def quarantine_lines(lines: DataFrame, requests: DataFrame, source_files: DataFrame) -> DataFrame:
    """Lines a request's load rejects, with the first reason (see ``assess_lines``)."""
    return quarantine_from(assess_lines(lines, requests, source_files))
