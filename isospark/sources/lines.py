"""Delivered CSV lines: replay removal and per-file line facts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.runtime import stored

LINE_COLUMNS = ("row_id", "file_id", "line_no", "cells", "observed_at", "received_at")


# Most repeated keys that are sent to every task, at 8 bytes each.
MAX_REPEATED_KEYS = 5_000_000


def dedupe_lines(file_rows: DataFrame, columns: tuple[str, ...] = LINE_COLUMNS) -> DataFrame:
    """One row per delivery key ``row_id``.

    Rows sharing a ``row_id`` are identical copies, so removing repeated rows
    keeps exactly one per key. The keys alone are counted first, and only lines
    whose key occurs again are compared as a whole and shuffled; the others stay
    where they are. Running it on its own output is a no-op.
    """
    cols = list(dict.fromkeys(["row_id", *columns]))
    rows = file_rows.select(*cols)
    repeated = stored(rows.groupBy("row_id").count().where("count > 1").select("row_id"), "repeated-keys")
    if repeated.count() > MAX_REPEATED_KEYS:
        return rows.distinct()
    marked = rows.join(F.broadcast(repeated.withColumn("_again", F.lit(True))), "row_id", "left")
    again = F.coalesce(F.col("_again"), F.col("row_id").isNull())
    return marked.where(~again).select(*cols).unionByName(marked.where(again).select(*cols).distinct())
