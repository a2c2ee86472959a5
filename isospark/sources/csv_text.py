"""CSV text formatting and ordered CSV folders.

Lines are formatted with Spark expressions and written with the text writer,
range-partitioned by position so part files follow the line order and the
header (position 0) leads the first part of each folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isospark.runtime import delete_own, list_children, publish


def csv_field(text: Column) -> Column:
    """A text field quoted by CSV rules: quoted when it holds a comma, quote or line break."""
    t = F.coalesce(text, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(t, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(t.rlike('[,"\\r\\n]'), quoted).otherwise(t)


def fixed(value: Column, decimals: int) -> Column:
    """A number with exactly ``decimals`` decimals (a leading '-' for negatives)."""
    return F.format_string(f"%.{decimals}f", value.cast("double"))


def write_ordered_folders(lines: DataFrame, folder_key: str, headers: DataFrame, root: str,
                          paths: dict | None = None) -> None:
    """Write ``lines`` (folder_key, position, line) as one text folder per key.

    ``headers`` (folder_key, line) gives each folder's header, written first.
    ``paths`` names each key's folder, relative to ``root`` unless it is
    absolute; others are called "key=value". All folders are complete before
    the first one takes the place of an earlier one (``runtime.publish``), and
    nothing else under ``root`` is touched.
    """
    spark = lines.sparkSession
    head = headers.select(folder_key, F.lit(0).cast("long").alias("position"), "line")
    body = lines.select(folder_key, F.col("position").cast("long"), "line")
    allrows = head.unionByName(body)
    # Without a number, the parts follow the amount of data.
    ordered = allrows.repartitionByRange(folder_key, "position").sortWithinPartitions(folder_key, "position")
    staged = f"{root.rstrip('/')}/_staged-{uuid.uuid4().hex}"
    ordered.select(folder_key, "line").write.partitionBy(folder_key).text(staged)
    named = {f"{folder_key}={key}": path for key, path in (paths or {}).items()}
    for name in list_children(spark, staged):
        if name.startswith(f"{folder_key}="):
            publish(spark, f"{staged}/{name}", inside(root, named.get(name, name)))
    delete_own(spark, staged)


def inside(root: str, path: str) -> str:
    """``path``, under ``root`` if it is relative."""
    return path if path.startswith("/") or "://" in path else f"{root.rstrip('/')}/{path.strip('/')}"
