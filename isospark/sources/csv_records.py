"""CSV records from files of any size, read by many tasks even where quoted fields hold line breaks.

Spark splits files at line breaks and reads the blocks side by side. Whether a
line begins inside a quoted field depends on all quotes before it, so each
block counts its lines with an odd number of quotes, a running total over a
file's blocks gives the state in which each block starts, and the lines of a
record that spans several are put together again. Every character between two
records is kept as it is.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isospark.runtime import broadcast_small, local_frame, stored

PLACE = ["_file", "_block", "_seq"]

_PARSING = {"multiLine": "true", "lineSep": "\n", "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"}


def _plain_uri(uri: str) -> str:
    return re.sub("^file:/+", "file:/", uri)


def read_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Non-empty records of each path, a file or a folder of parts: path_no, ``PLACE`` and record.

    ``PLACE`` orders a path's records, and those of a block lie together. Quotes may only stand around a field,
    and doubled inside it. Fails on a missing path and on a quote that is never
    closed. Lines may end with "\\n" or "\\r\\n".
    """
    schema = "path_no int, _file string"
    files = [(i, _plain_uri(uri)) for i, path in enumerate(paths) for uri in spark.read.text(path).inputFiles()]
    known = local_frame(spark, files, spark.createDataFrame([], schema).schema)
    text = spark.read.option("lineSep", "\n").text(paths)
    lines = stored(text.select(
        F.regexp_replace("_metadata.file_path", "^file:/+", "file:/").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        "value",
        (F.regexp_count("value", F.lit('"')) % 2).alias("_odd"),
    ), "csv-lines")

    earlier = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = stored(lines.groupBy("_file", "_block").agg(F.sum("_odd").alias("_turns")).withColumn(
        "_before", F.coalesce(F.sum("_turns").over(earlier), F.lit(0))), "csv-blocks")
    open_files = blocks.groupBy("_file").agg(F.sum("_turns").alias("n")).where("n % 2 = 1").select("_file").take(1)
    if open_files:
        raise ValueError(f"a quoted field in {open_files[0][0]} is never closed")

    plain = F.expr("_turns = 0 AND _before % 2 = 0")
    placed = lines.join(broadcast_small(blocks), ["_file", "_block"])
    whole = placed.where(plain).select(*PLACE, F.col("value").alias("record"))
    inside = Window.partitionBy("_file", "_block").orderBy("_seq").rowsBetween(Window.unboundedPreceding, -1)
    turned = placed.where(~plain).withColumn("_turn", F.col("_before") + F.coalesce(F.sum("_odd").over(inside), F.lit(0)))
    # Lines before an even turn are records of their own, unless they make a turn themselves.
    single = F.expr("_turn % 2 = 0 AND _odd = 0")
    alone = turned.where(single).select(*PLACE, F.col("value").alias("record"))
    parts = F.array_sort(F.collect_list(F.struct("_block", "_seq", "value")))
    joined = turned.where(~single).groupBy("_file", F.expr("_turn div 2")).agg(parts.alias("_parts")).select(
        "_file", F.col("_parts")[0]["_block"].alias("_block"), F.col("_parts")[0]["_seq"].alias("_seq"),
        F.array_join(F.transform("_parts", lambda p: p["value"]), "\n").alias("record"))
    # The records of a block stay in one task, which can put them in order.
    mended = alone.unionByName(joined).repartition("_file", "_block")
    records = whole.unionByName(mended).where(~F.col("record").isin("", "\r"))
    return records.join(broadcast_small(known), "_file").select("path_no", *PLACE, "record")


def split_fields(records: DataFrame, shapes: list[tuple[int, int, bool]], strict: bool) -> DataFrame:
    """Add ``cells``, the fields of each record; empty ones are null.

    ``shapes`` gives for each path_no how many fields to read, and whether its
    lines end with "\\r\\n". ``strict`` fails at a record with another number of
    fields; otherwise missing fields are null and further ones are left out.
    """
    spark = records.sparkSession
    table = local_frame(spark, shapes, spark.createDataFrame([], "path_no int, _width int, _crlf boolean").schema)
    ending = F.when(F.col("_crlf") & F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)"))
    out = records.join(broadcast_small(table), "path_no").withColumn("record", F.coalesce(ending, "record"))
    options = _PARSING | {"mode": "FAILFAST" if strict else "PERMISSIVE"}
    by_width = []
    for width in sorted({w for _, w, _ in shapes}):
        names = [f"c{i}" for i in range(width)]
        fields = F.from_csv(F.when(F.col("_width") == width, F.col("record")), ", ".join(f"{n} string" for n in names), options)
        by_width.append(F.when(F.col("_width") == width, F.transform(F.array(fields), lambda s: F.array(*[s[n] for n in names]))[0]))
    return out.withColumn("cells", F.coalesce(*by_width)).drop("_width", "_crlf", "record")
