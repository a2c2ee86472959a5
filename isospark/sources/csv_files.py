"""Labelled feature points from CSV files: fields chosen by name or position, any number of files in one plan."""

from __future__ import annotations

import csv
import sys
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from isospark.operators.indexing import number_pieces
from isospark.operators.prepare import assemble_features, attach_label, features_complete
from isospark.runtime import broadcast_small, local_frame
from isospark.sources.csv_records import PLACE, read_records, split_fields


class CsvFile(NamedTuple):
    """Fields to take from a file, or from a folder of parts whose first one begins with the header.

    Features and label are column names or positions from 0; a null or negative
    label position means that there is none. ``file_id`` marks the points, so
    several entries may read one path.
    """

    file_id: int
    path: str
    features: list[str | int]
    label: str | int | None = None
    header: bool = True


_CHOSEN = StructType([
    StructField("file_id", LongType()), StructField("path_no", IntegerType()),
    StructField("feature_names", ArrayType(StringType())), StructField("feature_pos", ArrayType(IntegerType())),
    StructField("label_pos", IntegerType()), StructField("_head_file", StringType()),
    StructField("_head_block", LongType()), StructField("_head_seq", LongType())])


def _first_fields(record: str) -> list[str]:
    csv.field_size_limit(sys.maxsize)
    return next(csv.reader([record.removeprefix("\ufeff")]))


def read_fields(spark: SparkSession, files: list[CsvFile], strict: bool = True) -> DataFrame:
    """Every record of each file with its chosen features, null where a field is no number, and its label.

    Columns: file_id, the record's place, feature_names, features and label.
    """
    paths = list(dict.fromkeys(f.path for f in files))
    records = read_records(spark, paths)
    place = F.struct(*PLACE)
    firsts = {r["path_no"]: r for r in records.groupBy("path_no").agg(
        F.min(place).alias("place"), F.min_by("record", place).alias("record")).collect()}
    widths = {n: len(_first_fields(r["record"].removesuffix("\r"))) for n, r in firsts.items()}
    chosen = []
    for f in files:
        number = paths.index(f.path)
        if number not in firsts:
            continue
        names = _first_fields(firsts[number]["record"].removesuffix("\r")) if f.header else []
        positions = []
        for field in [*f.features, f.label]:
            if isinstance(field, str):
                if field not in names:
                    raise ValueError(f"{f.path} has no column {field!r}")
                field = names.index(field)
            positions.append(field)
        *features, label = positions
        if strict and any(not 0 <= p < widths[number] for p in features):
            raise ValueError(f"{f.path} has {widths[number]} fields, not all of {features}")
        titles = [names[p] if 0 <= p < len(names) else f"feature_{i}" for i, p in enumerate(features)]
        chosen.append((f.file_id, number, titles, features, label, *(firsts[number]["place"] if f.header else (None,) * 3)))
    if not strict:  # broken first lines must not hide fields of the others
        for _, number, _, features, label, *_ in chosen:
            widths[number] = max(widths[number], *[p + 1 for p in features], (label or 0) + 1)
    shapes = [(n, widths[n], r["record"].endswith("\r")) for n, r in firsts.items()]
    lines = split_fields(records, shapes, strict).join(broadcast_small(local_frame(spark, chosen, _CHOSEN)), "path_no")
    header = F.coalesce((F.col("_file") == F.col("_head_file")) & (F.col("_block") == F.col("_head_block"))
                        & (F.col("_seq") == F.col("_head_seq")), F.lit(False))
    return attach_label(assemble_features(lines.where(~header))).select(
        "file_id", *PLACE, "feature_names", "features", "label")


def number_fields(fields: DataFrame) -> DataFrame:
    """The records of ``read_fields``, written once; ``point_id`` numbers those whose features are all numbers.

    It counts from 0 in file order and is null for the others.
    """
    return number_pieces(fields, "file_id", PLACE[:2], PLACE[2:], "point_id", features_complete()).select(
        "file_id", "point_id", "feature_names", "features", "label")


def scan_csv(spark: SparkSession, files: list[CsvFile], strict: bool = True) -> DataFrame:
    """Numbered points of each file: file_id, point_id, feature_names, features, label.

    A record is kept if all chosen features are finite numbers; ``point_id``
    numbers those from 0 in file order. Labels keep every character; an empty
    or missing field is ''. A missing path or an unknown column name fails the
    load, and so does a record with another field count than the first one,
    unless ``strict`` is off. A file without valid records gives no rows.
    """
    return number_fields(read_fields(spark, files, strict)).where("point_id IS NOT NULL")


def scan_csv_file(spark: SparkSession, path: str, features: list[str | int], label: str | int | None = None,
                  header: bool = True, strict: bool = True) -> DataFrame:
    """Points of one file (see ``scan_csv``); fails when no record is valid."""
    points = scan_csv(spark, [CsvFile(0, path, features, label, header)], strict).drop("file_id")
    if points.isEmpty():
        raise ValueError(f"no valid rows in {path}")
    return points
