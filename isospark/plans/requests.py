"""Jobs driven by detection requests over delivered CSV lines.

A request names a file, the fields to use as features, an optional label
field and forest parameters. These jobs validate requests, load each file's
distinct lines into numbered points, and sample, fit and summarise per
request. Every job handles all requests at once as one distributed plan; no
request is looped over on the driver.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.operators import prepare
from isospark.operators.forest import fit_forests, forest_params, largest_sample, sample_trees
from isospark.operators.indexing import number_lines
from isospark.operators.requests import request_failures, valid_requests
from isospark.operators.sampling import sample_exact as exact_sample
from isospark.operators.sampling import shuffle_positions
from isospark.operators.summaries import feature_ranges as ranges_of
from isospark.operators.summaries import identical_groups as identical_of
from isospark.operators.trees import build_trees as grow_trees
from isospark.runtime import job_output_root, local_frame, publish, results_root, stored
from isospark.sources.lines import dedupe_lines
from isospark.sources.runs import load_forests, save_forests
from isospark.sources.tables import read_table

NODE_COLUMNS = ["tree_id", "node_id", "depth", "is_leaf", "split_feature", "split_value", "size"]


class RequestData:
    """The tables behind request jobs, read once and shared between steps."""

    def __init__(self, spark: SparkSession, data_dir: str, line_columns: tuple[str, ...] = ()):
        self.spark = spark
        self.data_dir = data_dir
        self.line_columns = line_columns  # carried along with each assessed line

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def requests(self) -> DataFrame:
        return self.table("detect_requests")

    @cached_property
    def files(self) -> DataFrame:
        return self.table("source_files")

    @cached_property
    def lines(self) -> DataFrame:
        return dedupe_lines(self.table("file_rows"), ("row_id", "file_id", "line_no", "cells", *self.line_columns))

    @cached_property
    def valid(self) -> DataFrame:
        return valid_requests(self.requests, self.files)

    @cached_property
    def assessed(self) -> DataFrame:
        """Every request's lines with the load's verdict, written once per job.

        The load and the quarantine both read the copy, so the replay removal
        and the cell parsing run once, and the next job sees lines that have
        arrived since.
        """
        return prepare.assess_in_order(self.lines, self.requests, self.files, self.line_columns)

    @cached_property
    def points(self) -> DataFrame:
        """Numbered points of every valid request, read from the written assessment."""
        return prepare.points_from(self.assessed, stored(self.valid.select("request_id"), "valid-requests"))

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every request's rejected lines with the first reason."""
        return prepare.quarantine_from(self.assessed)

    def forest_inputs(self) -> DataFrame:
        return self.valid.select("request_id", "num_trees", "sample_size", "seed")


def validate_detect_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot run, with the first failing check."""
    d = RequestData(spark, data_dir)
    return request_failures(d.requests, d.files)


def _all_request_lines(d: RequestData) -> DataFrame:
    return prepare.request_lines(d.lines, d.requests, ["request_id", "feature_pos", "label_pos"])


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's feature vectors, null where a chosen cell is not a number."""
    d = RequestData(spark, data_dir)
    out = prepare.assemble_features(_all_request_lines(d))
    return out.select("request_id", "row_id", "line_no", "features")


def drop_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's lines whose chosen cells are all finite numbers."""
    d = RequestData(spark, data_dir)
    out = prepare.drop_invalid_rows(prepare.assemble_features(_all_request_lines(d)))
    return out.select("request_id", "row_id", "line_no", "features")


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's label text per line, '' when there is none."""
    d = RequestData(spark, data_dir)
    return prepare.attach_label(_all_request_lines(d)).select("request_id", "row_id", "label")


def assign_point_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 0-based ids, in line order, of each request's numeric lines."""
    d = RequestData(spark, data_dir)
    kept = prepare.drop_invalid_rows(prepare.assemble_features(_all_request_lines(d)))
    kept = stored(kept.select("request_id", "row_id", "line_no"), "numeric-lines")
    return number_lines(kept, "request_id", "point_id").select(
        "request_id", "point_id", "row_id", "line_no"
    )


def resolve_feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name of each chosen feature: the header field, else feature_<ordinal>."""
    d = RequestData(spark, data_dir)
    files = d.files.select("file_id", "has_header", "header")
    joined = d.requests.select("request_id", "file_id", "feature_pos").join(files, "file_id", "left")
    exploded = joined.select(
        "request_id", "has_header", "header", F.posexplode("feature_pos").alias("ordinal", "position")
    )
    from_header = F.when(
        F.coalesce(F.col("has_header"), F.lit(False)) & (F.col("position") >= 0) & (F.col("position") < F.size("header")),
        F.get(F.col("header"), F.col("position")),
    )
    name = F.coalesce(from_header, F.concat(F.lit("feature_"), F.col("ordinal").cast("string")))
    return exploded.select(
        "request_id", F.col("ordinal").cast("int").alias("ordinal"), F.col("position").cast("int"), name.alias("name")
    )


def quarantine_invalid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's rejected lines with the first reason."""
    d = RequestData(spark, data_dir)
    return d.quarantine


def load_request_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered feature points with labels for every valid request, kept as a table for later jobs."""
    return load_points_job(spark, data_dir, results_root(spark, "request-points"))


def load_points_job(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Write all requests' points to ``root``/points, partitioned by request, and rejected lines to ``root``/quarantine.

    Both tables take the place of earlier ones, so a rerun never adds rows
    twice. Requests without a valid line are reported as failed. Returns the
    written points.
    """
    d = RequestData(spark, data_dir)
    schema = d.points.schema
    for name, table, keys in (("points", d.points, ["request_id"]), ("quarantine", d.quarantine, [])):
        staged = f"{root}/_staged-{uuid.uuid4().hex}"
        table.write.partitionBy(*keys).parquet(staged)
        publish(spark, staged, f"{root}/{name}")
    points = spark.read.schema(schema).parquet(f"{root}/points").select(*schema.names)
    for r in d.valid.join(points, "request_id", "left_anti").select("request_id").orderBy("request_id").toLocalIterator():
        print(f"request {r['request_id']} failed: no valid line")
    return points


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid request: points, feature count, distinct lines, rejected lines."""
    d = RequestData(spark, data_dir)
    pts = d.points.groupBy("request_id").agg(F.count(F.lit(1)).alias("points"))
    lines = d.lines.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    out = d.valid.select("request_id", "file_id", F.size("feature_pos").alias("features"))
    out = out.join(pts, "request_id", "left").join(lines, "file_id", "left")
    points = F.coalesce("points", F.lit(0)).cast("long")
    n_lines = F.coalesce("lines", F.lit(0)).cast("long")
    return out.select(
        "request_id", points.alias("points"), F.col("features").cast("int"), n_lines.alias("lines"),
        (n_lines - points).alias("rejected"),
    )


def feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min and max of every feature of each valid request's points."""
    d = RequestData(spark, data_dir)
    widths = d.valid.select("request_id", F.size("feature_pos").alias("width"))
    return ranges_of(d.points, widths, "request_id")


def identical_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether all of a valid request's points share one vector."""
    d = RequestData(spark, data_dir)
    return identical_of(d.points, d.valid, "request_id")


def sample_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exactly min(sample_size, n) distinct points per valid request."""
    d = RequestData(spark, data_dir)
    params = d.valid.select("request_id", "seed", F.col("sample_size").alias("k"))
    got = exact_sample(d.points, params, "request_id", "point_id", ["features", "label"])
    return got.select("request_id", "point_id", "features", "label")


def _tree_samples(d: RequestData) -> tuple[DataFrame, DataFrame, int]:
    """The rows of every tree, the forests' parameters and the size of the largest sample."""
    fparams = forest_params(d.points, d.forest_inputs(), "request_id")
    rows = fparams.collect()
    local = local_frame(d.spark, rows, fparams.schema)
    return sample_trees(d.points, local, "request_id", "point_id", "features"), local, largest_sample(rows)


def sample_per_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sample of min(sample_size, n) distinct points per tree and request."""
    samples, _, _ = _tree_samples(RequestData(spark, data_dir))
    return samples.select("request_id", F.col("tree_id").cast("int"), "point_id", "features")


def shuffle_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's points in a seeded random order."""
    d = RequestData(spark, data_dir)
    out = shuffle_positions(d.points, d.valid.select("request_id", "seed"), "request_id", "point_id")
    return out.select("request_id", "new_position", "point_id", "features", "label")


def build_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One isolation tree per request and tree from its sample, as node rows."""
    d = RequestData(spark, data_dir)
    samples, local, largest = _tree_samples(d)
    grow_in = samples.join(F.broadcast(local.select("request_id", "seed", "depth_limit")), "request_id")
    return grow_trees(grow_in, "request_id", largest=largest).select("request_id", *NODE_COLUMNS)


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """An isolation forest per valid request, saved with its parameters; returns the saved node rows."""
    d = RequestData(spark, data_dir)
    nodes, params = fit_forests(d.points, d.forest_inputs(), "request_id")
    path = job_output_root(spark, "forests")
    save_forests(nodes.select("request_id", *NODE_COLUMNS), params, path)
    return load_forests(spark, path)[0]


def fit_variable_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forests whose trees get mixed sample sizes, per valid request."""
    d = RequestData(spark, data_dir)
    nodes, _ = fit_forests(d.points, d.forest_inputs(), "request_id", variable=True)
    return nodes.select("request_id", *NODE_COLUMNS)
