"""Jobs that score delivered lines with saved forests.

A saved forest is a model row (its file, feature positions, nominal sample
size and tree count) plus its node rows. Each model scores the distinct,
valid lines of its file: lines with the file's declared field count whose
cells at the model's feature positions are strict finite numbers. Point ids
number those lines per model in line order.
"""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isospark.functions.bands import ANOMALY_ABOVE, BANDS, score_band
from isospark.functions.labels import is_anomaly_label, label_class
from isospark.functions.numbers import array_cell, cell_value
from isospark.functions.pathlen import expected_path_length
from isospark.operators import prepare, summaries
from isospark.operators.indexing import number_lines
from isospark.operators.integrity import tree_integrity
from isospark.operators.ranking import rank_by_score, top_n
from isospark.operators.scoring import anomaly_score, mean_path_lengths, tree_path_lengths
from isospark.runtime import broadcast_small, publish, results_root, stored
from isospark.sources.csv_text import csv_field, fixed, write_ordered_folders
from isospark.sources.lines import dedupe_lines
from isospark.sources.tables import read_table

DEFAULT_TOP_N = 10
DEFAULT_CUTOFFS = (10, 50, 100)
SCORES_HEADER = "PointID,AnomalyScore,AvgPathLength,Label"


class ModelData:
    """Saved models, their nodes and their files' lines, read once per job."""

    def __init__(self, spark: SparkSession, data_dir: str, line_columns: tuple[str, ...] = ()):
        self.spark = spark
        self.data_dir = data_dir
        self.line_columns = line_columns  # carried along with each line

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def models(self) -> DataFrame:
        return self.table("forest_models")

    @cached_property
    def nodes(self) -> DataFrame:
        return self.table("forest_nodes")

    @cached_property
    def files(self) -> DataFrame:
        return self.table("source_files")

    @cached_property
    def lines(self) -> DataFrame:
        return dedupe_lines(self.table("file_rows"), ("row_id", "file_id", "line_no", "cells", *self.line_columns))

    @cached_property
    def model_shapes(self) -> DataFrame:
        """model_id, num_trees, width (feature count) and c(sample_size)."""
        return self.models.select(
            "model_id",
            "num_trees",
            F.size("feature_pos").alias("width"),
            expected_path_length(F.col("sample_size")).alias("c_psi"),
        )

    @cached_property
    def model_lines(self) -> DataFrame:
        """Valid lines of each model's file with features and label (no ids)."""
        files = self.files.select("file_id", "n_columns", F.col("label_pos").alias("file_label_pos"))
        reqs = self.models.select("model_id", "file_id", "feature_pos").join(files, "file_id", "inner")
        rl = prepare.request_lines(self.lines, reqs, ["model_id", "feature_pos", "n_columns", "file_label_pos"])
        rl = prepare.attach_label(prepare.assemble_features(rl), "file_label_pos")
        ok = (F.size("cells") == F.col("n_columns")) & prepare.features_complete()
        return rl.where(ok).select("model_id", "file_id", "row_id", "line_no", "features", "label", *self.line_columns)

    @cached_property
    def scored_lines(self) -> DataFrame:
        """Every model's lines with their scores, for reports that need no point ids and so no sort."""
        return score_lines(self.model_lines, self.nodes, self.model_shapes)

    @cached_property
    def points(self) -> DataFrame:
        """Model lines numbered 0..n-1 per model in line order."""
        return number_lines(stored(self.model_lines, "model-lines"), "model_id", "point_id")

    @cached_property
    def scored(self) -> DataFrame:
        """Every model's points with avg_path_length and anomaly_score."""
        return score_lines(self.points, self.nodes, self.model_shapes)

    @cached_property
    def labelled_models(self) -> DataFrame:
        files = self.files.where(F.col("label_pos").isNotNull()).select("file_id")
        return self.models.join(files, "file_id", "left_semi").select("model_id")


def score_lines(points: DataFrame, nodes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Mean path length and anomaly score of each row under its model_id's forest."""
    with_path = mean_path_lengths(points, nodes, shapes.select("model_id", "num_trees", "width"), "model_id")
    norm = F.broadcast(shapes.select("model_id", "c_psi", F.col("num_trees").alias("_trees")))
    out = with_path.join(norm, "model_id", "left")
    score = anomaly_score(F.col("avg_path_length"), F.col("c_psi"), F.col("_trees"))
    return out.withColumn("anomaly_score", score).drop("c_psi", "_trees")


def expected_path_length_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """c(m) for every distinct leaf size m in the saved forests, with leaf counts."""
    nodes = read_table(spark, data_dir, "forest_nodes")
    sizes = nodes.where(F.col("is_leaf")).groupBy("size").agg(F.count(F.lit(1)).alias("leaves"))
    return sizes.select("size", "leaves", expected_path_length(F.col("size")).alias("c"))


def model_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structural faults of every saved tree, one row per model and tree."""
    d = ModelData(spark, data_dir)
    return tree_integrity(d.models, d.nodes)


def path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-tree path length of every valid line of each model's file."""
    d = ModelData(spark, data_dir)
    shapes = d.model_shapes.select("model_id", "num_trees", "width")
    out = tree_path_lengths(d.model_lines, d.nodes, shapes, "model_id")
    return out.select("model_id", "row_id", "tree_id", "leaf_node_id", "path_length")


def score_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean path length and anomaly score of every valid line per model."""
    return ModelData(spark, data_dir).scored.select(
        "model_id", "point_id", "row_id", "label", "avg_path_length", "anomaly_score"
    )


def top_anomalies(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The N highest-scored points per model, ranked from 1.

    Lines are ranked by score and place in the file; only those that win are numbered.
    """
    d = ModelData(spark, data_dir)
    lines = stored(d.model_lines, "model-lines")
    scored = score_lines(lines, d.nodes, d.model_shapes).withColumn("place", F.struct("line_no", "row_id"))
    winners = stored(top_n(scored, ["model_id"], "anomaly_score", "place", n), "winners")
    ids = number_lines(lines.select("model_id", "line_no", "row_id"), "model_id", "point_id", wanted=winners)
    return winners.join(ids.drop("line_no"), ["model_id", "row_id"]).select(
        "model_id", F.col("rank").cast("int"), "point_id", "label", "anomaly_score", "avg_path_length"
    )


def sort_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every model's points in score order, positions 1..n."""
    ranked = rank_by_score(ModelData(spark, data_dir).scored, ["model_id"], "anomaly_score", "point_id", "position")
    return ranked.select("model_id", "position", "point_id", "anomaly_score")


def score_lines_text(ranked: DataFrame, position: str = "position") -> DataFrame:
    """The CSV text of each scored point: id, score (6 dp), path (4 dp), label."""
    line = F.concat_ws(
        ",",
        F.col("point_id").cast("string"),
        fixed(F.col("anomaly_score"), 6),
        fixed(F.col("avg_path_length"), 4),
        csv_field(F.col("label")),
    )
    return ranked.select("model_id", F.col(position).cast("long").alias("position"), line.alias("line"))


def write_score_folders(d: ModelData, ranked: DataFrame, root: str) -> DataFrame:
    """Write one CSV folder per model under ``root`` in rank order; return the lines."""
    lines = score_lines_text(ranked)
    headers = d.models.select("model_id", F.lit(SCORES_HEADER).alias("line"))
    write_ordered_folders(lines, "model_id", headers, root)
    return lines


def scores_csv_sink(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Each model's scored points written as ordered CSV under ``output_root``, in place of earlier ones; returns the lines."""
    d = ModelData(spark, data_dir)
    ranked = rank_by_score(d.scored, ["model_id"], "anomaly_score", "point_id", "position")
    root = output_root or results_root(spark, "scores-csv")
    lines = write_score_folders(d, ranked, root)
    return lines.select("model_id", "position", "line")


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band of every model score: anomaly, borderline or normal."""
    sc = ModelData(spark, data_dir).scored
    return sc.select("model_id", "point_id", "anomaly_score", score_band(F.col("anomaly_score")).alias("band"))


def score_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points and share per model and band, all three bands listed."""
    sc = ModelData(spark, data_dir).scored_lines.withColumn("band", score_band(F.col("anomaly_score")))
    counts = sc.groupBy("model_id", "band").agg(F.count(F.lit(1)).alias("points"))
    totals = counts.groupBy("model_id").agg(F.sum("points").alias("_total"))
    slots = totals.select("model_id", "_total", F.explode(F.array(*[F.lit(b) for b in BANDS])).alias("band"))
    out = slots.join(counts, ["model_id", "band"], "left")
    pts = F.coalesce("points", F.lit(0)).cast("long")
    return out.select("model_id", "band", pts.alias("points"), (pts / F.col("_total")).alias("share"))


def _metrics_at(d: ModelData, cutoffs: tuple[int, ...]) -> DataFrame:
    sc = d.scored_lines.join(broadcast_small(d.labelled_models), "model_id", "left_semi").select(
        "model_id", "anomaly_score", F.struct("line_no", "row_id").alias("_place"),
        is_anomaly_label(F.col("label")).cast("long").alias("_anom"),
    )
    biggest = max(cutoffs)
    top = top_n(sc, ["model_id"], "anomaly_score", "_place", biggest)
    tp = top.groupBy("model_id").agg(
        *[F.sum(F.when(F.col("rank") <= c, F.col("_anom")).otherwise(0)).alias(f"_tp{c}") for c in cutoffs]
    )
    totals = sc.groupBy("model_id").agg(F.sum("_anom").alias("total_anomalies"))
    base = d.labelled_models.join(tp, "model_id", "left").join(totals, "model_id", "left")
    per_n = F.array(*[F.struct(F.lit(c).alias("n"), F.col(f"_tp{c}").alias("tp")) for c in cutoffs])
    out = base.select("model_id", "total_anomalies", F.inline(per_n))
    tp_col = F.coalesce("tp", F.lit(0)).cast("long")
    total = F.coalesce("total_anomalies", F.lit(0)).cast("long")
    return out.select(
        "model_id",
        F.col("n").cast("int"),
        tp_col.alias("tp"),
        total.alias("total_anomalies"),
        (F.lit(100.0) * tp_col / F.col("n")).alias("precision_pct"),
        F.when(total > 0, F.lit(100.0) * tp_col / total).alias("recall_pct"),
    )


def precision_recall_at_n(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """True positives in each labelled model's top N, with precision and recall."""
    if n < 1:
        raise ValueError("N must be at least 1")
    return _metrics_at(ModelData(spark, data_dir), (n,))


def precision_recall_at_cutoffs(
    spark: SparkSession, data_dir: str, cutoffs: tuple[int, ...] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Precision and recall of each labelled model at several cutoffs in one pass."""
    if not cutoffs or min(cutoffs) < 1:
        raise ValueError("every cutoff must be at least 1")
    return _metrics_at(ModelData(spark, data_dir), tuple(sorted(set(cutoffs))))


def score_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score of exactly-'normal' points against all others, per labelled model."""
    d = ModelData(spark, data_dir)
    sc = d.scored_lines.join(broadcast_small(d.labelled_models), "model_id", "left_semi")
    return sc.groupBy("model_id", label_class(F.col("label")).alias("label_class")).agg(
        F.count(F.lit(1)).alias("points"), F.avg("anomaly_score").alias("mean_score")
    )


def score_stats_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min, mean and max score per model and exact label text."""
    return ModelData(spark, data_dir).scored_lines.groupBy("model_id", "label").agg(
        F.count(F.lit(1)).alias("points"),
        F.min("anomaly_score").alias("min_score"),
        F.avg("anomaly_score").alias("mean_score"),
        F.max("anomaly_score").alias("max_score"),
    )


def detection_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per labelled model, the share of (anomaly, other) pairs in which the anomaly scores higher.

    Equal scores, compared to 9 decimals, count half; without both classes the
    share is null.
    """
    d = ModelData(spark, data_dir)
    sc = d.scored_lines.join(broadcast_small(d.labelled_models), "model_id", "left_semi")
    return d.labelled_models.join(summaries.pairwise_auc(
        sc.select("model_id", F.round("anomaly_score", 9).alias("score"), is_anomaly_label(F.col("label")).alias("anomaly")),
        "model_id"), "model_id", "left").select(
        "model_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("anomalies", "others")], "auc")


def model_drift_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and UTC day of measurement, the day's scores beside those from before training."""
    d = ModelData(spark, data_dir, ("observed_at",))
    trained = d.models.select("model_id", "trained_at")
    sc = d.scored_lines.join(broadcast_small(trained), "model_id").withColumn("day", _utc_day("observed_at"))
    early = F.when(F.col("observed_at") < F.col("trained_at"), F.col("anomaly_score"))
    days = sc.groupBy("model_id", "trained_at", "day").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("anomaly_score").alias("mean_score"),
        F.avg((F.col("anomaly_score") > ANOMALY_ABOVE).cast("double")).alias("anomaly_share"),
        F.sum(early).alias("_early_sum"),
        F.count(early).alias("_early"),
    )
    # One row per model and day is left, so the window stays small.
    model = Window.partitionBy("model_id")
    earlier = F.sum("_early").over(model)
    return days.select(
        "model_id", "day", "points", "mean_score", "anomaly_share",
        F.when(earlier > 0, F.sum("_early_sum").over(model) / earlier).alias("baseline_score"),
        (F.col("day") > _utc_day("trained_at")).alias("after_training"),
    )


def _utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(moment) / F.lit(86_400_000_000)).cast("int"))


def cross_score_same_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's lines scored by every model whose width matches its non-label fields."""
    d = ModelData(spark, data_dir)
    files = d.files.select(
        "file_id",
        "n_columns",
        F.filter(
            F.sequence(F.lit(0), F.col("n_columns") - 1), lambda p: p != F.coalesce(F.col("label_pos"), F.lit(-1))
        ).alias("chosen"),
    )
    models = d.model_shapes.where(F.col("num_trees") > 0)
    pairs = files.join(models, F.size(files["chosen"]) == models["width"], "inner").select(
        "model_id", "file_id", "n_columns", F.col("chosen").alias("feature_pos")
    )
    rl = prepare.request_lines(d.lines, pairs, ["model_id", "feature_pos", "n_columns"])
    rl = prepare.assemble_features(rl)
    valid = rl.where((F.size("cells") == F.col("n_columns")) & prepare.features_complete())
    scored = score_lines(valid.select("model_id", "file_id", "row_id", "features"), d.nodes, d.model_shapes)
    return scored.select("model_id", "file_id", "row_id", "avg_path_length", "anomaly_score")


def score_saved_model_job(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Whole scoring job for every saved model.

    Checks tree integrity first and reports faulty trees, drops replayed
    deliveries, writes the lines that each model rejects with their reason to
    ``quarantine`` and counts them, writes one ranked CSV folder per model and
    prints each model's top 10. All output lies under ``output_root`` and takes
    the place of earlier output. Returns the ranked rows.
    """
    root = output_root or results_root(spark, "saved-model-scores")
    d = ModelData(spark, data_dir)
    faults = tree_integrity(d.models, d.nodes).where(~F.col("ok")).select("model_id", "tree_id").collect()
    for row in faults:
        print(f"model {row['model_id']}: tree {row['tree_id']} failed the integrity check")
    wanted = d.models.join(d.files.select("file_id", "label_pos"), "file_id").withColumnRenamed("model_id", "request_id")
    rejected = prepare.quarantine_lines(d.lines, wanted, d.files).withColumnRenamed("request_id", "model_id")
    staged = f"{root}/_staged-{uuid.uuid4().hex}"
    rejected.write.parquet(staged)
    publish(spark, staged, f"{root}/quarantine")
    reasons = spark.read.schema(rejected.schema).parquet(f"{root}/quarantine").groupBy("model_id", "reason").count()
    for r in reasons.orderBy("model_id", "reason").toLocalIterator():
        print(f"model {r['model_id']}: {r['count']} lines rejected for {r['reason']}")
    ranked = rank_by_score(d.scored, ["model_id"], "anomaly_score", "point_id", "rank")
    write_score_folders(d, ranked.withColumnRenamed("rank", "position"), root)
    result = ranked.select("model_id", "rank", "point_id", "label", "avg_path_length", "anomaly_score")
    for r in result.where(F.col("rank") <= 10).orderBy("model_id", "rank").collect():
        print(f"model {r['model_id']} #{r['rank']}: point {r['point_id']} score {r['anomaly_score']:.6f}")
    return result
