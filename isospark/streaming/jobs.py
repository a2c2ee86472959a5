"""Streaming jobs: late lines, hourly counts, point ingestion, scoring, top N.

Each ``start_*`` function builds and starts a query reading ``source`` and
writing under ``out`` with its checkpoint in ``checkpoint``; each returns the
StreamingQuery. The ``*_result`` readers give the job's final state from its
output. Running a job with ``availableNow`` drains what has arrived and
stops; starting it again with the same checkpoint continues from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isospark.functions.labels import is_anomaly_label
from isospark.functions.numbers import array_cell
from isospark.functions.pathlen import expected_path_length
from isospark.operators import prepare
from isospark.operators.requests import valid_requests
from isospark.operators.scoring import anomaly_score, mean_path_lengths
from isospark.streaming.lines import batch_writer, delay_seconds, line_stream

LATE_SECONDS = 3600
LATENESS_BOUND = "4 days"
LATENESS_SECONDS = 4 * 24 * 3600


def _start(df: DataFrame, out: str, checkpoint: str, mode: str = "append", available_now: bool = True):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.format("parquet").start(out)


def _start_batches(df: DataFrame, fn, checkpoint: str, mode: str = "append", available_now: bool = True):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Late lines -----------------------------------------------------------------

def start_late_lines(spark: SparkSession, source: str, out: str, checkpoint: str, available_now: bool = True):
    """Report lines arriving more than an hour after measurement, once per row_id.

    Only late lines are kept in the de-duplication state.
    """
    lines = line_stream(spark, source)
    late = lines.where(delay_seconds() > LATE_SECONDS).dropDuplicates(["row_id"])
    rows = late.select("row_id", "file_id", "line_no", delay_seconds().alias("delay_seconds"))
    return _start(rows, out, checkpoint, available_now=available_now)


def late_lines_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("row_id bigint, file_id bigint, line_no bigint, delay_seconds double").parquet(out)


# Hourly counts ----------------------------------------------------------------

def start_hourly_counts(spark: SparkSession, source: str, files: DataFrame, out: str, checkpoint: str,
                        available_now: bool = True):
    """Lines and anomaly-labelled lines per file and hour of measurement.

    A line counts once per row_id and only when it arrived within four days of
    its measurement; the same bound is the watermark on observed_at, so an
    hour's state is dropped once no countable line can still reach it. Each
    micro-batch writes the hours it changed; the newest row per hour is the
    count.
    """
    lines = line_stream(spark, source).withWatermark("observed_at", LATENESS_BOUND)
    lines = lines.dropDuplicatesWithinWatermark(["row_id"])
    lines = lines.where(delay_seconds() <= LATENESS_SECONDS)
    labels = files.select("file_id", "label_pos")
    joined = lines.join(F.broadcast(labels), "file_id", "left")
    cell = F.coalesce(array_cell(F.col("cells"), F.col("label_pos")), F.lit(""))
    flag = F.when(F.col("label_pos").isNotNull(), is_anomaly_label(cell).cast("long")).otherwise(F.lit(0))
    counts = joined.groupBy("file_id", F.window("observed_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(flag).alias("labelled_anomalies")
    )
    rows = counts.select("file_id", F.col("w.start").alias("hour"), "lines", "labelled_anomalies")
    return _start_batches(rows, batch_writer(out), checkpoint, mode="update", available_now=available_now)


def hourly_counts_result(spark: SparkSession, out: str) -> DataFrame:
    log = spark.read.parquet(out)
    w = Window.partitionBy("file_id", "hour").orderBy(F.col("batch_id").desc())
    latest = log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.select("file_id", "hour", F.col("lines").cast("long"), F.col("labelled_anomalies").cast("long"))


# Point ingestion ----------------------------------------------------------------

def start_ingest_points(spark: SparkSession, source: str, requests: DataFrame, files: DataFrame, out: str,
                        checkpoint: str, available_now: bool = True, replay_bound: str | None = None):
    """Append each valid request's valid lines as feature points; quarantine the rest.

    Replayed deliveries are dropped however late they come, which keeps every
    delivered row_id in the query's state. When replays are known to arrive
    within ``replay_bound`` (for example ``"7 days"``) of the first delivery,
    passing it keeps the state bounded: keys older than the bound behind the
    latest arrival are forgotten. Points go to ``out``/points and rejected
    lines to ``out``/quarantine, both written per micro-batch so restarts
    neither lose nor double rows.
    """
    valid = valid_requests(requests, files).select("request_id", "file_id", "feature_pos", "label_pos", "n_columns")
    stream = line_stream(spark, source)
    if replay_bound:
        lines = stream.withWatermark("received_at", replay_bound).dropDuplicatesWithinWatermark(["row_id"])
    else:
        lines = stream.dropDuplicates(["row_id"])
    rl = lines.join(F.broadcast(valid), "file_id", "inner")
    rl = prepare.attach_label(prepare.assemble_features(rl))
    field_bad = F.size("cells") != F.col("n_columns")
    ok = ~field_bad & prepare.features_complete()
    tagged = rl.select(
        "request_id", "row_id", "file_id", "line_no", "features", "label", ok.alias("_ok"),
        F.when(field_bad, F.lit("field_count")).otherwise(F.lit("not_numeric")).alias("reason"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        batch.where("_ok").select("request_id", "row_id", "line_no", "features", "label").write.mode(
            "overwrite").parquet(f"{out}/points/batch_id={batch_id}")
        batch.where("not _ok").select("request_id", "row_id", "file_id", "line_no", "reason").write.mode(
            "overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    return _start_batches(tagged, write, checkpoint, available_now=available_now)


def ingest_points_result(spark: SparkSession, out: str) -> DataFrame:
    schema = "request_id bigint, row_id bigint, line_no bigint, features array<double>, label string, batch_id int"
    return spark.read.schema(schema).parquet(f"{out}/points").drop("batch_id")


# Scoring ----------------------------------------------------------------------

def model_tables(models: DataFrame, files: DataFrame) -> DataFrame:
    """Model layout joined with its file: feature positions, width, c(psi), label field."""
    return models.join(files.select("file_id", "n_columns", F.col("label_pos").alias("file_label_pos")), "file_id").select(
        "model_id", "file_id", "feature_pos", "n_columns", "file_label_pos", "num_trees",
        F.size("feature_pos").alias("width"), expected_path_length(F.col("sample_size")).alias("c_psi"),
    )


def scored_line_stream(spark: SparkSession, source: str, models: DataFrame, nodes: DataFrame,
                       files: DataFrame) -> DataFrame:
    """Delivered lines scored by every saved model of their file, once per row_id.

    The forests are compiled and broadcast once when the query is built and
    reused by every micro-batch.
    """
    layout = model_tables(models, files)
    shapes = layout.select("model_id", "num_trees", "width")
    static = layout.collect()
    from isospark.runtime import local_frame

    layout_local = local_frame(spark, static, layout.schema)
    lines = line_stream(spark, source).dropDuplicates(["row_id"])
    rl = lines.join(F.broadcast(layout_local), "file_id", "inner")
    rl = prepare.attach_label(prepare.assemble_features(rl), "file_label_pos")
    rl = rl.where((F.size("cells") == F.col("n_columns")) & prepare.features_complete())
    scored = mean_path_lengths(rl, nodes, shapes, "model_id")
    score = anomaly_score(F.col("avg_path_length"), F.col("c_psi"), F.col("num_trees"))
    return scored.select(
        "model_id", "row_id", "line_no", "label", "avg_path_length", score.alias("anomaly_score"),
        F.col("file_label_pos").isNotNull().alias("_labelled"),
    )


def start_score_lines(spark: SparkSession, source: str, models: DataFrame, nodes: DataFrame, files: DataFrame,
                      out: str, checkpoint: str, available_now: bool = True):
    """Append every model's score of each newly delivered valid line."""
    rows = scored_line_stream(spark, source, models, nodes, files).select(
        "model_id", "row_id", "label", "avg_path_length", "anomaly_score"
    )
    return _start(rows, out, checkpoint, available_now=available_now)


def score_lines_result(spark: SparkSession, out: str) -> DataFrame:
    schema = "model_id bigint, row_id bigint, label string, avg_path_length double, anomaly_score double"
    return spark.read.schema(schema).parquet(out)


# Running top N and precision/recall --------------------------------------------

_TOP_SCHEMA = (
    "model_id bigint, anomaly_score double, line_no bigint, row_id bigint, anom bigint, labelled boolean"
)


def _latest_state(spark: SparkSession, out: str, batch_id: int, name: str, schema: str) -> DataFrame:
    """State written by the newest batch before ``batch_id``, or empty."""
    from isospark.runtime import list_children, path_exists

    ids: list[int] = []
    for entry in list_children(spark, f"{out}/{name}"):
        if entry.startswith("batch_id=") and path_exists(spark, f"{out}/{name}/{entry}/_SUCCESS"):
            b = int(entry.split("=", 1)[1])
            if b < batch_id:
                ids.append(b)
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{out}/{name}/batch_id={max(ids)}")


def start_running_top(spark: SparkSession, source: str, models: DataFrame, nodes: DataFrame, files: DataFrame,
                      out: str, checkpoint: str, n: int = 10, available_now: bool = True):
    """Keep each model's top N lines and its count of true anomalies.

    State is bounded: N rows and one counter per model. Each micro-batch
    merges its own top N (found with a map-side limited window) into the
    previous state and writes the new state under its batch id. Models count
    from the first micro-batch on, with or without a line of their own.
    """
    if n < 1:
        raise ValueError("N must be at least 1")
    rows = scored_line_stream(spark, source, models, nodes, files).select(
        "model_id", "anomaly_score", "line_no", "row_id",
        is_anomaly_label(F.col("label")).cast("long").alias("anom"), F.col("_labelled").alias("labelled"),
    )
    unseen = model_tables(models, files).select(
        "model_id", F.lit(0).cast("long").alias("total"), F.col("file_label_pos").isNotNull().alias("labelled"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        prev_top = _latest_state(spark, out, batch_id, "top", _TOP_SCHEMA)
        prev_tot = _latest_state(spark, out, batch_id, "totals", "model_id bigint, total bigint, labelled boolean")
        w = Window.partitionBy("model_id").orderBy(F.col("anomaly_score").desc(), F.col("line_no").asc())
        batch_top = batch.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r")
        merged = prev_top.unionByName(batch_top).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
        merged.write.mode("overwrite").parquet(f"{out}/top/batch_id={batch_id}")
        tot = batch.groupBy("model_id").agg(F.sum("anom").alias("total"), F.max("labelled").alias("labelled"))
        totals = prev_tot.unionByName(tot).unionByName(unseen).groupBy("model_id").agg(
            F.sum("total").alias("total"), F.max("labelled").alias("labelled"))
        totals.write.mode("overwrite").parquet(f"{out}/totals/batch_id={batch_id}")
        batch.unpersist()

    return _start_batches(rows, merge, checkpoint, available_now=available_now)


def running_top_result(spark: SparkSession, out: str) -> DataFrame:
    """The newest top-N state: model_id, rank, row_id, anomaly_score, anom, labelled."""
    top = _latest_state(spark, out, 1 << 62, "top", _TOP_SCHEMA + ", rank int")
    return top.select("model_id", F.col("rank").cast("int"), "row_id", "anomaly_score", "anom", "labelled", "line_no")


def running_metrics_result(spark: SparkSession, out: str, n: int = 10) -> DataFrame:
    """Precision and recall at N per labelled model from the newest state."""
    top = running_top_result(spark, out)
    totals = _latest_state(spark, out, 1 << 62, "totals", "model_id bigint, total bigint, labelled boolean")
    tp = top.groupBy("model_id").agg(F.sum("anom").alias("tp"))
    base = totals.where(F.col("labelled")).join(tp, "model_id", "left")
    tpc = F.coalesce("tp", F.lit(0)).cast("long")
    total = F.coalesce("total", F.lit(0)).cast("long")
    return base.select(
        "model_id", F.lit(n).cast("int").alias("n"), tpc.alias("tp"), total.alias("total_anomalies"),
        (F.lit(100.0) * tpc / F.lit(n)).alias("precision_pct"),
        F.when(total > 0, F.lit(100.0) * tpc / total).alias("recall_pct"),
    )
