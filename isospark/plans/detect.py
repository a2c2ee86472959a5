"""The detection job: for every valid request, load, fit, score and report.

One distributed plan serves many requests: their points are loaded from the
delivered lines, a forest is fitted per request, every point is scored and
ranked, and the top N and precision and recall are reported. Each request goes
through three steps: its rows are written, its CSV folder is put in its place,
and the request is recorded as finished with a fingerprint of its parameters
and points. A rerun returns the rows of finished requests as they are and works
on the others only, so a stop costs what was not yet recorded, and new lines or
parameters replace earlier results.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.functions.labels import is_anomaly_label
from isospark.operators.detection import fit_and_score
from isospark.operators.ranking import rank_by_score
from isospark.operators.requests import request_failures
from isospark.plans.requests import RequestData
from isospark.runtime import broadcast_small, list_children, publish, results_root, touch
from isospark.sources.csv_text import csv_field, fixed, write_ordered_folders

RESULT_HEADER = "PointID,AnomalyScore,AvgPathLength,Label"
RESULT_COLUMNS = "request_id long, point_id long, label string, avg_path_length double, anomaly_score double, rank long, in_top boolean"

# What a request's results depend on, besides its points.
RESULTS_VERSION = 1  # raised when the same requests and points give other results than before
PARAMETERS = ["num_trees", "sample_size", "seed", "top_n", "output_path"]


class Finished(NamedTuple):
    """A record that a request's results are complete; the file's name holds all of it."""

    request_id: int
    at: int
    fingerprint: str
    run: str


def finished_requests(spark: SparkSession, root: str) -> dict[int, Finished]:
    """The newest record of each request under ``root``."""
    records = {}
    for name in sorted(list_children(spark, f"{root}/_finished")):
        request, at, fingerprint, run = name.split(".")
        record = Finished(int(request), int(at), fingerprint, run)
        if record.request_id not in records or records[record.request_id].at < record.at:
            records[record.request_id] = record
    return records


def score_requests(points: DataFrame, requests: DataFrame) -> DataFrame:
    """Scored and ranked points of ``requests`` (request_id and ``PARAMETERS``)."""
    params = requests.select("request_id", "num_trees", "sample_size", "seed")
    own = points.join(broadcast_small(requests.select("request_id")), "request_id", "left_semi")
    scored, _, _ = fit_and_score(own, params, "request_id")
    scored = scored.select("request_id", "point_id", "label", "avg_path_length", "anomaly_score")
    ranked = rank_by_score(scored, ["request_id"], "anomaly_score", "point_id", "rank")
    ranked = ranked.withColumn("rank", F.col("rank").cast("long"))
    ranked = ranked.join(broadcast_small(requests.select("request_id", "top_n")), "request_id")
    return ranked.withColumn("in_top", F.col("rank") <= F.col("top_n"))


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored, ranked points of every valid request, with the job's outputs written."""
    return detect_job(spark, data_dir, results_root(spark, "detect"))


def detect_job(spark: SparkSession, data_dir: str, output_root: str, quiet: bool = False, force: bool = False,
               requests_at_once: int | None = None) -> DataFrame:
    """Run detection for all requests of ``data_dir`` and return the rows of every valid one.

    Reports requests that cannot run, writes rejected lines to
    ``output_root``/_quarantine, then calls ``detect_requests``.
    """
    say = (lambda *_: None) if quiet else print
    d = RequestData(spark, data_dir)
    for r in request_failures(d.requests, d.files).orderBy("request_id").toLocalIterator():
        say(f"request {r['request_id']} rejected: {r['reason']}")
    root = output_root.rstrip("/")
    staged = f"{root}/_quarantine-{uuid.uuid4().hex}"
    d.quarantine.write.parquet(staged)
    publish(spark, staged, f"{root}/_quarantine")
    requests = d.valid.select("request_id", *PARAMETERS, F.col("label_field").isNotNull().alias("labelled"))
    return detect_requests(d.points, requests, root, say, force, requests_at_once)


def detect_requests(points: DataFrame, requests: DataFrame, root: str, say: Callable = print, force: bool = False,
                    requests_at_once: int | None = None) -> DataFrame:
    """Detect on each request's points and write its rows by rank as CSV to its ``output_path``.

    ``points`` holds request_id, point_id, features and label; ``requests`` has
    ``PARAMETERS`` and ``labelled``. Relative paths lie under ``root``. Requests
    that are recorded as finished under ``root`` with the same parameters and
    points are not run again unless ``force`` is set. The others run together,
    or ``requests_at_once`` at a time where much work could be lost at a stop.
    Prints requests without points as failed, and for each request that ran the
    top N and, if labelled, precision and recall at N. Returns the rows of all
    requests that have points, whether they ran now or before.
    """
    spark = points.sparkSession
    content = points.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("point_id", "features", "label")).alias("content"))
    todo = {
        r["request_id"]: r for r in requests.join(content, "request_id", "left")
        .withColumn("fingerprint", F.hex(F.xxhash64(F.lit(RESULTS_VERSION), *PARAMETERS, "labelled", "n", "content"))).collect()}
    before = {} if force else finished_requests(spark, root)
    pending = []
    for k, r in sorted(todo.items()):
        if r["n"] is None:
            say(f"request {k} failed: no valid line")
        elif k in before and before[k].fingerprint == r["fingerprint"]:
            say(f"request {k} already finished")
        else:
            pending.append(k)

    size = requests_at_once or max(len(pending), 1)
    for start in range(0, len(pending), size):
        ids, run = pending[start: start + size], uuid.uuid4().hex
        ranked = score_requests(points, requests.where(F.col("request_id").isin(ids)))
        ranked.selectExpr(*[c.split()[0] for c in RESULT_COLUMNS.split(", ")]).write.parquet(f"{root}/_rows/{run}")
        rows = spark.read.schema(RESULT_COLUMNS).parquet(f"{root}/_rows/{run}")
        _write_csv(rows, {k: todo[k]["output_path"] for k in ids}, root)
        for k in ids:
            touch(spark, f"{root}/_finished/{k}.{time.time_ns()}.{todo[k]['fingerprint']}.{run}")
        _report(rows, todo, say)

    runs: dict[str, list[int]] = {}
    for k, record in finished_requests(spark, root).items():
        if k in todo and todo[k]["n"] is not None:
            runs.setdefault(record.run, []).append(k)
    parts = [spark.read.schema(RESULT_COLUMNS).parquet(f"{root}/_rows/{run}").where(F.col("request_id").isin(ids))
             for run, ids in sorted(runs.items())]
    return reduce(DataFrame.unionAll, parts) if parts else spark.createDataFrame([], RESULT_COLUMNS)


def _write_csv(rows: DataFrame, paths: dict[int, str], root: str) -> None:
    line = F.concat_ws(
        ",",
        F.col("point_id").cast("string"),
        fixed(F.col("anomaly_score"), 6),
        fixed(F.col("avg_path_length"), 4),
        csv_field(F.col("label")),
    )
    lines = rows.select("request_id", F.col("rank").alias("position"), line.alias("line"))
    headers = rows.where("rank = 1").select("request_id", F.lit(RESULT_HEADER).alias("line"))
    write_ordered_folders(lines, "request_id", headers, root, paths)


def _report(rows: DataFrame, requests: dict, say: Callable) -> None:
    for r in rows.where("in_top").orderBy("request_id", "rank").toLocalIterator():
        say(f"request {r['request_id']} #{r['rank']}: point {r['point_id']} score {r['anomaly_score']:.6f} "
            f"label {r['label']!r}")
    hits = F.count_if(is_anomaly_label(F.col("label")) & F.col("in_top"))
    metrics = rows.groupBy("request_id").agg(hits.alias("tp"), F.count_if(is_anomaly_label(F.col("label"))).alias("total"))
    for r in metrics.orderBy("request_id").toLocalIterator():
        request = requests[r["request_id"]]
        if request["labelled"]:
            recall = f"{100.0 * r['tp'] / r['total']:.2f}%" if r["total"] else "n/a"
            n = request["top_n"]
            say(f"request {r['request_id']}: precision@{n} {100.0 * r['tp'] / n:.2f}%, recall@{n} {recall}")
