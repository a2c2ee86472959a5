"""Streaming ingestion stopped and restarted on its checkpoint ends where one uninterrupted run ends."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from isospark.sources.tables import read_table
from isospark.streaming import jobs
from isospark.streaming.lines import run_to_end
from tests.conftest import data_root


def _ingest(spark, source, out, checkpoint, requests, files):
    run_to_end(jobs.start_ingest_points(spark, source, requests, files, out, checkpoint))


def _rows(spark, out):
    return sorted(tuple(r) for r in jobs.ingest_points_result(spark, out).select(
        "request_id", "row_id", "line_no", "label").collect())


def test_restart_neither_loses_nor_repeats_lines(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    rows = read_table(spark, data_dir, "file_rows")
    requests = read_table(spark, data_dir, "detect_requests")
    files = read_table(spark, data_dir, "source_files")
    cut = rows.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY row_id)")).first()[0]
    first = rows.where(F.col("row_id") <= cut)
    # The second delivery replays a slice of lines already delivered.
    second = rows.where(F.col("row_id") > cut).unionByName(first.where(F.col("row_id") % 7 == 0))

    staged = str(tmp_path / "staged")
    incoming = str(tmp_path / "incoming")
    first.write.parquet(f"{staged}/file_rows_1.parquet")
    second.write.parquet(f"{staged}/file_rows_2.parquet")
    os.makedirs(incoming)
    source = f"{incoming}/file_rows*.parquet"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    os.rename(f"{staged}/file_rows_1.parquet", f"{incoming}/file_rows_1.parquet")
    _ingest(spark, source, out, ck, requests, files)
    os.rename(f"{staged}/file_rows_2.parquet", f"{incoming}/file_rows_2.parquet")
    _ingest(spark, source, out, ck, requests, files)

    whole = str(tmp_path / "whole")
    first.unionByName(second).write.parquet(f"{whole}/file_rows.parquet")
    _ingest(spark, f"{whole}/file_rows*.parquet", str(tmp_path / "out_whole"), str(tmp_path / "ck_whole"),
            requests, files)

    restarted = _rows(spark, out)
    assert restarted == _rows(spark, str(tmp_path / "out_whole"))
    assert len({(r[0], r[1]) for r in restarted}) == len(restarted)


def test_a_replay_bound_keeps_the_same_points_when_replays_arrive_within_it(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    requests = read_table(spark, data_dir, "detect_requests")
    files = read_table(spark, data_dir, "source_files")
    source = f"{data_dir}/file_rows*.parquet"
    unbounded, bounded = str(tmp_path / "unbounded"), str(tmp_path / "bounded")
    _ingest(spark, source, unbounded, str(tmp_path / "ck1"), requests, files)
    run_to_end(jobs.start_ingest_points(spark, source, requests, files, bounded, str(tmp_path / "ck2"),
                                        replay_bound="30 days"))
    assert _rows(spark, bounded) == _rows(spark, unbounded)


def test_labelled_models_without_lines_have_metrics(spark, tmp_path):
    data_dir = os.path.join(data_root(), "sf0.001")
    models, nodes, files = (read_table(spark, data_dir, t) for t in ("forest_models", "forest_nodes", "source_files"))
    labelled = models.join(files.where("label_pos is not null"), "file_id").select("model_id", "file_id").collect()
    silent = labelled[0]["file_id"]
    source = str(tmp_path / "file_rows.parquet")
    read_table(spark, data_dir, "file_rows").where(F.col("file_id") != silent).write.parquet(source)
    out = str(tmp_path / "out")
    run_to_end(jobs.start_running_top(spark, f"{tmp_path}/file_rows*.parquet", models, nodes, files, out, str(tmp_path / "ck")))
    found = {r["model_id"]: r for r in jobs.running_metrics_result(spark, out).collect()}
    assert set(found) == {r["model_id"] for r in labelled}
    for row in labelled:
        r = found[row["model_id"]]
        if row["file_id"] == silent:
            assert (r["tp"], r["total_anomalies"], r["precision_pct"], r["recall_pct"]) == (0, 0, 0.0, None)
    assert any(r["total_anomalies"] for r in found.values())
