"""Each deterministic job against the SQL that states what it returns.

The SQL runs in DuckDB over the same Parquet tables. Both the smallest scale
and the small copy with nulls, repeated rows and repeated keys are checked.
"""

from __future__ import annotations

import os

import pytest

from isospark.plans import files, reference_sql, requests, saved_models, streams, timings
from tests.conftest import data_root
from tests.helpers import assert_same_rows

JOBS = {
    "request failures": (requests.validate_detect_requests, reference_sql.REQUEST_FAILURES),
    "distinct lines": (files.dedupe_replayed_lines, reference_sql.DISTINCT_LINES),
    "assembled features": (requests.assemble_features, reference_sql.ASSEMBLED_FEATURES),
    "numeric lines": (requests.drop_invalid_rows, reference_sql.NUMERIC_LINES),
    "labels": (requests.attach_label, reference_sql.REQUEST_LABELS),
    "point ids": (requests.assign_point_ids, reference_sql.NUMERIC_LINE_IDS),
    "feature names": (requests.resolve_feature_names, reference_sql.FEATURE_NAMES),
    "rejected lines": (requests.quarantine_invalid_lines, reference_sql.REJECTED_LINES),
    "request points": (requests.load_request_points, reference_sql.REQUEST_POINTS),
    "request summary": (requests.dataset_summary, reference_sql.REQUEST_SUMMARY),
    "feature ranges": (requests.feature_ranges, reference_sql.REQUEST_FEATURE_RANGES),
    "identical vectors": (requests.identical_groups, reference_sql.REQUEST_IDENTICAL_VECTORS),
    "field counts": (files.field_count_check, reference_sql.FIELD_COUNTS),
    "ingest report": (files.file_ingest_report, reference_sql.INGEST_REPORT),
    "anomaly share": (files.anomaly_share, reference_sql.ANOMALY_SHARE),
    "label flags": (files.flag_anomaly_labels, reference_sql.LABEL_FLAGS),
    "label vocabulary": (files.label_vocabulary, reference_sql.LABEL_VOCABULARY),
    "leaf normalisers": (saved_models.expected_path_length_table, reference_sql.LEAF_SIZE_NORMALISERS),
    "tree integrity": (saved_models.model_integrity_check, reference_sql.TREE_INTEGRITY),
    "run times": (timings.run_time_summary, reference_sql.RUN_TIME_SUMMARY),
    "speedups": (timings.speedup_vs_baseline, reference_sql.SPEEDUPS),
    "saved tree paths": (saved_models.path_lengths, reference_sql.SAVED_TREE_PATHS),
    "saved model scores": (saved_models.score_points, reference_sql.SAVED_MODEL_SCORES),
    "saved model top 10": (saved_models.top_anomalies, reference_sql.SAVED_MODEL_TOP10),
    "saved model order": (saved_models.sort_by_score, reference_sql.SAVED_MODEL_ORDER),
    "score bands": (saved_models.score_bands, reference_sql.SAVED_MODEL_BANDS),
    "score band counts": (saved_models.score_band_counts, reference_sql.SAVED_MODEL_BAND_COUNTS),
    "metrics at 10": (saved_models.precision_recall_at_n, reference_sql.SAVED_MODEL_METRICS_AT_10),
    "metrics at cutoffs": (saved_models.precision_recall_at_cutoffs, reference_sql.SAVED_MODEL_METRICS_AT_CUTOFFS),
    "score by class": (saved_models.score_by_label, reference_sql.SAVED_MODEL_SCORE_BY_CLASS),
    "score by label": (saved_models.score_stats_by_label, reference_sql.SAVED_MODEL_SCORE_BY_LABEL),
    "cross-width scores": (saved_models.cross_score_same_width, reference_sql.CROSS_WIDTH_SCORES),
    "throughput": (timings.throughput_report, reference_sql.THROUGHPUT),
    "throughput by size": (timings.throughput_by_size, reference_sql.THROUGHPUT_BY_SIZE),
    "detection auc": (saved_models.detection_auc, reference_sql.DETECTION_AUC),
    "drift by day": (saved_models.model_drift_by_day, reference_sql.DRIFT_BY_DAY),
    "late lines (stream)": (streams.stream_late_lines, reference_sql.LATE_LINES),
    "hourly counts (stream)": (streams.stream_hourly_counts, reference_sql.HOURLY_COUNTS),
    "ingested points (stream)": (streams.stream_ingest_points, reference_sql.INGESTED_POINTS),
    "scores (stream)": (streams.stream_score_lines, reference_sql.STREAM_SCORES),
    "top 10 (stream)": (streams.stream_top_anomalies, reference_sql.STREAM_TOP10),
    "metrics at 10 (stream)": (streams.stream_precision_recall, reference_sql.SAVED_MODEL_METRICS_AT_10),
}

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job", sorted(JOBS))
def test_job_matches_its_sql(spark, job, folder):
    data_dir = os.path.join(data_root(), folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    fn, sql = JOBS[job]
    assert_same_rows(fn(spark, data_dir), sql, data_dir)
