"""Ordinal quality model: held-out accuracy, ordered thresholds, odd rows."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from isospark.llm import quality
from isospark.llm.queries import rated_quality


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rated = rated_quality(spark.read.parquet(f"{folder}/labels.parquet")).where("grade is not null")
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) == 0
    model = quality.fit_quality(docs, rated.where(~held_out), top_grade=2)
    assert (np.diff(model.thresholds) > 0).all()
    out = quality.grade_documents(docs.join(rated.where(held_out), "doc_id"), model, 2).toPandas()
    assert len(out) > 500
    good = out["grade"] == 2
    assert out["kept"][good].mean() > 0.98
    assert out["kept"][out["grade"] == 0].mean() < 0.03
    # Few rated documents are toxic here, some of them in languages with a handful of examples.
    assert out["kept"][out["grade"] == 1].mean() < 0.4
    assert out.groupby("grade")["expected_grade"].mean().is_monotonic_increasing


def test_odd_rows(spark):
    docs = spark.createDataFrame(
        [(i, "good text here" if i % 2 else "bad @@ text", 1.0) for i in range(80)] + [(None, None, 1.0), (150, "", 1.0), (151, "word " * 60_000, 1.0)],
        "doc_id long, text string, kept double")
    ratings = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(1, 1), (3, None), (None, 1)], "doc_id long, grade int")
    out = quality.grade_documents(docs, quality.fit_quality(docs, ratings, 1), 1).collect()
    assert len(out) == 83
    assert all(r["kept"] == bool(r["doc_id"] % 2) for r in out if r["doc_id"] is not None and r["doc_id"] < 80)
    assert quality.grade_documents(docs.limit(0), quality.GradeModel(np.zeros(quality.BUCKETS), np.zeros(1)), 1).collect() == []


@pytest.mark.parametrize("grades, kept", [([0] * 20, False), ([0, 1] * 10, False), ([2] * 20, True), ([], True)])
def test_grades_that_no_document_has(spark, grades, kept):
    docs = spark.createDataFrame([(i, f"plain text {i % 2}") for i in range(40)], "doc_id long, text string")
    ratings = spark.createDataFrame(list(enumerate(grades)), "doc_id long, grade int")
    out = quality.grade_documents(docs, quality.fit_quality(docs, ratings, top_grade=2), wanted_grade=2).collect()
    assert [r["kept"] for r in out] == [kept] * 40
    assert all(0 <= r["expected_grade"] <= 2 for r in out)
