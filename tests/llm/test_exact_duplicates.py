"""Exact duplicates against a plain grouping of normalised texts."""

import hashlib
import random
import re

import pytest

from isospark.llm import exact_duplicates as module
from isospark.llm.exact_duplicates import exact_duplicates


def plain(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {
        (i, min((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in groups.items() for i in ids
    }


# Four bits make nearly all hashes clash; a share of 0.2 leaves one hot group.
@pytest.mark.parametrize("digest_bits, hot_share", [(4, 0.001), (128, 0.2)])
def test_groups_equal_a_plain_grouping(spark, monkeypatch, digest_bits, hot_share):
    monkeypatch.setattr(module, "HOT_SHARE", hot_share)
    rng = random.Random(3)
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a b", "A b", " a b", "é", "é", "漢" * 5000, "x" * 100_000]
    texts += [f"text {i}" for i in range(60)]
    rows = [(i, rng.choice(texts)) for i in range(400)] + [(1000 + i, "copied everywhere") for i in range(300)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, "x", 5) for r in rows], "doc_id long, text string, _hash string, keep_id int")
    out = exact_duplicates(docs.repartition(5), digest_bits=digest_bits).collect()
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out} == plain(rows)
    assert len(out) == len(rows)
    assert all(r.kept == (r.doc_id == r.keep_id) for r in out)


def test_one_row_stays_when_ids_repeat_or_are_missing(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (None, "b"), (None, "b"), (3, "c"), (3, "d"), (4, "e"), (5, "e"), (4, "f"), (5, "f")]
    out = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size) for r in out if r.kept) == [(0, 0, 2), (1, 1, 4), (3, 3, 1), (3, 3, 1), (4, 4, 2), (4, 4, 2)]
    assert len(out) == len(rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id string, text string")).collect() == []
