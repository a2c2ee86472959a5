"""Near-duplicate texts against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from isospark.llm import near_duplicates as nd


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    return {tuple(words[i: i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(rows):
    sets, root = [shingles(t) for _, t in rows], list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and b:
                root[find(i)] = find(j)
    least = {}
    for i, (id, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), id), id)
    return {(id, len(sets[i]), least[find(i)], id == least[find(i)]) for i, (id, _) in enumerate(rows)}


@pytest.mark.parametrize("node_texts, dense_texts, group_shingles", [(1000, 50_000, 4_000_000), (5, 5, 300), (5, 50_000, 4_000_000)])
def test_matches_all_pairs(spark, monkeypatch, node_texts, dense_texts, group_shingles):
    # Small node limits send the same texts through deeper trees; small groups are shared out.
    monkeypatch.setattr(nd, "NODE_TEXTS", node_texts)
    monkeypatch.setattr(nd, "DENSE_TEXTS", dense_texts)
    monkeypatch.setattr(nd, "GROUP_SHINGLES", group_shingles)
    rng = random.Random(4)
    word = lambda: rng.choice("abcdefgh") + str(rng.randrange(300))
    # Made-up texts: chains of edits, copies, a passage shared by many, odd white space.
    texts = [None, "", " \n", "one two", "ONE\ttwo", "one two three", "É a b c d", "é a b c d", "a " * 3000]
    passage = [word() for _ in range(60)]
    for _ in range(25):
        words = [word() for _ in range(rng.randint(30, 200))] + passage * rng.randint(0, 1)
        for _ in range(rng.randint(1, 8)):
            texts.append(" ".join(words))
            if rng.random() < 0.8:
                words = list(words)
                for _ in range(rng.randint(1, 3)):
                    words[rng.randrange(len(words))] = word()
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, root int")
    out = {tuple(r) for r in nd.near_duplicates(docs).collect()}
    assert out == plain_components(rows)


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_similar_signatures_still_meet_in_the_deepest_nodes(similarity):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 1 << 32, (20_000, nd.HASHES), np.uint32)
    y = np.where(rng.random(x.shape) < similarity, x, ~x)
    candidates = (x == y).sum(axis=1) >= nd.min_agreement(round(100 * similarity))
    x, y = x[candidates], y[candidates]
    ours, theirs = nd.first_nodes(x), nd.first_nodes(y)
    for _ in range(nd.MAX_DEPTH - 1):
        ours = [child for node in ours for child in nd.next_nodes(node, x, nd.BRANCHES)]
        theirs = [child for node in theirs for child in nd.next_nodes(node, y, nd.BRANCHES)]
    assert np.any([a == b for a, b in zip(ours, theirs)], axis=0).mean() >= 0.9995


def test_repeated_and_null_ids_and_empty_table(spark):
    long = " ".join(map(str, range(50)))
    docs = spark.createDataFrame([(1, long), (1, long), (1, "other words"), (None, long), (None, None)], "doc_id long, text string")
    out = sorted((tuple(r) for r in nd.near_duplicates(docs).collect()), key=repr)
    assert out == sorted([(1, 46, 1, True), (1, 46, 1, True), (1, 1, 1, True), (None, 46, 1, False), (None, 0, None, True)], key=repr)
    assert nd.near_duplicates(docs.limit(0)).collect() == []
