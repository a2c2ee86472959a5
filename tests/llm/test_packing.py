"""Packing: every token in one place, windows never overfull, little padding, a slack no worse than brute force."""

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from isospark.llm import packing

FOLDER = os.environ["TOKENIZER_DIR"]


def test_window_comes_as_close_as_any_multiset():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.randint(5, 30)
        counts = {rng.randint(1, capacity): rng.randint(1, 3) for _ in range(4)}
        used = packing.fullest_window(counts, capacity)
        longest = max(counts)
        best = max(s for ks in itertools.product(*(range(c + 1) for c in counts.values()))
                   if (s := sum(k * n for k, n in zip(ks, counts))) <= capacity and ks[list(counts).index(longest)])
        assert sum(n * k for n, k in used.items()) == best
        assert all(k <= counts[n] for n, k in used.items()) and used[longest]


def test_pieces_restore_all_texts(spark):
    rng = random.Random(2)
    # Made-up texts with odd white space, signs and special-looking strings.
    parts = ["word", " ", "  ", "\n", "é", "漢字", "it's", "<|endoftext|>", "123", "\t", "!!"]
    texts = [None, "", " ", "a" * 5000] + ["".join(rng.choices(parts, k=rng.randint(1, 400))) for _ in range(120)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "twice", "x"), (None, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    out = packing.pack_documents(docs, FOLDER, capacity=128, with_ids=True).collect()
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found, windows = {}, {}
    for r in out:
        assert r["length"] == len(r["ids"])
        found.setdefault(r["doc_id"], []).append((r["start"], r["ids"], r["doc_tokens"]))
        windows.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t, _ in rows[:-2]:
        ids = [x for _, part, _ in sorted(found[i]) for x in part]
        assert ids == plain.encode(t or "", add_special_tokens=False).ids + [1]
        assert {n for _, _, n in found[i]} == {len(ids)}
    assert len(found[None]) == 2
    for pieces in windows.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert sorted(windows) == list(range(len(windows)))
    assert len(windows) <= -(-sum(r["length"] for r in out) // 128) + 2


def test_separator_in_a_text_is_one_token(spark):
    # A made-up text that holds the vocabulary's separator.
    docs = spark.createDataFrame([(1, "a<|endoftext|>b")], "doc_id long, text string")
    assert packing.pack_documents(docs, FOLDER, with_ids=True).first()["ids"] == [64, 50256, 65, 1]


def test_very_long_white_space(spark):
    # Made-up texts with blanks that no pattern can match at once.
    texts = [" " * 1_000_000 + "a", "x" + "\n" * 20_000 + "\ty", " " * 20_000 + "<|endoftext|>" + "\u3000" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = packing.pack_documents(docs, FOLDER, capacity=1 << 21, with_ids=True).collect()
    plain = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert {r["doc_id"]: r["ids"] for r in out} == {
        i: plain.encode(t, add_special_tokens=False).ids + [1] for i, t in enumerate(texts)}


def test_copies_are_packed_apart(spark):
    texts = [f"{'word ' * (3 + i % 5)}{i}" for i in range(300)]
    rows = [(i, t) for i, t in enumerate(texts) for _ in range(2)]
    out = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), FOLDER, capacity=64).collect()
    places = {}
    for r in out:
        places.setdefault(r["doc_id"], []).append(r["sequence_id"])
    assert sum(len(set(p)) == 1 for p in places.values()) < 15


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), FOLDER).collect() == []
