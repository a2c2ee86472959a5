"""Aligned tokens against byte offsets compared one by one."""

import hashlib
import os
import random
import re
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from isospark.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]


def byte_decoder():
    """Bytes of the signs that byte-level vocabularies are written in."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_groups(text, first, second, decode):
    """Ids of both vocabularies in groups between common ends."""
    if not text:
        return []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    bytes_a = [bytes(decode[c] for c in first.id_to_token(i)) for i in a]
    bytes_b = []
    for i in b:
        piece = second.id_to_piece(i)
        single = re.fullmatch("<0x(..)>", piece)
        bytes_b.append(bytes.fromhex(single[1]) if single else piece.replace("▁", " ").encode())
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    groups, x, y = [], [], []
    i = j = at_a = at_b = 0
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            x.append(a[i])
            at_a, i = at_a + len(bytes_a[i]), i + 1
        else:
            y.append(b[j])
            at_b, j = at_b + len(bytes_b[j]), j + 1
        if at_a == at_b:
            groups.append((x, y))
            x, y = [], []
    return groups


def test_figures_equal_a_plain_alignment(spark, monkeypatch):
    monkeypatch.setattr(alignment, "SLICE_BYTES", 500)
    rng = random.Random(7)
    # Made-up texts with odd white space, marks that look special, and signs that one vocabulary lacks.
    parts = ["the ", "Alignment", "  ", "\n", "\t", "é", "漢字", "it's", "<|endoftext|>", "<s>", "<0x41>", "123", "😀", "unthinkable ", "!!", "ﬁ"]
    texts = [None, "", " ", "a", "▁x", "\x00", "word " * 3000] + ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(150)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, "the same", "x"), (None, "the same", "x")]
    out = alignment.measure_alignment(spark.createDataFrame(rows, "doc_id long, text string, n_a string"), FOLDER).collect()

    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    decode = byte_decoder()
    aligned = [(i, plain_groups(t, first, second, decode)) for i, t, _ in rows]
    counts = Counter((x[-1], y[-1]) for _, groups in aligned for x, y in groups)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(n, best.get(b, 0))
    expected = []
    for i, groups in aligned:
        links = [(x[-1], y[-1]) for x, y in groups]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        expected.append((
            i, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
            sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
            hashlib.sha256(written.encode()).hexdigest() if groups else ""))
    assert sorted(map(tuple, out), key=repr) == sorted(expected, key=repr)
    assert sum(1 for e in expected if e[1]) > 100


def test_empty_table(spark):
    assert alignment.measure_alignment(spark.createDataFrame([], "doc_id long, text string"), FOLDER).collect() == []
