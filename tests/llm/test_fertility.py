"""Fertility metrics against a plain count, and bands that part prose from noise."""

import os
import re

from isospark.llm import fertility

FOLDER = os.environ["TOKENIZER_DIR"]


def plain(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i: i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(repeated))


def test_metrics_match_a_plain_count(spark):
    # Made-up texts, some deliberately broken.
    texts = [None, "", " \t\n", "a a a a", "a b c\na b c\n\n\x0b\na b c", "x\u00a0y é|<b>$\r\n x\u00a0y", "\x1c \x85", "漢字 " * 40, "one two"]
    docs = spark.createDataFrame([(i, t, "en", 5.0) for i, t in enumerate(texts)], "doc_id long, text string, lang string, entropy double")
    out = fertility.apply_rules(docs, FOLDER).orderBy("doc_id").collect()
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [tuple(r[n] for n in names) for r in out] == [plain(t) for t in texts]
    assert all(r["base_failed"] and not r["kept"] for r in out)
    assert fertility.apply_rules(docs.limit(0), FOLDER).collect() == []


def test_bands_keep_prose_and_reject_noise(spark):
    prose = ("The committee met on Tuesday to discuss how the new library should be paid for, and most of its members agreed "
             "that the town could afford a modest building if the work began before winter. Several people asked whether the "
             "old hall might be repaired instead, but an engineer explained why its roof would not last another ten years.")
    noise = " ".join(f"x{i:x}#${i * 7919 % 997:x}qz%%" for i in range(80))
    docs = spark.createDataFrame([(prose, "en"), (prose, None), (noise, "en")], "text string, lang string")
    assert [r["kept"] for r in fertility.apply_rules(docs, FOLDER).collect()] == [True, True, False]
