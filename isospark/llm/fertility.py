"""Quality rules from a public vocabulary: how well its tokens fit a text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.llm.tokens import Vocabulary, vocabulary
from isospark.runtime import ship_package

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Accepted ranges per language: least and greatest characters per token, greatest share
# of tokens that fall back to parts of characters, and least token entropy as a share of
# its possible maximum. Text in other languages is judged by its main script.
BANDS = {
    "en": (1.95, 6.5, 0.05, 0.40),
    "fr": (1.78, 6.5, 0.05, 0.40),
    "de": (2.08, 7.5, 0.05, 0.40),
    "es": (1.85, 6.5, 0.05, 0.40),
    "latin": (1.50, 7.5, 0.10, 0.40),
    "other": (0.30, 7.5, 0.90, 0.30),
}

METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
           "chars_per_token double, byte_share double, entropy double")


def repeated_words(words: list) -> int:
    """Words inside 3-word windows that occur at least twice, the first occurrence included.

    Windows are compared by 64-bit hashes of their words.
    """
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    window = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + (h[1:-1] ^ h[2:] >> np.uint64(7)) * np.uint64(0xD1342543DE82EF95) + h[2:]
    order = np.argsort(window)
    same = np.diff(window[order]) == 0
    if not same.any():
        return 0
    twice = np.zeros(len(window), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift: shift + len(twice)] |= twice
    return int(covered.sum())


def measure(text: str | None, vocab: Vocabulary) -> tuple:
    """The metrics of one text, in the order of ``METRICS``; a null text counts as empty."""
    data = (text or "").encode()
    words = data.split()  # bytes split on space and 0x09-0x0D only
    chars = len(b"".join(words).decode())
    symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    ids = vocab.ids(text or "")
    n = len(ids)
    if words:
        share = np.unique(ids, return_counts=True)[1] / n
        entropy = float(-(share * np.log2(share)).sum() / np.log2(n)) if n > 1 else 1.0
        fit = (chars / n, float(vocab.is_fragment[ids].mean()), entropy)
    else:
        fit = (None, None, None)
    return len(words), chars, symbols, len(lines) - len(set(lines)), repeated_words(words), n, *fit


def with_fertility(docs: DataFrame, folder: str, text: str = "text") -> DataFrame:
    """Add the columns of ``METRICS`` for every whole text, in one pass without a shuffle.

    Words are runs without space or 0x09-0x0D. The last three columns are null
    for texts without words. Columns of those names in ``docs`` are replaced.
    """
    ship_package(docs.sparkSession)
    names = [f.split()[0] for f in METRICS.split(", ")]

    @F.pandas_udf(METRICS)
    def metrics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        vocab = vocabulary(folder, VOCABULARY)
        for batch in texts:
            yield pd.DataFrame([measure(t, vocab) for t in batch], columns=names)

    docs = docs.drop(*names)
    return docs.withColumn("_m", metrics(F.col(text))).select(*docs.columns, "_m.*")


def apply_rules(docs: DataFrame, folder: str, bands: dict = BANDS, text: str = "text", lang: str = "lang") -> DataFrame:
    """Add the metrics, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words or more than half of
    its words in repeated windows. It is kept if it passes them and lies inside
    its language's band; where the language has no band (or is null), the
    script decides: Latin if most letters are, else other.
    """
    measured = with_fertility(docs, folder, text)
    latin = F.length(F.regexp_replace(F.col(text), r"[^\p{IsLatin}]", "")) * 2 >= F.length(F.regexp_replace(F.col(text), r"[^\p{L}]", ""))
    known = [name for name in bands if name not in ("latin", "other")]
    band = F.when(F.col(lang).isin(known), F.col(lang)).when(latin, "latin").otherwise("other")
    inside = F.lit(False)
    for name, (least, most, byte_share, entropy) in bands.items():
        inside = F.when(F.col("_band") == name, F.col("chars_per_token").between(least, most)
                        & (F.col("byte_share") <= byte_share) & (F.col("entropy") >= entropy)).otherwise(inside)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        measured.withColumn("_band", band).withColumn("base_failed", failed)
        .withColumn("kept", ~failed & F.coalesce(inside, F.lit(False))).drop("_band")
    )
