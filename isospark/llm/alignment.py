"""Aligning the tokens of two vocabularies by pointer jumping, and counting which of them belong together."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isospark.llm.tokens import Vocabulary, vocabulary
from isospark.runtime import ship_package, stored

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_VOCABULARY = "piece_bpe_32k.model"

# Texts are aligned together until they hold this many bytes; longer ones alone.
SLICE_BYTES = 1 << 20

COLUMNS = ["n_a", "n_b", "n_groups", "groups_sha256", "links"]
LINKS = "array<struct<a: int, b: int, times: int>>"


class Pieces:
    """A vocabulary of pieces that marks word starts and falls back to bytes."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        single = [re.fullmatch("<0x([0-9A-F]{2})>", n) for n in names]
        self.bytes = [bytes([int(s[1], 16)]) if s else n.replace("▁", " ").encode() for n, s in zip(names, single)]
        self.lengths = np.array([len(b) for b in self.bytes])

    def ids(self, text: str) -> list[int] | None:
        """The ids of ``text`` with a space before it, or None if they stand for other bytes."""
        ids = self.model.encode(text)
        return ids if b"".join([self.bytes[i] for i in ids]) == b" " + text.encode() else None


@lru_cache(maxsize=2)
def pieces(folder: str, name: str) -> Pieces:
    return Pieces(os.path.join(folder, name))


@lru_cache(maxsize=2)
def _written(size: int) -> list[bytes]:
    """Ids below ``size`` in decimal, each followed by a comma, a bar and a semicolon."""
    return [b"%d%c" % (i, mark) for i in range(size) for mark in b",|;"]


def last_of_group(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For tokens with these end offsets, the number of the token of A that ends their group.

    Each token points to the token furthest right that overlaps it; one of A
    that ends together with a token of B points to itself. Replacing every
    pointer by its pointer's pointer doubles the reach until all rest.
    """
    count = len(ends_a)
    over_a, over_b = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    to = np.concatenate([np.where(ends_b[over_a] == ends_a, np.arange(count), count + over_a), over_b])
    while not np.array_equal(further := to[to], to):
        to = further
    return to[:count], to[count:]


def align_slice(ids_a: list[np.ndarray], ids_b: list[np.ndarray], lengths_a: np.ndarray, lengths_b: np.ndarray) -> list[tuple]:
    """Per text: numbers of tokens and groups, the hash of its groups, and its links as arrays a, b and times."""
    sizes_a, sizes_b = (np.array([len(i) for i in ids]) for ids in (ids_a, ids_b))
    a, b = np.concatenate(ids_a).astype(np.int64), np.concatenate(ids_b).astype(np.int64)
    ends_a, ends_b = np.cumsum(lengths_a[a]), np.cumsum(lengths_b[b])
    last_a, last_b = last_of_group(ends_a, ends_b)
    closing = np.flatnonzero(last_a == np.arange(len(a)))
    partner = np.searchsorted(ends_b, ends_a[closing])

    # A group's tokens of A come first, then those of B; each token's place follows from the groups before it.
    group_a, group_b = np.searchsorted(closing, last_a), np.searchsorted(closing, last_b)
    place_a = np.arange(len(a)) + np.append(0, partner + 1)[group_a]
    place_b = np.arange(len(b)) + closing[group_b] + 1
    mark_a, mark_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
    mark_a[closing], mark_b[partner] = 1, 2
    codes = np.empty(len(a) + len(b), np.int64)
    codes[place_a], codes[place_b] = a * 3 + mark_a, b * 3 + mark_b
    written = _written(max(len(lengths_a), len(lengths_b)))

    out, starts = [], np.cumsum(sizes_a + sizes_b)
    of_text = np.searchsorted(np.cumsum(sizes_a), closing, "right")
    cuts = np.searchsorted(of_text, np.arange(len(sizes_a) + 1))
    pairs = a[closing] * len(lengths_b) + b[partner]
    for i, end in enumerate(starts):
        text = b"".join([written[c] for c in codes[end - sizes_a[i] - sizes_b[i]: end].tolist()])
        unique, times = np.unique(pairs[cuts[i]: cuts[i + 1]], return_counts=True)
        out.append((int(sizes_a[i]), int(sizes_b[i]), int(cuts[i + 1] - cuts[i]), hashlib.sha256(text[:-1]).hexdigest(),
                    unique // len(lengths_b), unique % len(lengths_b), times))
    return out


def align_tokens(docs: DataFrame, folder: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Groups of tokens that cover the same bytes under both vocabularies in ``folder``, for each whole text.

    Adds to the id ``n_a``, ``n_b`` and ``n_groups``, the hash of the groups
    written as "a,a|b;a|b,b", and ``links``: which two ids end a group
    together, and how often. The byte-level vocabulary (a) reads the text with
    a space before it, as the other (b) does by itself. Null and empty texts,
    and those whose bytes the second vocabulary changes, have no tokens, no
    links and an empty hash. Repeated rows and null ids are kept, other columns
    ignored, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = vocabulary(folder, BYTE_VOCABULARY), pieces(folder, PIECE_VOCABULARY)
        for batch in batches:
            bytes_before = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy())
            cuts = [0, *np.flatnonzero(np.diff(bytes_before // SLICE_BYTES)) + 1, batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                part = batch.slice(start, end - start)
                rows = _align_texts(part.column(1).to_pylist(), first, second)
                yield pa.RecordBatch.from_arrays([part.column(0), *rows], names=[id, *COLUMNS])

    fields = f"`{id}` {docs.schema[id].dataType.simpleString()}, n_a long, n_b long, n_groups long, groups_sha256 string"
    return docs.select(id, text).mapInArrow(align, f"{fields}, links {LINKS}")


def _align_texts(texts: list[str | None], first: Vocabulary, second: Pieces) -> list[pa.Array]:
    """The columns after the id for a few texts."""
    ids_b = [second.ids(t) if t else None for t in texts]
    held = [i for i, ids in enumerate(ids_b) if ids is not None]
    rows = [(0, 0, 0, "", *[np.zeros(0, np.int64)] * 3)] * len(texts)
    if held:
        ids_a = [first.ids(" " + texts[i]) for i in held]
        for i, row in zip(held, align_slice(ids_a, [ids_b[i] for i in held], first.lengths, second.lengths)):
            rows[i] = row
    *figures, a, b, times = zip(*rows)
    links = pa.StructArray.from_arrays([pa.array(np.concatenate(c), pa.int32()) for c in (a, b, times)], ["a", "b", "times"])
    ends = np.cumsum([0, *map(len, a)])
    return [*map(pa.array, figures), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)]


def count_links(aligned: DataFrame) -> DataFrame:
    """How often two ids end a group together in all texts (``count``), and the highest such count of each ``b`` (``best``)."""
    pairs = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.sum("l.times").alias("count"))
    return pairs.withColumn("best", F.max("count").over(Window.partitionBy("b")))


def measure_alignment(docs: DataFrame, folder: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``align_tokens`` with figures in place of the links: how well each text's links agree with those of all texts.

    ``n_links`` counts a text's links, ``n_best`` those whose first id is the
    one most often linked with the second (ties count), and ``count_sum`` adds
    up how often each is found in all texts.

    One of two linked tokens ends with the other, so there are fewer different
    links than the two vocabularies have bytes, about half a million, whatever
    the number of texts. Their counts are therefore sent to all tasks.
    """
    aligned = stored(align_tokens(docs, folder, id, text).withColumn("_row", F.monotonically_increasing_id()), "aligned")
    counts = F.broadcast(stored(count_links(aligned), "link-counts"))
    links = aligned.select("_row", F.explode("links").alias("l")).select("_row", "l.*")
    figures = links.join(counts, ["a", "b"]).groupBy("_row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("count") == F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.join(figures, "_row", "left").select(
        id, "n_a", "n_b", "n_groups",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")], "groups_sha256")
