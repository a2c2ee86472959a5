"""Packing token sequences by minimum bin slack over a histogram of lengths."""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.llm.numbering import running_total
from isospark.llm.tokens import vocabulary
from isospark.runtime import ship_package, stored

VOCABULARY = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 1


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths that holds the longest one and comes closest to ``capacity``.

    Bit ``s`` of a set says that some multiset sums to ``s``. Lengths are added
    from the longest down, as powers of two of their counts, until the capacity
    is met; walking back through the kept sets gives how often each is used.
    """
    longest = max(counts)
    room = capacity - longest
    mask, sums, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted((c for c in counts if c <= room), reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        times = 1
        while left > 0 and not sums >> room & 1:
            times = min(times, left)
            steps.append((length, times, sums))
            sums |= sums << length * times & mask
            left, times = left - times, times * 2
        if sums >> room & 1:
            break
    at, used = sums.bit_length() - 1, {longest: 1}
    for length, times, before in reversed(steps):
        if not before >> at & 1:
            used[length] = used.get(length, 0) + times
            at -= length * times
    return used


def plan_windows(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, by length and rank: rows of (length, first rank, uses per window, first window, offset).

    A chosen multiset is repeated for as long as the counts allow, so the plan
    has a few rows per distinct length however many pieces there are.
    """
    left, rank, window, rows = dict(counts), dict.fromkeys(counts, 0), 0, []
    while left:
        used = fullest_window(left, capacity)
        repeats, offset = min(left[n] // k for n, k in used.items()), 0
        for length, k in used.items():
            rows.append((length, rank[length], k, window, offset))
            offset += length * k
            rank[length] += k * repeats
            left[length] -= k * repeats
            if not left[length]:
                del left[length]
        window += repeats
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def spread_steps(counts: dict[int, int]) -> dict[int, int]:
    """For each length, a step without a common divisor with its count: ranks times the step leave no two neighbours together."""
    steps = {}
    for length, n in counts.items():
        step = max(1, min(int(n * 0.618), (1 << 62) // n))
        while math.gcd(step, n) > 1:
            step -= 1
        steps[length] = step
    return steps


def token_pieces(docs: DataFrame, folder: str, capacity: int, id: str = "doc_id", text: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Each whole text's ids and an end mark, cut into full windows and one rest."""
    ship_package(docs.sparkSession)
    id_type = docs.schema[id].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(folder, VOCABULARY)
        for batch in batches:
            taken, rows, kept = [], [], []
            for i, value in enumerate(batch.column(1)):
                ids = np.append(vocab.ids_with_separators(value.as_py() or ""), np.uint32(END_OF_TEXT)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    part = ids[start: start + capacity]
                    taken.append(i)
                    rows.append((start, len(part), zlib.crc32(part.tobytes()), len(ids)))
                    if with_ids:
                        kept.append(part.astype(np.int32))
            columns = [batch.column(0).take(pa.array(taken, pa.int64()))]
            columns += [pa.array(c) for c in np.array(rows, np.int64).reshape(-1, 4).T]
            names = [id, "start", "length", "ids_crc32", "doc_tokens"]
            if with_ids:
                columns.append(pa.array(kept, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = f"`{id}` {id_type}, start long, length long, ids_crc32 long, doc_tokens long"
    return docs.select(id, text).mapInArrow(cut, schema + (", ids array<int>" if with_ids else ""))


def pack_documents(docs: DataFrame, folder: str, capacity: int = 2048, id: str = "doc_id", text: str = "text",
                   with_ids: bool = False) -> DataFrame:
    """All texts packed into windows of ``capacity`` tokens: one row per piece with ``sequence_id`` and ``offset``.

    ``folder`` holds the vocabulary. Null and empty texts consist of their end
    mark. Repeated rows are packed like others, null ids are kept, other
    columns are ignored, and an empty table gives an empty result. With
    ``with_ids`` the pieces carry their token ids.

    Only the histogram of piece lengths, at most ``capacity`` numbers, reaches
    the driver. Pieces are ranked within their length, in blocks, and the plan
    turns length and rank into a window and an offset. Copies of a text have
    neighbouring ranks, which are spread out first, so that they rarely share a
    window.
    """
    pieces = stored(token_pieces(docs, folder, capacity, id, text, with_ids), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_windows(counts, capacity)
    steps = spread_steps(counts)
    by_length = np.zeros((2, capacity + 1), np.int64)
    for length, n in counts.items():
        by_length[:, length] = steps[length], n
    ranked = running_total(pieces, F.lit(1), F.xxhash64(id, "start", "ids_crc32"), [id, "start"], "_rank", F.col("length"))

    names = pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ranks stay below 2^50, so (length, rank) fits one sortable number.
        starts = (plan[:, 0] << 50) + plan[:, 1]
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "_rank"))
            rank = rank * by_length[0, length] % by_length[1, length]
            _, first, uses, window, offset = plan[np.searchsorted(starts, (length << 50) + rank, "right") - 1].T
            columns = [batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(window + (rank - first) // uses), pa.array(offset + (rank - first) % uses * length)],
                names=[*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")
