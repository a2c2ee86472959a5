"""Exact removal of repeated passages: a distributed merge sort of suffixes that carries known common prefixes.

A passage of 100 bytes that occurs twice has the same 24-byte string with the
smallest hash (its anchor) at the same place both times. Only suffixes that
start at anchors are sorted, and each answers for the run of passages whose
anchor it is, so about one suffix in forty stands for all of them.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.llm.groups import by_group
from isospark.operators.indexing import dense_index
from isospark.runtime import ship_package, stored

PASSAGE = 100
ANCHOR = 24
# An anchor lies at most this far behind the start of its passage.
REACH = PASSAGE - ANCHOR
# One bit for each hash slot in which an anchor repeats. The map has this size for any corpus; a
# fuller one lets more unique anchors into the sort, which changes its cost but no result.
FILTER_BITS = 1 << 28
# The map is made in slices; each takes the anchor hashes of about this much text.
MIN_SLICES = 256
SLICE_BYTES = 256 << 20
# Text, and suffixes, that are sorted into one run.
RUN_BYTES = 8 << 20
RUN_SUFFIXES = 1 << 18
SUFFIX = 104  # passage length in whole 8-byte words

RUNS = pa.schema([("part", pa.int64()), *((name, pa.binary()) for name in ("known", "tails", "left", "facts", "found"))])

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_CONTEXT = np.random.default_rng(5).integers(1, 1 << 63, REACH // 4, np.uint64)


def anchors(data: bytes) -> tuple[np.ndarray, ...]:
    """Anchor positions of a text, their hashes, and the first and last start of the passages each stands for."""
    found, at, n = [], 0, len(data) - PASSAGE + 1  # n passages
    while at < n:
        part = np.frombuffer(data, np.uint8, min(len(data) - at, 60_000), at)
        words = np.lib.stride_tricks.sliding_window_view(part, 8)
        words = np.ascontiguousarray(words).view("<u8").ravel()
        size = len(part) - ANCHOR + 1
        h = (words[:size] * _A ^ words[8: size + 8] >> np.uint64(9)) * _B + words[16: size + 16] * _A
        h = (h ^ h >> np.uint64(32)) * _B
        # The place in the low bits makes the leftmost of equal strings the smallest.
        best = h & ~np.uint64(0xFFFF) | np.arange(size, dtype=np.uint64)
        width = 1
        while width * 2 <= REACH + 1:
            best, width = np.minimum(best[:-width], best[width:]), width * 2
        rest = REACH + 1 - width
        if rest:
            best = np.minimum(best[:-rest], best[rest:])
        place = (best & np.uint64(0xFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        found.append((place[first] + at, h[place[first]], first + at, last + at))
        at += len(place)
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    return tuple(np.concatenate(x) for x in zip(*found))


def _utf8(batch: pa.RecordBatch) -> list[bytes]:
    return [b"" if v is None else v for v in batch.column("text").cast(pa.binary()).to_pylist()]


def _at_most_twice(hashes: np.ndarray) -> np.ndarray:
    """Every hash once, and those that repeat once more."""
    distinct, times = np.unique(hashes, return_counts=True)
    return np.concatenate([distinct, distinct[times > 1]])


def _joined(ranges: np.ndarray) -> np.ndarray:
    """Ranges (id, first, last) with those that touch made one; of two of an id, the later starts and ends no earlier."""
    ranges = ranges[np.lexsort([ranges[:, 1], ranges[:, 0]])]
    apart = np.ones(len(ranges) + 1, bool)
    apart[1:-1] = (ranges[1:, 0] != ranges[:-1, 0]) | (ranges[1:, 1] > ranges[:-1, 2] + 1)
    return np.column_stack([ranges[apart[:-1], :2], ranges[apart[1:], 2]])


def _repeated_slots(docs: DataFrame) -> bytes:
    """The bit map of hash slots in which at least two anchors fall with the same hash."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = MIN_SLICES
    while slices * SLICE_BYTES < size and slices < FILTER_BITS // 8:
        slices *= 2
    width = FILTER_BITS // slices

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            h = np.concatenate([np.zeros(0, np.uint64), *(anchors(t)[1] for t in _utf8(batch))])
            h = _at_most_twice(h)
            part = (h % np.uint64(FILTER_BITS)).astype(np.int64) // width
            order = np.argsort(part)
            cuts = np.searchsorted(part[order], np.arange(slices + 1))
            h = h[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(slices), pa.int32()), pa.array([h[a:b].tobytes() for a, b in zip(cuts, cuts[1:])])],
                names=["part", "hashes"])

    def repeated(group: pa.Table) -> pa.Table | None:
        h = np.sort(np.frombuffer(b"".join(group["hashes"].to_pylist()), np.uint64))
        bits = np.zeros(width, bool)
        bits[(h[1:][h[1:] == h[:-1]] % np.uint64(width)).astype(np.int64)] = True
        return pa.table({"part": group["part"][:1], "bits": pa.array([zlib.compress(np.packbits(bits).tobytes(), 1)])})

    maps = by_group(docs.mapInArrow(hashes, "part int, hashes binary"), "part", repeated, "part int, bits binary")
    bits = {r["part"]: zlib.decompress(r["bits"]) for r in maps.toLocalIterator()}
    return b"".join(bits.get(i, bytes(width // 8)) for i in range(slices))


def _common(a: np.ndarray) -> np.ndarray:
    """Length of the prefix that each row shares with the row before it; 0 for the first."""
    if not len(a):
        return np.zeros(0, np.int64)
    differ = a[1:] != a[:-1]
    return np.concatenate([[0], np.where(differ.any(axis=1), differ.argmax(axis=1), a.shape[1])])


def sorted_runs(docs: DataFrame, slots: bytes, parts: int) -> DataFrame:
    """Suffixes at possibly repeated anchors as sorted, front-coded runs, one per portion of text and part.

    Suffixes whose anchors are equal go to the same part. Of suffixes that are equal
    within a run only the earliest goes on; ``found`` has the passages of the others,
    which are repeats whatever the other runs hold.
    """
    shared = docs.sparkSession.sparkContext.broadcast(slots)

    def sort(data: np.ndarray, rows: np.ndarray) -> tuple[dict, np.ndarray]:
        """One sorted run of suffixes, and those that repeat an earlier one of the run in every byte that counts."""
        id, place, first, last, where, h = rows
        right = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(data, SUFFIX)[where])
        right[np.arange(SUFFIX) >= (last + PASSAGE - place)[:, None]] = 0
        back = place - first
        left = np.lib.stride_tricks.sliding_window_view(data, REACH)[where - REACH][:, ::-1].copy()
        left[np.arange(REACH) >= back[:, None]] = 0
        # Brings equal rows together; whether they are equal is then seen from the bytes.
        context = left.view("<u4") @ _CONTEXT + back.astype(np.uint64) * _A + (place - last).astype(np.uint64) * _B
        part = (h >> np.uint64(40)).astype(np.int64) % parts
        order = np.lexsort([place, id, context, *right.view(">u8").T[::-1], part])
        part, right, left = part[order], right[order], left[order]
        id, place, first, last, back = (x[order] for x in (id, place, first, last, back))
        new = np.ones(len(id), bool)
        new[1:] = ((np.diff(part) != 0) | (np.diff(back) != 0) | (np.diff(last - place) != 0)
                   | (right[1:] != right[:-1]).any(axis=1) | (left[1:] != left[:-1]).any(axis=1))
        earliest = np.flatnonzero(new)[np.cumsum(new) - 1]
        # A copy under the same id stands at the same place, which is no earlier one.
        repeats = (id != id[earliest]) | (place != place[earliest])
        found = _joined(np.stack([id, first, last], axis=1)[repeats])
        part, right, left, back = part[new], right[new], left[new], back[new]
        facts = np.stack([id, place, first, last], axis=1)[new]
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        known = _common(right)
        known[cuts] = 0
        tails = right[np.arange(SUFFIX) >= known[:, None]]
        ends = np.concatenate([[0], np.cumsum(SUFFIX - known)])
        left = left[np.arange(REACH) < back[:, None]]
        left_ends = np.concatenate([[0], np.cumsum(back)])
        bounds = list(zip(cuts, [*cuts[1:], len(part)]))
        return {
            "part": part[cuts].tolist(),
            "known": [known[a:b].astype(np.uint8).tobytes() for a, b in bounds],
            "tails": [tails[ends[a]: ends[b]].tobytes() for a, b in bounds],
            "left": [left[left_ends[a]: left_ends[b]].tobytes() for a, b in bounds],
            "facts": [facts[a:b].tobytes() for a, b in bounds],
        }, found

    def run(texts: list[bytes], ids: list[int], slot_bits: np.ndarray) -> Iterator[pa.RecordBatch]:
        rows, at = [], SUFFIX
        for id, text in zip(ids, texts):
            place, h, first, last = anchors(text)
            slot = (h % np.uint64(FILTER_BITS)).astype(np.int64)
            keep = slot_bits[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8) & 1 == 1
            place, h, first, last = place[keep], h[keep], first[keep], last[keep]
            rows.append((np.full(len(place), id), place, first, last, place + at, h))
            at += len(text)
        columns = [np.concatenate(x) for x in zip(*rows)]
        data = np.frombuffer(b"\0" * SUFFIX + b"".join(texts) + b"\0" * SUFFIX, np.uint8)
        for start in range(0, len(columns[0]), RUN_SUFFIXES):
            sorted_run, found = sort(data, [c[start: start + RUN_SUFFIXES] for c in columns])
            yield pa.RecordBatch.from_pydict({**sorted_run, "found": [found.tobytes(), *[b""] * (len(sorted_run["part"]) - 1)]}, RUNS)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slot_bits = np.frombuffer(shared.value, np.uint8)
        for batch in batches:
            ids, texts = batch.column("id").to_pylist(), _utf8(batch)
            start, size = 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= RUN_BYTES or i == len(texts) - 1:
                    yield from run(texts[start: i + 1], ids[start: i + 1], slot_bits)
                    start, size = i + 1, 0

    return docs.mapInArrow(runs, "part long, known binary, tails binary, left binary, facts binary, found binary")


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> tuple[list[int], list[int]]:
    """Merge sorted runs of equally long strings with a loser tree; returns the run of each output and its
    common prefix with the output before it.

    A run is its strings and the prefix that each shares with the one before.
    Every waiting string knows how much it shares with the last output. Of two
    strings the one that shares more is smaller; only when they share equally
    much are they compared, from that byte on.
    """
    size = 1 << max(0, (len(runs) - 1).bit_length())
    at = [0] * len(runs)
    end = SUFFIX + 1
    # A player is (shared prefix, string, run); an exhausted run shares -1 and loses to all.
    gone = (-1, b"", -1)

    def play(a, b):
        """The winner and the loser, which then knows what it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        known = a[0]
        if known < 0:
            return a, b
        x, y = a[1], b[1]
        if x == y:
            return a, (end, y, b[2])
        differ = int.from_bytes(x[known:], "big") ^ int.from_bytes(y[known:], "big")
        common = len(x) - (differ.bit_length() + 7) // 8
        return (a, (common, y, b[2])) if x < y else (b, (common, x, a[2]))

    losers = [gone] * size
    level = [(0, strings[0], r) if strings else gone for r, (_, strings) in enumerate(runs)]
    level += [gone] * (size - len(level))
    while len(level) > 1:
        half, winners = len(level) // 2, []
        for i in range(half):
            winner, losers[half + i] = play(level[2 * i], level[2 * i + 1])
            winners.append(winner)
        level = winners
    winner, order, shared = level[0] if level else gone, [], []
    while winner[0] >= 0:
        run = winner[2]
        order.append(run)
        shared.append(min(winner[0], SUFFIX))
        at[run] += 1
        known, strings = runs[run]
        i = at[run]
        if i < len(strings):
            same = known[i]
            winner = (end if same >= SUFFIX else same, strings[i], run)
        else:
            winner = gone
        node = (size + run) >> 1
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1
    return order, shared


def repeated_starts(shared: np.ndarray, left: np.ndarray, facts: np.ndarray) -> np.ndarray:
    """Ranges (id, first start, last start) of passages that also start earlier.

    Rows are suffixes in order. A passage that begins ``d`` bytes before its
    anchor equals another if the suffixes share the other bytes and the ``d``
    bytes before the anchors are the same.
    """
    id, place, first, last = facts.T
    rank = np.empty(len(id), np.int64)
    order = np.lexsort([place, id])
    moved = np.diff(id[order], prepend=id[order[:1]]) != 0
    moved |= np.diff(place[order], prepend=place[order[:1]]) != 0
    rank[order] = np.cumsum(moved)  # a row that repeats an id and a place is no earlier start
    flags = np.zeros((len(id), REACH + 3), bool)
    before = np.zeros(len(id), np.uint64)
    for d in range(REACH + 1):
        if d:
            before = (before ^ left[:, d - 1]) * _A
            before ^= before >> np.uint64(29)
        rows = np.flatnonzero((place - last <= d) & (d <= place - first))
        if len(rows) < 2:
            continue
        group = np.cumsum(shared < PASSAGE - d)[rows].astype(np.uint64) * _B ^ before[rows]
        by = np.lexsort([rank[rows], group])
        group, rows = group[by], rows[by]
        new = np.diff(group, prepend=~group[:1]) != 0
        lowest = rank[rows[np.flatnonzero(new)]][np.cumsum(new) - 1]
        flags[rows, d + 1] = rank[rows] > lowest
    edge = np.diff(flags.astype(np.int8), axis=1)
    row, nearest = np.nonzero(edge == 1)
    farthest = np.nonzero(edge == -1)[1] - 1
    return np.stack([id[row], place[row] - farthest, place[row] - nearest], axis=1)


def _merge_part(part: pa.Table) -> pa.Table | None:
    runs, lefts, facts = [], [], []
    found = np.frombuffer(b"".join(part["found"].to_pylist()), np.int64).reshape(-1, 3)
    for known, tails, left, fact in zip(*(part[n].to_pylist() for n in ("known", "tails", "left", "facts"))):
        strings, at, text = [], 0, b""
        for same in known:
            text = text[:same] + tails[at: at + SUFFIX - same]
            at += SUFFIX - same
            strings.append(text)
        runs.append((known, strings))
        fact = np.frombuffer(fact, np.int64).reshape(-1, 4)
        near = np.zeros((len(fact), REACH), np.uint8)
        near[np.arange(REACH) < (fact[:, 1] - fact[:, 2])[:, None]] = np.frombuffer(left, np.uint8)
        lefts.append(near)
        facts.append(fact)
    order, shared = merge_runs(runs)
    # The j-th output of a run is its j-th row.
    rows = np.empty(len(order), np.int64)
    rows[np.argsort(order, kind="stable")] = np.arange(len(order))
    merged = repeated_starts(np.array(shared), np.concatenate(lefts)[rows], np.concatenate(facts)[rows])
    found = np.concatenate([found, merged])
    return pa.table(dict(zip(("id", "first", "last"), found.T))) if len(found) else None


def cut_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier; one row per document.

    Earlier means in a document with a smaller id, or before in the same one.
    Strings are judged on the input, overlaps count, and no string crosses
    documents. Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept_text`` (without characters that a cut
    divides) to the columns of ``docs``, replacing those of the same names.

    ``id`` is a whole number. Null texts are empty; a null id comes after all
    others. Different texts under one id are ordered by a hash; copies under one
    id count as one place, so they do not remove each other. An empty table
    gives an empty result.
    """
    ship_package(docs.sparkSession)
    added = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"]
    docs = docs.drop(*added)
    columns = docs.columns
    number = F.coalesce(F.col(id).cast("long"), F.lit((1 << 63) - 1))
    if not docs.groupBy(number).count().where("count > 1").isEmpty():
        # Spans are matched by number, so every text needs its own.
        digest = F.md5(F.coalesce(text, F.lit("")))
        places = dense_index(docs.select(number.alias("_id"), digest.alias("_digest")).distinct(), [], ["_id", "_digest"], "_place")
        docs = docs.join(places, (number == F.col("_id")) & (digest == F.col("_digest"))).drop("_id", "_digest")
        number = F.col("_place")
    texts = docs.select(number.alias("id"), F.col(text).alias("text"))
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = sorted_runs(texts, _repeated_slots(texts), parts)
    found = stored(by_group(runs, "part", _merge_part, "id long, first long, last long"), "repeats")
    spans = found.groupBy("id").agg(F.collect_list("first").alias("_first"), F.collect_list("last").alias("_last"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")
    def cut(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        rows = []
        for value, first, last in zip(texts, firsts, lasts):
            data, spans = (value or "").encode(), 0
            size = len(data)
            if first is not None:
                depth = np.zeros(size + 1, np.int64)
                np.add.at(depth, first, 1)
                np.add.at(depth, last + PASSAGE, -1)
                kept = np.cumsum(depth[:-1]) == 0
                spans = int((np.diff(kept.astype(np.int8), prepend=1) == -1).sum())
                data = np.frombuffer(data, np.uint8)[kept].tobytes()
            rows.append((size, size - len(data), spans, hashlib.sha256(data).hexdigest(), data.decode(errors="ignore")))
        return pd.DataFrame(rows, columns=added)

    joined = docs.withColumn("_id", number).join(spans.withColumnRenamed("id", "_id"), "_id", "left")
    return joined.withColumn("_cut", cut(F.col(text), "_first", "_last")).select(*columns, "_cut.*")
