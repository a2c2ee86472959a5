"""Near-duplicate vectors by spherical-cap filters with product codes, verified by exact cosines."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.llm.groups import by_group, components, spread
from isospark.runtime import broadcast_small, ship_package, stored

MIN_COSINE = 0.98
# Every vector enters all filters whose cap holds it. A codebook's caps are as wide as lets vectors
# enter this many of its filters on average.
FILTERS_PER_CODEBOOK = 4
# Codebooks are added until at most this share of random pairs at the cosine bound has no common filter.
MAX_MISSED = 0.001
TRIED_PAIRS = 4_000
# Filters grow with the table, so that a filter's share of one label stays small.
VECTORS_PER_FILTER = 50
MIN_CODEWORDS = 32
# Larger filters are compared in cells of two parts of about this size.
PART_VECTORS = 2_000
BLOCK = 1024


def _decode(unit: np.ndarray, first: np.ndarray, second: np.ndarray, cap: float) -> tuple[np.ndarray, np.ndarray]:
    """All (row, filter) whose direction, a sum of one codeword of each half, exceeds the cap."""
    rows, filters = [], []
    for start in range(0, len(unit), BLOCK):
        a, b = (unit[start: start + BLOCK] @ half.T for half in (first, second))
        # A codeword takes part only if it exceeds the cap together with the best one of the other half.
        row, i = np.nonzero(a >= cap - b.max(axis=1, keepdims=True))
        b_row, b_word = np.nonzero(b >= cap - a.max(axis=1, keepdims=True))
        n = np.bincount(b_row, minlength=len(a))
        each, begin = n[row], (np.cumsum(n) - n)[row]
        place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each - begin, each)
        row, i, j = np.repeat(row, each), np.repeat(i, each), b_word[place]
        inside = a[row, i] + b[row, j] >= cap
        rows.append(start + row[inside])
        filters.append(i[inside] * len(second) + j[inside])
    return np.concatenate(rows or [np.zeros(0, np.int64)]), np.concatenate(filters or [np.zeros(0, np.int64)])


def _cap(unit: np.ndarray, first: np.ndarray, second: np.ndarray) -> float:
    """The score that each of these vectors exceeds in ``FILTERS_PER_CODEBOOK`` filters on average."""
    depth = min(len(first), 16 * FILTERS_PER_CODEBOOK)
    a, b = (-np.sort(-(unit @ half.T), axis=1)[:, :depth] for half in (first, second))
    rank = np.arange(1, depth + 1)
    i, j = np.nonzero(np.outer(rank, rank) <= depth)  # the largest sums of two falling lists
    scores = (a[:, i] + b[:, j]).ravel()
    wanted = min(FILTERS_PER_CODEBOOK * len(unit), len(scores))
    return float(np.partition(scores, -wanted)[-wanted]) - 1e-9


@lru_cache(maxsize=4)
def codebooks(dimension: int, codewords: int) -> list[tuple[np.ndarray, np.ndarray, float]]:
    """Codebooks: unit vectors in two random halves of the space, and the cap of their filters.

    Each codebook turns the space at random first, so any pair at the cosine
    bound has the same chance to share a filter, however the vectors are spread.
    Few dimensions hold few directions that are further apart than a linked
    pair, so they get fewer codewords.
    """
    rng = np.random.default_rng(dimension)
    codewords = min(codewords, max(FILTERS_PER_CODEBOOK, int(2 ** min(dimension / 2 + 1, 30))))
    x, y = rng.standard_normal((2, TRIED_PAIRS, dimension))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    if dimension > 1:
        y -= (y * x).sum(axis=1, keepdims=True) * x
        y = MIN_COSINE * x + (1 - MIN_COSINE**2) ** 0.5 * y / np.linalg.norm(y, axis=1, keepdims=True)
    else:
        y = x
    books, missed = [], np.ones(TRIED_PAIRS, bool)
    while missed.mean() > MAX_MISSED:
        turned = np.linalg.qr(rng.standard_normal((dimension, dimension)))[0]
        halves = [turned[: dimension - dimension // 2], turned[dimension - dimension // 2:]]
        drawn = [rng.standard_normal((codewords, len(h))) for h in halves]
        first, second = (d / np.maximum(np.linalg.norm(d, axis=1, keepdims=True), 1e-30) @ h for d, h in zip(drawn, halves))
        cap = _cap(x[:1000], first, second)
        books.append((first, second, cap))
        entered = [row * codewords**2 + f for row, f in (_decode(side, first, second, cap) for side in (x, y))]
        missed[np.intersect1d(*entered) // codewords**2] = False
    return books


def filters_of(unit: np.ndarray, codewords: int) -> tuple[np.ndarray, np.ndarray]:
    """Every (row, filter) of the rows' unit vectors, in order of rows and then filters."""
    rows, filters = [], []
    for number, (first, second, cap) in enumerate(codebooks(unit.shape[1], codewords)):
        row, found = _decode(unit, first, second, cap)
        rows.append(row)
        filters.append(number * len(first) * len(second) + found)
    row, found = np.concatenate(rows), np.concatenate(filters)
    order = np.lexsort((found, row))
    return row[order], found[order]


def _count_links(node: pa.Table) -> pa.Table | None:
    """Links inside one filter, or one cell of a large one: how many copies each vector links to, and links that span them.

    A pair that also shares a smaller filter is counted there, and a pair from one
    part of a large filter in the cell that has this part alone.
    """
    unit = np.frombuffer(b"".join(node["unit"].to_pylist()), "<f8").reshape(node.num_rows, -1)
    part, across = node["part"].to_numpy(), node["across"][0].as_py()

    def near(rows: np.ndarray) -> np.ndarray:
        found = unit[rows] @ unit.T >= MIN_COSINE
        found[np.arange(len(rows)), rows] = False
        return found & (part[rows, None] != part) if across else found

    def blocks() -> list[np.ndarray]:
        return np.split(np.arange(len(unit)), range(BLOCK, len(unit), BLOCK))

    some = np.flatnonzero(np.concatenate([near(rows).any(axis=1) for rows in blocks()]))
    if not len(some):
        return None
    unit, part, key = unit[some], part[some], node["key"].take(pa.array(some))
    copies, here = node["copies"].to_numpy()[some], node["filter"][0].as_py()
    lists = [np.frombuffer(f, "<i8") for f in node["filters"].take(pa.array(some)).to_pylist()]
    lists = [x[x < here] for x in lists]
    member = np.repeat(np.arange(len(some)), [len(x) for x in lists])
    code, times = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)[1:]
    # Only filters with two or more of these vectors can be shared; they are looked at some at a time.
    member, code = member[times[code] > 1], code[times[code] > 1]
    code = np.unique(code, return_inverse=True)[1]
    links = np.zeros(len(some), np.int64)
    for rows in blocks():
        found = near(rows)
        for start in range(0, int(code.max(initial=-1)) + 1, BLOCK):
            now = (code >= start) & (code < start + BLOCK)
            shared = np.zeros((len(some), BLOCK), np.float32)
            shared[member[now], code[now] - start] = 1
            found &= shared[rows] @ shared.T == 0
        links[rows] = found @ copies
    a, b = np.array(spread(len(some), lambda i, rest: unit[rest] @ unit[i] >= MIN_COSINE), np.int64).reshape(-1, 2).T
    return pa.table({
        "a": pa.chunked_array([*key.chunks, *key.take(pa.array(a)).chunks], pa.binary()),
        "b": pa.chunked_array([pa.nulls(len(some), pa.binary()), *key.take(pa.array(b)).chunks], pa.binary()),
        "links": np.concatenate([links, np.zeros(len(a), np.int64)]),
    })


def _cells(dealt: DataFrame, part_vectors: int) -> DataFrame:
    """Cut large filters into parts and send each part to the cells in which it meets every other one."""
    parts = dealt.groupBy("node").count().where(F.col("count") > part_vectors).select(
        "node", F.ceil(F.col("count") / part_vectors).alias("parts"))
    rows = dealt.join(broadcast_small(stored(parts, "large-filters")), "node", "left").withColumn(
        "parts", F.coalesce("parts", F.lit(1))).withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    cell = F.concat_ws("|", "node", F.least("part", "other"), F.greatest("part", "other"))
    # Both parts of a cell must know that it is one of two parts.
    return rows.withColumn("across", F.col("part") != F.col("other")).withColumn("node", cell).drop("parts", "other")


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                 part_vectors: int = PART_VECTORS) -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label and length link when their cosine is 0.98 or more,
    and pairs that share a filter are found. ``n_links`` counts the other vectors
    linked directly, ``component_id`` is the smallest id reachable, and the
    vector that has it is kept. Vectors link with nothing when they or their
    label are null, when they are zero, or when they hold null or non-finite
    parts. Null ids take part but are kept only if no id is linked. Repeated rows
    count as links of each other. Other columns are ignored.

    Equal vectors enter the filters once, with their number. Counts are made per
    filter, so no list of pairs leaves a task. Filters of more than
    ``part_vectors`` vectors are shared out to many tasks.
    """
    ship_package(vectors.sparkSession)
    codewords = max(MIN_CODEWORDS, math.isqrt(vectors.count() // VECTORS_PER_FILTER) + 1)
    id_type = vectors.schema[id].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, units = [], []
            for name, values in zip(batch.column(1).to_pylist(), batch.column(2)):
                x = np.array([] if name is None or not values.is_valid else
                             [np.nan if v is None else v for v in values.as_py()], float)
                largest = np.abs(x).max(initial=0)
                if not np.isfinite(largest) or largest == 0:
                    keys.append(None)
                    units.append(None)
                    continue
                keys.append(hashlib.blake2b(f"{name}|".encode() + (x + 0.0).tobytes(), digest_size=16).digest())
                x = x / largest
                units.append((x / np.sqrt(x @ x)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(keys, pa.binary()), pa.array(units, pa.binary())],
                                             names=["id", "label", "key", "unit"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array([len(u) for u in batch.column("unit").to_pylist()], np.int64)
            for size in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == size)))
                unit = np.frombuffer(b"".join(part.column("unit").to_pylist()), "<f8").reshape(part.num_rows, -1)
                row, found = filters_of(unit, codewords)
                own = np.split(found, np.cumsum(np.bincount(row, minlength=part.num_rows))[:-1])
                rows = part.take(pa.array(row))
                node = [f"{name}|{size}|{f}" for name, f in zip(rows.column("label").to_pylist(), found.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node, pa.string()), pa.array(found), rows.column("key"), rows.column("copies"), rows.column("unit"),
                     pa.array([own[i].tobytes() for i in row], pa.binary())],
                    names=["node", "filter", "key", "copies", "unit", "filters"])

    label_text = F.col(label).cast("string").alias("label")
    described = stored(vectors.select(F.col(id).alias("id"), label_text, F.col(vector).alias("v")).mapInArrow(
        describe, f"id {id_type}, label string, key binary, unit binary"), "vectors")
    distinct = described.where("key is not null").groupBy("key").agg(
        F.first("label").alias("label"), F.first("unit").alias("unit"), F.count(F.lit(1)).alias("copies"))
    dealt = distinct.mapInArrow(
        deal, "node string, filter long, key binary, copies long, unit binary, filters binary")
    found = stored(by_group(_cells(dealt, part_vectors), "node", _count_links, "a binary, b binary, links long"), "vector-links")
    roots = components(found.where("b is not null").select("a", "b"))
    links = found.where("b is null").groupBy("a").agg(F.sum("links").alias("links"))

    labelled = (
        described.select("id", "key")
        .join(distinct.select("key", "copies"), "key", "left")
        .join(links.withColumnRenamed("a", "key"), "key", "left")
        .join(roots.withColumnRenamed("id", "key"), "key", "left")
        .select("id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
                F.coalesce("root", "key").alias("root"))
    )
    smallest = labelled.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return labelled.join(smallest, "root", "left").select(
        F.col("id").alias(id), "n_links", component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))
