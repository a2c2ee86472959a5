"""Near-duplicate texts by a chosen-path similarity join on minwise hashes, confirmed on whole shingle sets."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isospark.llm.groups import by_group, components, connect, spread
from isospark.runtime import broadcast_small, ship_package, stored

SHINGLE_WORDS = 5
MIN_PERCENT = 85
HASHES = 64
# Minwise tokens by which a text leaves the root, and by which every later node sends it on. Of the
# pairs with 80% similarity fewer than one in 10,000 then shares no node at depth 4.
PATHS = 8
BRANCHES = 2
# Nodes up to this size are compared exhaustively; larger ones branch, at most this deep.
NODE_TEXTS = 1_000
MAX_DEPTH = 4
# Nodes up to this size are compared too, and need not branch, if that takes no more comparisons a
# text than in a full small node: so it is when most texts are near copies of each other.
DENSE_TEXTS = 50_000
# Shingles of a candidate group that one task confirms; larger groups are shared out.
GROUP_SHINGLES = 4_000_000

_ODD = np.random.default_rng(7).integers(0, 1 << 63, (2, HASHES), np.int64).view(np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def min_agreement(percent: int) -> int:
    """Hashes in which two signatures agree to be candidates: three deviations below the similarity bound."""
    s = percent / 100
    return int(HASHES * s - 3 * (HASHES * s * (1 - s)) ** 0.5)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct 5-word shingles, A-Z lower-cased.

    Words are runs without space or 0x09-0x0D. Fewer words than five form one
    shingle together; none give an empty set. Word hashes agree between tasks
    because Spark starts all Python workers with the same hash seed.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    width = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total * _STEP + h[i: len(h) - width + 1 + i])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each of the hash functions over a set."""
    best = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        best = np.minimum(best, ((shingles[start: start + 4096, None] ^ _ODD[1]) * _ODD[0]).min(axis=0))
    return (best >> np.uint64(32)).astype("<u4")


def _fingerprint(shingles: np.ndarray) -> bytes:
    """128 bits that name a set."""
    return np.array([shingles.sum(), _mix(shingles * _STEP).sum()], np.uint64).tobytes()


def _sketches(docs: DataFrame, id: str, text: str) -> DataFrame:
    id_type = docs.schema[id].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, name, marks = [], [], []
            for value in batch.column(1):
                s = shingle_set(value.as_py())
                count.append(len(s))
                name.append(_fingerprint(s) if len(s) else None)
                marks.append(signature(s).tobytes() if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(name, pa.binary()), pa.array(marks, pa.binary())],
                names=["id", "n", "set", "marks"])

    return docs.select(id, text).mapInArrow(sketch, f"id {id_type}, n long, set binary, marks binary")


def next_nodes(node: np.ndarray, marks: np.ndarray, tokens: int) -> list[np.ndarray]:
    """The children to which each text goes from its node, one for each of the tokens that the node chooses."""
    chosen, found = _mix(node * _STEP), []
    for i in range(tokens):
        # Different places of the signature, given by the node alone.
        step = np.uint64(1) + chosen // np.uint64(HASHES) % np.uint64(HASHES - 1)
        place = (chosen % np.uint64(HASHES) + np.uint64(i) * step) % np.uint64(HASHES)
        token = marks[np.arange(len(marks)), place.astype(np.int64)].astype(np.uint64)
        found.append(_mix(_mix(chosen + place) * _STEP + token))
    return found


def first_nodes(marks: np.ndarray) -> list[np.ndarray]:
    """The node to which each text goes from the root, on every path."""
    return [next_nodes(np.full(len(marks), path + 1, np.uint64), marks, 1)[0] for path in range(PATHS)]


def _branch(rows: DataFrame, roots: bool) -> DataFrame:
    """Send each text from the root or from its node to the next nodes."""

    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), "<u4").reshape(-1, HASHES)
            for child in first_nodes(marks) if roots else next_nodes(
                    batch.column("node").to_numpy().view(np.uint64), marks, BRANCHES):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(child.view(np.int64)), batch.column("set")], names=["node", "set"])

    return rows.mapInArrow(children, "node long, set binary")


def _agreeing(signatures: list[bytes], agreement: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which texts have a signature that agrees with that of text ``i`` in enough places."""
    marks = np.frombuffer(b"".join(signatures), "<u4").reshape(-1, HASHES)
    return lambda i, rest: (marks[rest] == marks[i]).sum(axis=1) >= agreement


def _similar(shingles: list[bytes], min_percent: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Which texts have a whole shingle set that is similar enough to that of text ``i``."""
    sets = [np.frombuffer(s, "<u8") for s in shingles]
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    ends = np.cumsum(sizes)
    sets = [codes[e - n: e] for e, n in zip(ends, sizes)]
    marked = np.zeros(len(codes), bool)

    def similar(i: int, rest: np.ndarray) -> np.ndarray:
        marked[sets[i]] = True
        starts = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        common = np.add.reduceat(marked[np.concatenate([sets[j] for j in rest])], starts, dtype=np.int64)
        marked[sets[i]] = False
        return 100 * common >= min_percent * (sizes[i] + sizes[rest] - common)

    return similar


def _candidates(texts: DataFrame, agreement: int) -> DataFrame:
    """Links (a, b) between sets whose signatures agree often enough, spanning each node of the trees."""

    def compare(node: pa.Table) -> pa.Table | None:
        links = spread(node.num_rows, _agreeing(node["marks"].to_pylist(), agreement), (NODE_TEXTS // 2 + 1) * node.num_rows)
        if links is None:  # the node has to branch
            return pa.table({"node": node["node"][:1], "a": pa.nulls(1, pa.binary()), "b": pa.nulls(1, pa.binary())})
        if not links:
            return None
        a, b = np.array(links).T
        return pa.table({name: node[column].take(pa.array(i)) for name, column, i in
                         (("node", "node", a), ("a", "set", a), ("b", "set", b))})

    rows, found = _branch(texts, roots=True), None
    for depth in range(1, MAX_DEPTH + 1):
        rows = stored(rows, "paths")
        sizes = rows.groupBy("node").count().where("count > 1")
        shared = stored(rows.join(sizes, "node").join(texts.select("set", "marks"), "set"), "nodes")
        if depth == MAX_DEPTH:
            members = shared.select(F.col("node").alias("group"), F.col("set").alias("item"), F.col("marks").alias("data"),
                                    F.ceil(F.col("count") / DENSE_TEXTS).alias("blocks"))
            return found.union(connect(members, lambda rows: rows, partial(_agreeing, agreement=agreement))).distinct()
        fitting = shared.where(F.col("count") <= DENSE_TEXTS)
        compared = stored(by_group(fitting.select("node", "set", "marks"), "node", compare, "node long, a binary, b binary"),
                          "candidates")
        links = compared.where("a is not null").select("a", "b")
        found = links if found is None else found.union(links)
        open_nodes = compared.where("a is null").select("node").union(
            shared.where(F.col("count") > DENSE_TEXTS).select("node").distinct())
        large = shared.join(broadcast_small(open_nodes), "node", "left_semi")
        if large.isEmpty():
            return found.distinct()
        rows = _branch(large, roots=False)


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents whose sets of distinct 5-word shingles have a Jaccard similarity
    of ``min_percent`` or more are linked; ``component_id`` is the smallest id reachable by
    links, and the document that has it is kept. Null texts and texts without
    words have no shingles and link with nothing. Documents with a null id take
    part but are never kept unless nothing with an id is linked to them. Rows
    that repeat an id and a text are kept together. Other columns are ignored.

    Texts with equal sets are joined first, by a fingerprint, so only one of
    them enters the trees. Signatures find candidates, and every candidate group
    is confirmed on whole sets, by several tasks if it is large; the sets of other
    groups are shuffled once.
    """
    ship_package(docs.sparkSession)
    sketches = stored(_sketches(docs, id, text), "sketches")
    texts = stored(sketches.where("n > 0").groupBy("set").agg(
        F.first("marks").alias("marks"), F.first("n").alias("n"), F.min("id").alias("id")), "texts")
    grouped = components(_candidates(texts, min_agreement(min_percent)))
    id_type = docs.schema[id].dataType.simpleString()

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t) for t in batch.column(2).to_pylist()]
            # An id that is used twice also brings its other texts; they answer for themselves.
            asked = pa.array([_fingerprint(s) == name for s, name in zip(sets, batch.column(1).to_pylist())])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([s.tobytes() for s in sets], pa.binary()), batch.column(3)],
                names=["group", "item", "data", "blocks"]).filter(asked)

    members = stored(texts.join(grouped.withColumnRenamed("id", "member"), F.col("set") == F.col("member"))
                     .select(F.col("id").alias("asked"), F.col("root").alias("group"), F.col("set").alias("item"), "n"), "members")
    large = members.groupBy("group").agg(F.ceil(F.sum("n") / GROUP_SHINGLES).alias("blocks")).where("blocks > 1")
    members = members.join(broadcast_small(stored(large, "large-groups")), "group", "left").fillna(1, "blocks")

    def read(members: DataFrame) -> DataFrame:
        """One document of each set in a candidate group brings its text."""
        return (docs.select(F.col(id).alias("id"), F.col(text).alias("text"))
                .join(members, F.col("id").eqNullSafe(F.col("asked"))).select("group", "item", "text", "blocks")
                .mapInArrow(whole_sets, "group binary, item binary, data binary, blocks long"))

    confirmed = components(connect(members, read, partial(_similar, min_percent=min_percent)))

    labelled = sketches.select("id", "n", "set").join(confirmed.withColumnRenamed("id", "member"), F.col("set") == F.col("member"), "left") \
        .select("id", "n", F.coalesce("root", "set").alias("root"))
    smallest = labelled.where("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    component = F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("component_id"))
    return labelled.join(smallest, "root", "left").select(
        F.col("id").cast(id_type).alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))
