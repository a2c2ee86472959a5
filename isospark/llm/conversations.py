"""Repairing the order of conversations by the cheapest edits, found with an auction over node prices."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isospark.runtime import ship_package

WHITE_SPACE = " \t\n\x0b\x0c\r"

# What a conversation holds so far: nothing, a system turn, or turns that end with the user or the assistant.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3

# Steps of a plan: edit, role it gives (None leaves the row's own) and cost.
STEPS = {
    "K": ("keep", None, 0),
    "D": ("delete", None, DELETE),
    "U": ("rerole", "user", REROLE),
    "A": ("rerole", "assistant", REROLE),
    "u": ("insert", "user", INSERT),
    "a": ("insert", "assistant", INSERT),
}


def after(state: int, initial: str) -> int | None:
    """The state after a turn whose role has this initial, or None where such a turn may not follow."""
    if initial == "s" and state == START:
        return SYSTEM
    if initial == "u" and state != USER:
        return USER
    return ASSISTANT if initial == "a" and state == USER else None


def arcs(kind: str, state: int) -> list[tuple[str, str, int, bool, int]]:
    """Ways on from ``state`` before a row: edit, step, cost, whether the row is done, and the next state.

    ``kind`` is the row's role initial, with "+" if its text is truncated, "-"
    for a row that has to go, and "" behind the last row.
    """
    due = "a" if state == USER else "u"
    ways = [("insert", due, INSERT, False, after(state, due))]
    if not kind:
        return ways + [("", "", 0, True, state)] * (state in (START, ASSISTANT))
    ways.append(("delete", "D", DELETE, True, state))
    if kind != "-":
        more = TRUNCATED if kind.endswith("+") else 0
        ways.append(("rerole", due.upper(), REROLE + more, True, after(state, due)))
        kept = after(state, kind[0])
        if kept is not None:
            ways.append(("keep", "K", more, True, kept))
    return ways


@lru_cache(maxsize=None)
def settle(kind: str, later: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """Prices of the four states before a row, and the steps from each of them past the row with the state behind it.

    ``later`` holds the settled prices behind the row. A path starts at each
    state in turn. Its last node is extended along a tight arc, whose cost is
    the difference of its ends' prices; without one the node's price rises to
    the cheapest way on and the path is cut back by that node. A path that
    reaches a settled price makes all of its own prices exact. Steps follow
    tight arcs, the alphabetically first edit at each node. Prices are relative
    to the lowest one, so few different arguments occur.
    """
    prices = [min(later)] * len(STATES)

    def next_arc(at: int) -> tuple[int, str, str, bool, int]:
        return min((cost + (later if done else prices)[to], edit, step, done, to)
                   for edit, step, cost, done, to in arcs(kind, at))

    for origin in STATES:
        path = [origin]
        while True:
            price, _, _, done, to = next_arc(path[-1])
            if prices[path[-1]] < price:
                prices[path[-1]] = price
                if len(path) > 1:
                    path.pop()
            elif done:
                break
            else:
                path.append(to)
    steps = []
    for at in STATES:
        taken, done = "", False
        while not done:
            _, _, step, done, at = next_arc(at)
            taken += step
        steps.append((taken, at))
    return tuple(p - min(prices) for p in prices), tuple(steps)


def repair_conversations(turns: DataFrame, group: str = "conv_id", order: str = "turn", role: str = "role",
                         text: str = "text") -> DataFrame:
    """The cheapest edits after which each conversation is a system turn, if any, and pairs of user and assistant turns.

    One row per edit: the group, ``edit`` (keep, rerole, delete or insert), the
    row's order, role and text, ``new_role``, ``fault`` (blank, duplicate,
    truncated or null) and ``cost``. All rows but the deleted ones, as they
    come, are the repaired conversation. Of equally cheap repairs the one whose
    edits come first in the alphabet is taken.

    Rows are read by ``order``, nulls first, then by role and text. Only the
    first fault of a row counts: text without any character but white space,
    role and text that an earlier row of the conversation has, or a text that
    does not end with a full stop, exclamation or question mark. Blank and
    duplicate rows are always deleted. Null texts are blank, and null or unknown
    roles have to be changed. Null groups form one conversation. Inserted turns
    have an empty text and no order. Other columns are ignored and an empty
    table gives an empty result.

    Every partition of the result holds whole conversations with their rows in
    order. They are streamed from the last row to the first to settle prices,
    then forwards to take the edits, so a task's memory does not grow with a
    conversation.
    """
    spark = turns.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = turns.select(
        F.col(group).alias("_group"), F.col(order).alias("_order"), F.col(role).cast("string").alias("_role"),
        F.col(text).cast("string").alias("_text")).repartition(parts, "_group")
    ending = F.rtrim("_text", F.lit(WHITE_SPACE))
    copy = F.row_number().over(Window.partitionBy("_group", "_role", "_text").orderBy(F.asc_nulls_first("_order")))
    rows = rows.withColumn("_copy", copy).withColumn(
        "_fault",
        F.when(F.coalesce(ending, F.lit("")) == "", "blank").when(F.col("_copy") > 1, "duplicate")
        .when(~F.right(ending, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.coalesce(F.when(F.length("_role") > 0, F.left("_role", F.lit(1))), F.lit(" "))
    rows = rows.withColumn("_kind", (
        F.when(F.col("_fault").isin("blank", "duplicate"), "-")
        .when(F.col("_fault") == "truncated", F.concat(initial, F.lit("+"))).otherwise(initial)))
    keys = ["_group", "_order", "_role", "_text", "_copy"]
    fields = {f.name: f.dataType.simpleString() for f in rows.schema}
    backwards = rows.sortWithinPartitions("_group", *[F.desc_nulls_last(k) for k in keys[1:]])
    planned = backwards.mapInArrow(_plan, ", ".join(f"{n} {t}" for n, t in fields.items()) + ", _plan string")
    schema = (f"`{group}` {fields['_group']}, edit string, `{order}` {fields['_order']}, `{role}` string, new_role string, "
              f"`{text}` string, fault string, cost int")
    names = [group, "edit", order, role, "new_role", text, "fault", "cost"]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _edit(batches, names)

    return planned.sortWithinPartitions("_group", *[F.asc_nulls_first(k) for k in keys[1:]]).mapInArrow(edit, schema)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add to each row, read backwards, the steps past it from every state, each with the digit of the state behind it."""
    ends, tails = settle("", (0,) * len(STATES))
    group, prices, seen = None, ends, False
    for batch in batches:
        plans = []
        for own, kind in zip(batch.column("_group").to_pylist(), batch.column("_kind").to_pylist()):
            last = not seen or own != group
            group, seen = own, True
            prices, steps = settle(kind, ends if last else prices)
            plans.append(" ".join(f"{taken}{tails[to][0] if last else ''}{to}" for taken, to in steps))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(plans, pa.string())], names=[*batch.schema.names, "_plan"])


def _edit(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per edit of rows read forwards with their plans."""
    group, state, seen = None, START, False
    for batch in batches:
        at, row, steps = [], [], []
        plans = batch.column("_plan").to_pylist()
        for i, own in enumerate(batch.column("_group").to_pylist()):
            if not seen or own != group:
                group, state, seen = own, START, True
            plan = plans[i].split(" ")[state]
            state = int(plan[-1])
            for step in plan[:-1]:
                at.append(i)
                row.append(None if step in "ua" else i)
                steps.append(step)
        taken = batch.take(pa.array(row, pa.int64()))
        roles, faults, texts = (taken.column(c).to_pylist() for c in ("_role", "_fault", "_text"))
        edits = [STEPS[s] for s in steps]
        yield pa.RecordBatch.from_arrays([
            batch.column("_group").take(pa.array(at, pa.int64())),
            pa.array([e[0] for e in edits], pa.string()),
            taken.column("_order"),
            taken.column("_role"),
            pa.array([e[1] or own for e, own in zip(edits, roles)], pa.string()),
            pa.array(["" if e[0] == "insert" else own for e, own in zip(edits, texts)], pa.string()),
            taken.column("_fault"),
            pa.array([e[2] + TRUNCATED * (fault == "truncated" and e[0] != "delete") for e, fault in zip(edits, faults)],
                     pa.int32()),
        ], names=names)


class _Report:
    """Running figures of one conversation."""

    def __init__(self, group):
        self.group, self.audit, self.digest, self.cost = group, [], hashlib.sha256(), 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.before = None
        self.distinct = self.illegal = 0
        self.joint = b""

    def add(self, edit, turn, role, new_role, text, fault, cost) -> None:
        self.audit.append(edit[0].upper())
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != "insert":
            initial = (role or "")[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.distinct = turn, self.distinct + 1
        if edit != "delete":
            self.digest.update(self.joint + f"{new_role}:{text}".encode())
            self.joint = b"\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.distinct
        return (self.group, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def report_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``, given as it came from there.

    ``gaps`` counts numbers missing between the lowest and the highest turn,
    ``illegal`` neighbours in the damaged conversation that may not follow each
    other, ``audit`` has the initial of each edit, and ``repaired_sha256`` is the
    hash of the repaired lines "role:text". Order columns must be whole numbers.
    """
    group = edits.schema[0]
    names = [group.name, "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    schema = ", ".join([f"`{group.name}` {group.dataType.simpleString()}", *[f"{n} long" for n in names[1:7]],
                        *[f"{n} string" for n in names[7:]]])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            ready = []
            for own, edit, *rest in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or own != current.group:
                    if current:
                        ready.append(current.row())
                    current = _Report(own)
                current.add(edit, *rest)
            if ready:
                yield _batch(ready, batch.schema.field(0).type)
        if current:
            yield _batch([current.row()], batch.schema.field(0).type)

    def _batch(rows: list[tuple], key: pa.DataType) -> pa.RecordBatch:
        types = [key, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return edits.mapInArrow(report, schema)
