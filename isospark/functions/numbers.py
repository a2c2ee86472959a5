"""Strict parsing of numeric text cells.

A cell counts as a number only when its exact, untrimmed text is a plain
decimal literal (optional sign, digits with an optional point, optional
exponent) and its double value is finite. Padded text, hex floats, type
suffixes such as ``1.5d``, ``NaN``, ``Inf`` and overflowing literals such as
``1e999`` are all rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a numeric cell: sign, digits with optional point (or a
# leading point), optional exponent. Anchored at both ends of the whole text.
NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"

_ANCHORED = r"\A" + NUMBER_PATTERN + r"\z"

_INF = float("inf")


def cell_value(cell: Column) -> Column:
    """The finite double a cell holds, or null when it is not a strict number.

    The parsed value leads the condition so generated code computes it once
    and reuses it for the result; ``abs`` of NaN is not below infinity, so the
    one comparison rejects NaN and both infinities.
    """
    parsed = cell.try_cast("double")
    ok = (F.abs(parsed) < F.lit(_INF)) & cell.rlike(_ANCHORED)
    return F.when(ok, parsed).otherwise(F.lit(None).cast("double"))


def is_number(cell: Column) -> Column:
    """True when the cell is a strict finite number (false for null cells)."""
    return F.coalesce(cell_value(cell).isNotNull(), F.lit(False))


def array_cell(cells: Column, pos: Column) -> Column:
    """The element at 0-based ``pos`` of an array, null when out of range."""
    return F.when((pos >= 0) & (pos < F.size(cells)), F.get(cells, pos))
