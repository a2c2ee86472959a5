"""Keyed uniform random draws.

A draw is a pure function of a seed, a tag naming its purpose and a tuple of
integer keys, so results never depend on how rows are partitioned, ordered or
retried. On Spark the draw is ``xxhash64`` of the arguments mapped to [0, 1);
on the Python side (inside grouped tasks) it is the first 52 bits of a
BLAKE2b digest. The two families are never mixed for the same decision.
"""

from __future__ import annotations

import hashlib
import struct

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(1 << 52)
# Each turn halves how far a position's law is from uniform.
SWAP_TURNS = 64


def uniform(seed: Column | int, tag: str, *keys: Column | str | int) -> Column:
    """Uniform draw in [0, 1) from ``xxhash64(tag, seed, keys...)``."""
    parts = [F.lit(tag), _as_long(seed)] + [_as_long(k) for k in keys]
    h = F.xxhash64(*parts)
    return F.shiftrightunsigned(h, 12).cast("double") / F.lit(_TWO_52)


def permuted(position: Column, n: Column, seed: Column, *keys: Column) -> Column:
    """Where a seeded random permutation of 0..n-1 puts ``position``.

    This is the swap-or-not shuffle: each round pairs every position x with
    (k - x) mod n for a drawn k, and one drawn bit per pair says whether the
    two change places. It permutes any n exactly, with no list of positions.
    """
    n = n.cast("long")

    def swap(x: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(F.lit("pair"), seed, *keys, turn), n) - x, n)
        change = F.xxhash64(F.lit("swap"), seed, *keys, turn, F.greatest(x, other)) < 0
        return F.when(change, other).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAP_TURNS)), position.cast("long"), swap)


def _as_long(value: Column | str | int) -> Column:
    if isinstance(value, Column):
        return value.cast("long")
    if isinstance(value, str):
        return F.col(value).cast("long")
    return F.lit(int(value)).cast("long")


def py_uniform(seed: int, tag: str, *keys: int) -> float:
    """Uniform draw in [0, 1) for code that runs inside a Python task."""
    payload = tag.encode() + struct.pack("<" + "q" * (len(keys) + 1), int(seed), *[int(k) for k in keys])
    digest = hashlib.blake2b(payload, digest_size=8).digest()
    return (int.from_bytes(digest, "little") >> 12) / _TWO_52
