"""Expected path length c(m) of an unsuccessful binary-search-tree lookup.

c(m) normalises isolation depths: 0 for m <= 1, 1 for m = 2 and otherwise
2 * (ln(m - 1) + 0.5772156649) - 2 * (m - 1) / m, with the truncated
Euler-Mascheroni constant kept as the detector has always used it.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# Euler-Mascheroni constant, truncated to ten decimals.
EULER_GAMMA = 0.5772156649


def expected_path_length(m: Column) -> Column:
    """c(m) as a Spark column over a numeric column of sizes."""
    md = m.cast("double")
    general = F.lit(2.0) * (F.log(md - F.lit(1.0)) + F.lit(EULER_GAMMA)) - F.lit(2.0) * (md - F.lit(1.0)) / md
    return F.when(md <= 1, F.lit(0.0)).when(md == 2, F.lit(1.0)).otherwise(general)


def c_value(m: float) -> float:
    """c(m) for one size, on the Python side."""
    if m <= 1:
        return 0.0
    if m == 2:
        return 1.0
    return 2.0 * (math.log(m - 1.0) + EULER_GAMMA) - 2.0 * (m - 1.0) / m


def c_array(sizes: np.ndarray) -> np.ndarray:
    """c(m) elementwise over an array of sizes."""
    m = np.asarray(sizes, dtype=np.float64)
    out = np.zeros_like(m)
    out[m == 2] = 1.0
    big = m > 2
    mb = m[big]
    out[big] = 2.0 * (np.log(mb - 1.0) + EULER_GAMMA) - 2.0 * (mb - 1.0) / mb
    return out


def depth_limit(psi: Column) -> Column:
    """ceil(log2(psi)) computed exactly on integers (0 when psi <= 1).

    The floating-point logarithm can be off by one near powers of two, so the
    guess is corrected against exact shifts.
    """
    p = psi.cast("long")
    pd = p.cast("double")
    guess = F.ceil(F.log2(pd)).cast("int")
    fixed = (
        F.when(F.pow(F.lit(2.0), guess) < pd, guess + 1)
        .when((guess > 0) & (F.pow(F.lit(2.0), guess - 1) >= pd), guess - 1)
        .otherwise(guess)
    )
    return F.when(p <= 1, F.lit(0)).otherwise(fixed).cast("int")


def py_depth_limit(psi: int) -> int:
    """ceil(log2(psi)) for psi >= 1, 0 otherwise."""
    return 0 if psi <= 1 else int(psi - 1).bit_length()
