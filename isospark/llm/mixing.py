"""Mixing sources by temperature: flattened token shares, realised by whole and partial shuffled passes."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isospark.llm.numbering import running_total
from isospark.runtime import stored


def tempered(tokens: dict, exponent: float) -> dict:
    """Weights proportional to token counts raised to ``exponent``; they sum to one."""
    top = max(tokens.values())
    powers = {s: (t / top) ** exponent for s, t in tokens.items()}
    total = sum(powers.values())
    return {s: p / total for s, p in powers.items()}


def entropy(weights: dict) -> float:
    """In bits."""
    return -sum(w * math.log2(w) for w in weights.values() if w)


def exponent_for(tokens: dict, max_repeats: float | None = None, target_entropy: float | None = None) -> float:
    """The exponent in [0, 1] that meets the target, by bisection; 1 keeps natural shares, 0 makes them equal.

    With ``max_repeats`` it is the smallest under which no source is read more
    often than that while the largest is read once. With ``target_entropy`` it
    is the largest whose weights reach that entropy, or 0 if none does.
    """
    most, least = max(tokens.values()), min(tokens.values())

    def flat_enough(a: float) -> bool:
        if target_entropy is not None:
            return entropy(tempered(tokens, a)) >= target_entropy
        return (most / least) ** (1 - a) > max_repeats

    low, high = 0.0, 1.0  # flat enough below, too steep above
    if not flat_enough(low):
        return low
    if flat_enough(high):
        return high
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if flat_enough(middle) else (low, middle)
    return low if target_entropy is not None else high


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))


def mix_sources(docs: DataFrame, source: str = "source", tokens: Column | None = None, max_repeats: float = 2.0,
                target_entropy: float | None = None, seed: int = 0) -> DataFrame:
    """Repeat documents so that sources reach their tempered weights; adds ``pass`` (int) and ``mix_position``.

    The largest source is read once and every other one up to ``max_repeats``
    times, so no document is lost. Each pass over a source is a new shuffle of
    it; the last one ends when the source's token budget is spent. Sorting by
    ``mix_position``, from 0 to 1, interleaves the sources at their weights.

    ``tokens`` counts a document's tokens, by default its words. A null source
    is a source of its own. Sources without any token, and null or empty texts,
    are read once per whole pass like others. Repeated rows stay together in the
    order of a shuffle. Columns named like the new ones are replaced; an empty
    table stays empty. One row per source reaches the driver.
    """
    docs = docs.drop("pass", "mix_position")
    tokens = word_count(F.col("text")) if tokens is None else tokens
    key = F.xxhash64(*docs.columns)
    group = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    sized = stored(docs.select(group.alias("_source"), tokens.cast("long").alias("_tokens"), key.alias("_key")), "sized")
    totals = {r[0]: r[1] for r in sized.groupBy("_source").agg(F.sum("_tokens")).collect()}
    counted = {s: t for s, t in totals.items() if t}
    repeats = dict.fromkeys(totals, 1.0)
    if counted:
        weights = tempered(counted, exponent_for(counted, max_repeats, target_entropy))
        budget = max(t / weights[s] for s, t in counted.items())
        repeats |= {s: weights[s] * budget / t for s, t in counted.items()}
    spark = docs.sparkSession
    plan = F.broadcast(spark.createDataFrame(
        [(s, int(r + 1e-9), float(r), int((r + 1e-9) % 1 * totals[s])) for s, r in repeats.items() if totals[s] is not None]
        or [("", 1, 1.0, 0)], "_source string, _whole int, _repeats double, _rest long"))

    shuffled = F.xxhash64("_key", F.lit(seed), F.lit(-1))
    running = running_total(sized, F.col("_tokens"), shuffled, ["_key"], "_before", F.col("_source"))
    # The partial pass ends at the first document that starts beyond the budget, if there is one.
    ends = (
        running.join(plan, "_source").where(F.col("_before") >= F.col("_rest"))
        .groupBy("_source").agg(F.min(F.struct("_before", _unsigned(shuffled).alias("u"))).alias("_end"))
        .select("_source", F.col("_end.u").alias("_end"))
    )
    passes = plan.join(ends, "_source", "left")
    last = _unsigned(shuffled)
    dealt = (
        docs.withColumns({"_source": group, "_key": key})
        .join(F.broadcast(passes), "_source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("_whole") - F.when(F.col("_end").isNull() | (last < F.col("_end")), 0).otherwise(1))))
    )
    place = F.when(F.col("pass") == F.col("_whole"), last).otherwise(_unsigned(F.xxhash64("_key", F.lit(seed), F.col("pass"))))
    return dealt.withColumn("mix_position", F.least((F.col("pass") + place) / F.col("_repeats"), F.lit(1.0))).select(
        *docs.columns, "pass", "mix_position")


def _unsigned(h: Column) -> Column:
    """The upper 52 bits of a hash as a number from 0 to 1, in unsigned order."""
    return F.shiftrightunsigned(h, 12) / F.lit(float(1 << 52))
