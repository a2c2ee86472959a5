"""Labelled synthetic data sets generated as distributed tables.

Every value is a keyed draw of (seed, data set key, canonical row, coordinate),
so a data set does not depend on partitioning. A data set of n rows has
exactly floor(n * ratio) anomalies: canonical rows 0..m-1 are the anomalies,
and the rows are then put in a seeded random order by a range-partitioned
sort, which assigns the public ``row_id``.

Three generators are provided:

* gaussian: normal rows are standard normal; anomalies have, per coordinate,
  a random sign times U[3,5) times U[1,2).
* clusters: five centres per data set, each coordinate U[-5,5); normal rows
  are a random centre plus 0.5 standard normal noise; anomalies are drawn
  U[-10,10) per coordinate, then redrawn U[-15,15) until more than 5 from
  every centre.
* mixed: normal rows are Z, Z+1 or 0.5Z (equally likely); anomalies are
  global (sign times U[5,10)), local (the first k coordinates sign times
  U[4,7), the rest Z, k uniform in 1..floor(d/2)) or contextual (even
  coordinates U[2,2.5), odd ones minus U[2,2.5)), in equal shares.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isospark.functions.draws import uniform
from isospark.functions.geometry import euclidean_distance
from isospark.operators.indexing import dense_index

NUM_CENTRES = 5
CLUSTER_MIN_DISTANCE = 5.0
MAX_REDRAWS = 128
GENERATORS = ("gaussian", "clusters", "mixed")


class Draws:
    """Keyed draws for one canonical row of one data set."""

    def __init__(self, seed: Column, key: Column, row: Column):
        self.seed, self.key, self.row = seed, key, row

    def u(self, tag: str, *more: Column | int) -> Column:
        return uniform(self.seed, tag, self.key, self.row, *more)

    def between(self, tag: str, lo: float, hi: float, *more) -> Column:
        return F.lit(lo) + F.lit(hi - lo) * self.u(tag, *more)

    def normal(self, tag: str, *more) -> Column:
        """Standard normal by Box-Muller from two keyed uniforms."""
        u1 = F.lit(1.0) - self.u(tag + ".r", *more)
        u2 = self.u(tag + ".a", *more)
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)

    def sign(self, tag: str, *more) -> Column:
        return F.when(self.u(tag, *more) < 0.5, F.lit(-1.0)).otherwise(F.lit(1.0))


def _coords(d: Column, fn) -> Column:
    return F.transform(F.sequence(F.lit(0), d - 1), fn)


def gaussian_features(dr: Draws, d: Column, anomaly: Column) -> Column:
    normal = _coords(d, lambda j: dr.normal("g.z", j))
    outlier = _coords(d, lambda j: dr.sign("g.s", j) * dr.between("g.m", 3.0, 5.0, j) * dr.between("g.f", 1.0, 2.0, j))
    return F.when(anomaly, outlier).otherwise(normal)


def cluster_centres(seed: Column, key: Column, d: Column) -> Column:
    """The five centres of a data set, each coordinate U[-5,5)."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(NUM_CENTRES - 1)),
        lambda c: F.transform(
            F.sequence(F.lit(0), d - 1), lambda j: F.lit(-5.0) + F.lit(10.0) * uniform(seed, "c.centre", key, c, j)
        ),
    )


def _far_enough(vec: Column, centres: Column) -> Column:
    return F.forall(centres, lambda c: euclidean_distance(vec, c) > F.lit(CLUSTER_MIN_DISTANCE))


def cluster_features(dr: Draws, d: Column, anomaly: Column, centres: Column) -> Column:
    pick = F.least(F.floor(dr.u("c.pick") * NUM_CENTRES).cast("int"), F.lit(NUM_CENTRES - 1))
    centre = F.get(centres, pick)
    normal = F.transform(centre, lambda x, j: x + F.lit(0.5) * dr.normal("c.z", j))
    first = _coords(d, lambda j: dr.between("c.a0", -10.0, 10.0, j))

    def attempt(a: Column) -> Column:
        return _coords(d, lambda j: dr.between("c.redraw", -15.0, 15.0, a, j))

    start = F.struct(_far_enough(first, centres).alias("ok"), first.alias("v"))

    def step(acc: Column, a: Column) -> Column:
        redraw = attempt(a)
        return F.when(acc["ok"], acc).otherwise(F.struct(_far_enough(redraw, centres).alias("ok"), redraw.alias("v")))

    found = F.aggregate(F.sequence(F.lit(1), F.lit(MAX_REDRAWS)), start, step)
    outlier = F.when(found["ok"], found["v"]).otherwise(
        F.raise_error(F.lit("no far-enough anomaly after the redraw limit")).cast("array<double>")
    )
    return F.when(anomaly, outlier).otherwise(normal)


MIXED_KINDS = ("global", "local", "contextual")


def mixed_kind(dr: Draws, anomaly: Column) -> Column:
    # Anomalies are canonical rows 0..m-1 and are shuffled afterwards, so
    # cycling through the kinds gives equal shares in random positions.
    k = (dr.row % 3).cast("int")
    return F.when(~anomaly, F.lit("normal")).otherwise(F.get(F.array(*[F.lit(x) for x in MIXED_KINDS]), k))


def mixed_features(dr: Draws, d: Column, kind: Column) -> Column:
    shape = F.least(F.floor(dr.u("m.shape") * 3).cast("int"), F.lit(2))
    def z(j: Column) -> Column:
        return dr.normal("m.z", j)

    normal = _coords(
        d, lambda j: F.when(shape == 0, z(j)).when(shape == 1, z(j) + F.lit(1.0)).otherwise(F.lit(0.5) * z(j))
    )
    glob = _coords(d, lambda j: dr.sign("m.gs", j) * dr.between("m.gm", 5.0, 10.0, j))
    half = F.floor(d / 2).cast("int")
    k = F.least(F.floor(dr.u("m.k") * half).cast("int") + 1, half)
    local = _coords(
        d, lambda j: F.when(j < k, dr.sign("m.ls", j) * dr.between("m.lm", 4.0, 7.0, j)).otherwise(z(j))
    )
    context = _coords(
        d, lambda j: F.when(j % 2 == 0, dr.between("m.c", 2.0, 2.5, j)).otherwise(-dr.between("m.c", 2.0, 2.5, j))
    )
    return (
        F.when(kind == "normal", normal)
        .when(kind == "global", glob)
        .when(kind == "local", local)
        .otherwise(context)
    )


def generate(specs: DataFrame, key: str = "dataset") -> DataFrame:
    """Generate every data set described by ``specs``.

    ``specs`` has one row per data set: ``key``, generator, n, d, ratio, seed.
    Returns key, row_id, features, label, kind and (for clusters) centres.
    Rows are spread over the whole cluster: a global range of ids is split
    into data sets by their cumulative offsets.
    """
    spark = specs.sparkSession
    rows = specs.select(key, "generator", "n", "d", "ratio", "seed").orderBy(key).collect()
    for r in rows:
        if r["generator"] not in GENERATORS:
            raise ValueError(f"unknown generator {r['generator']!r} for {r[key]}")
        if r["d"] is None or r["d"] < 1 or (r["generator"] == "mixed" and r["d"] < 2):
            raise ValueError(f"data set {r[key]}: too few features ({r['d']}) for {r['generator']}")
    offsets, total = [], 0
    for r in rows:
        offsets.append(total)
        total += int(r["n"])
    if total == 0:
        return spark.range(0).select(
            F.lit(0).cast("long").alias(key), F.lit(0).cast("long").alias("row_id"),
            F.array().cast("array<double>").alias("features"), F.lit("").alias("label"),
            F.lit("").alias("kind"), F.array().cast("array<array<double>>").alias("centres"))
    starts = F.array(*[F.lit(o).cast("long") for o in offsets])
    info = F.array(*[
        F.struct(
            F.lit(r[key]).cast("long").alias("key"), F.lit(r["generator"]).alias("generator"),
            F.lit(int(r["n"])).cast("long").alias("n"), F.lit(int(r["d"])).alias("d"),
            F.lit(int(math.floor(int(r["n"]) * float(r["ratio"] or 0.0) + 1e-9))).cast("long").alias("m"),
            F.lit(int(r["seed"])).cast("long").alias("seed"),
        )
        for r in rows
    ])
    base = spark.range(total).withColumn("_slot", F.size(F.filter(starts, lambda o: o <= F.col("id"))) - 1)
    base = base.withColumn("_spec", F.get(info, F.col("_slot"))).withColumn(
        "_c", F.col("id") - F.get(starts, F.col("_slot"))
    )
    spec = F.col("_spec")
    seed, dkey, d, gen = spec["seed"], spec["key"], spec["d"], spec["generator"]
    anomaly = F.col("_c") < spec["m"]
    dr = Draws(seed, dkey, F.col("_c"))
    centres = F.when(gen == "clusters", cluster_centres(seed, dkey, d))
    kind = F.when(gen == "mixed", mixed_kind(dr, anomaly)).otherwise(
        F.when(anomaly, F.lit("anomaly")).otherwise(F.lit("normal"))
    )
    with_kind = base.withColumn("kind", kind).withColumn("centres", centres)
    feats = (
        F.when(gen == "gaussian", gaussian_features(dr, d, anomaly))
        .when(gen == "clusters", cluster_features(dr, d, anomaly, F.col("centres")))
        .otherwise(mixed_features(dr, d, F.col("kind")))
    )
    out = with_kind.select(
        dkey.alias(key),
        F.col("_c").alias("canonical"),
        feats.alias("features"),
        F.when(anomaly, F.lit("anomaly")).otherwise(F.lit("normal")).alias("label"),
        "kind",
        "centres",
        uniform(seed, "order", dkey, F.col("_c")).alias("_order"),
    )
    shuffled = dense_index(out, [key], ["_order", "canonical"], "row_id")
    return shuffled.select(key, "row_id", "features", "label", "kind", "centres")


def spec_frame(spark: SparkSession, rows: list[tuple], key: str = "dataset") -> DataFrame:
    """Data set specs (key, generator, n, d, ratio, seed) as a small DataFrame."""
    from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

    from isospark.runtime import local_frame

    schema = StructType([
        StructField(key, LongType()), StructField("generator", StringType()), StructField("n", LongType()),
        StructField("d", IntegerType()), StructField("ratio", DoubleType()), StructField("seed", LongType()),
    ])
    return local_frame(spark, rows, schema)
