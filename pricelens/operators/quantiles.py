"""Exact interpolated quantiles for groups of any size.

Spark's ``percentile`` merges a value -> count map per group in one task: memory grows
with the group's distinct values.  This operator gives the same results (the same
interpolation, ``(hi - pos) * v_lo + (pos - lo) * v_hi`` at ``pos = p * (n - 1)``)
without holding a group in one place:

1. values are counted per (group, value), combined map-side;
2. the distinct values are cut into value buckets (about 1/16 of an octave wide, in
   sign-aware log scale), counted per (group, bucket), and each bucket gets the running
   count of the buckets below it (a window over at most a few thousand buckets per group);
3. each target rank is located in its bucket, and only the values of those buckets are
   ranked, bucket by bucket.

A hot group is therefore spread over many buckets and tasks; every step spills.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def value_bucket(v: Column, per_octave: int = 16) -> Column:
    """Monotone bucket of a value: sign-aware, ``per_octave`` buckets per power of two."""
    mag = F.floor(F.log2(F.abs(v)) * per_octave)
    return (F.when(v > 0, F.lit(10_000_000) + mag)
            .when(v < 0, -(F.lit(10_000_000) + mag))
            .otherwise(F.lit(0))).cast("long")


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    probs: Sequence[float], per_octave: int = 16,
                    interpolate: bool = True) -> DataFrame:
    """Per group of ``keys``: ``q`` = array of the interpolated quantiles at ``probs``
    (doubles, NULL when the group has no non-NULL value), like ``percentile``.

    Without ``interpolate`` each is the value at or just below its rank, which is one of
    the group's own values.
    """
    keys = list(keys)
    v = F.col(value).cast("double")
    counted = (df.where(v.isNotNull()).select(*keys, v.alias("v"))
               .groupBy(*keys, "v").agg(F.count(F.lit(1)).alias("c"))
               .withColumn("b", value_bucket(F.col("v"), per_octave)))
    per_bucket = counted.groupBy(*keys, "b").agg(F.sum("c").alias("bc"))
    w = Window.partitionBy(*keys).orderBy("b")
    per_bucket = per_bucket.select(
        *keys, "b", "bc",
        F.coalesce(F.sum("bc").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("off"),
        F.sum("bc").over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("n"))
    # Target ranks (0-based) of every quantile: floor and ceil of p * (n - 1).
    targets = per_bucket.select(*keys, "n").distinct().select(
        *keys, "n", F.explode(F.array(*[
            F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)
        ])).alias("t"))
    targets = targets.select(*keys, "n", F.col("t.i").alias("i"),
                             (F.col("t.p") * (F.col("n") - 1)).alias("pos"))
    ranks = targets.select(*keys, "i", "pos", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.floor("pos").cast("long").alias("r")),
        F.struct(F.lit(1).alias("side"), F.ceil("pos").cast("long").alias("r")))).alias("x"))
    ranks = ranks.select(*keys, "i", "pos", F.col("x.side").alias("side"), F.col("x.r").alias("r"))
    located = ranks.join(per_bucket, keys).where(
        (F.col("r") >= F.col("off")) & (F.col("r") < F.col("off") + F.col("bc"))).select(
        *keys, "i", "pos", "side", "r", "b", "off")
    # Rank the values inside the buckets that hold a target (one window per bucket).
    wanted = counted.join(located.select(*keys, "b").distinct(), keys + ["b"], "left_semi")
    wb = Window.partitionBy(*keys, "b").orderBy("v")
    ranked = wanted.select(*keys, "b", "v", F.sum("c").over(
        wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("cum"))
    hit = located.join(ranked, keys + ["b"]).where(F.col("off") + F.col("cum") > F.col("r"))
    picked = hit.groupBy(*keys, "i", "pos", "side").agg(F.min("v").alias("v"))
    sides = picked.groupBy(*keys, "i", "pos").agg(
        F.max(F.when(F.col("side") == 0, F.col("v"))).alias("v_lo"),
        F.max(F.when(F.col("side") == 1, F.col("v"))).alias("v_hi"))
    lo, hi, pos = F.floor("pos"), F.ceil("pos"), F.col("pos")
    own = (lo == hi) | (F.col("v_lo") == F.col("v_hi")) | F.lit(not interpolate)
    q = F.when(own, F.col("v_lo")).otherwise(
        (hi - pos) * F.col("v_lo") + (pos - lo) * F.col("v_hi"))
    per_q = sides.select(*keys, "i", q.alias("q"))
    return per_q.groupBy(*keys).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("i", "q"))), lambda x: x["q"]).alias("q"))


CELLS_AT_ONCE = 2_000_000


def running_quantiles(day: np.ndarray, days: int, values: np.ndarray, counts: np.ndarray,
                      probs: Sequence[float]) -> np.ndarray:
    """The quantiles of all values up to each day, interpolated like ``percentile``.

    ``values`` came ``counts`` times on each ``day`` (from 0).  One row per day and one column
    per entry of ``probs``; NaN before the first value.
    """
    out = np.full((days, len(probs)), np.nan)
    distinct, at = np.unique(values, return_inverse=True)
    if not len(distinct):
        return out
    order = np.argsort(day, kind="stable")
    day, at, counts = day[order], at[order], counts[order]
    before, step = np.zeros(len(distinct), np.int64), max(1, CELLS_AT_ONCE // len(distinct))
    for begin in range(0, days, step):
        n = min(step, days - begin)
        own = slice(*np.searchsorted(day, [begin, begin + n]))
        grid = np.zeros((n, len(distinct)), np.int64)
        np.add.at(grid, (day[own] - begin, at[own]), counts[own])
        grid[0] += before
        before = np.cumsum(grid, axis=0, out=grid)[-1].copy()
        upto = np.cumsum(grid, axis=1, out=grid)
        some = upto[:, -1] > 0
        for i, p in enumerate(probs):
            place = p * (upto[some, -1] - 1)
            low, high = np.floor(place), np.ceil(place)
            a, b = (distinct[(upto[some] <= rank[:, None]).sum(axis=1)].astype(float) for rank in (low, high))
            out[begin:begin + n][some, i] = np.where((low == high) | (a == b), a, (high - place) * a + (place - low) * b)
    return out
