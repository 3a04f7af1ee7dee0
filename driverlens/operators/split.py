"""Exact, seeded, partition-independent train/test split.

``randomSplit`` is neither exact nor stable when partitioning changes.
Here every row gets a 64-bit hash of the seed and its content; the rows
with the smallest hashes form the test side, exactly ``ceil(f * n)`` of
them.  The hash at which the test side ends is found from counts of the
hashes alone, so rows are marked where they lie and never shuffled.  Only
when copies of one row lie on the cut are those copies counted and dealt to
both sides; since copies are indistinguishable, the result is the same
multiset however Spark partitions the input.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driverlens.session import materialize

COPIES_AT_ONCE = 1 << 16


def _copies(counted: DataFrame, count: str) -> DataFrame:
    """Every row as often as column ``count`` says, numbered from 1 in ``copy``."""
    blocks = counted.withColumn("_block", F.explode(F.expr(f"sequence(0L, ({count} - 1) div {COPIES_AT_ONCE})")))
    first = F.col("_block") * COPIES_AT_ONCE + 1
    last = F.least(F.col(count), first + (COPIES_AT_ONCE - 1))
    return blocks.withColumn("copy", F.explode(F.sequence(first, last))).drop("_block")


def exact_split(df: DataFrame, seed: int, test_fraction: float = 0.2, bucket_bits: int = 16, hash_col: str | None = None) -> DataFrame:
    """``df`` with ``split`` ('train' or 'test'); exactly ``ceil(test_fraction * n)`` rows are 'test'.

    The cut is located ``bucket_bits`` (a divisor of 64) of the hash at a
    time: at most 2^bucket_bits counts reach the driver per step.  ``df`` is
    read more than once, so it should be a stored table.  ``hash_col`` names a
    column that holds the rows' seeded hashes already.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    hashed = df.withColumn("_h", F.col(hash_col) if hash_col else F.xxhash64(F.lit(int(seed)), *columns))
    scope = hashed.select("_h") if hash_col else materialize(hashed.select("_h"), "row_hashes")
    need = test_size(scope.count(), test_fraction)
    if need == 0:
        return df.withColumn("split", F.lit("train"))

    for shift in range(64 - bucket_bits, -1, -bucket_bits):
        bucket = F.shiftright("_h", shift)
        for cut, rows in sorted(scope.groupBy(bucket).count().collect()):
            if rows >= need:
                break
            need -= rows
        scope = scope.where(bucket == cut)

    # `cut` is now a whole hash; `need` of the `rows` that have it are test rows
    side = F.when(F.col("_h") <= cut, F.lit("test")).otherwise(F.lit("train"))
    if need == rows:
        return hashed.select(*columns, side.alias("split"))
    counted = hashed.where(F.col("_h") == cut).groupBy("_h", *columns).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_h").orderBy(*columns).rowsBetween(Window.unboundedPreceding, -1)
    counted = counted.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    on_cut = F.when(F.col("_before") + F.col("copy") <= need, F.lit("test")).otherwise(F.lit("train"))
    return (
        hashed.where(F.col("_h") != cut)
        .select(*columns, side.alias("split"))
        .unionByName(_copies(counted, "_n").select(*columns, on_cut.alias("split")))
    )


def test_size(n: int, test_fraction: float = 0.2) -> int:
    return math.ceil(test_fraction * n - 1e-9)
