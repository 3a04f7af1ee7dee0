"""Mix sources to target weights by repeating documents a Poisson number of times.

A source that should be larger than it is gets a repetition rate above 1, one
that should be smaller a rate below 1.  Each document is repeated by a draw
from a Poisson distribution with its source's rate.  The draw inverts the
distribution at a hash of seed and document id, so a rerun, or a task that is
run again, repeats the same documents.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.session import materialize, ship_package

EVENNESS = 0.7
SEED = 17


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """A Poisson distribution as its first count and the chances of at most that count, the next, ...

    Counts whose total chance is below 1e-12 on either side are left out.
    """
    if not rate > 0:
        return 0, []
    spread = 8 * math.sqrt(rate) + 30
    first = max(0, int(rate - spread))
    counts = np.arange(first, int(rate + spread) + 1)
    logs = counts * math.log(rate) - rate - np.array([math.lgamma(k + 1) for k in counts])
    return first, np.cumsum(np.exp(logs)).tolist()


def target_weights(sizes: DataFrame, evenness: float = EVENNESS) -> DataFrame:
    """``(source, weight)`` from ``sizes(source, size)``: shares drawn towards each other.

    1 keeps the sources' shares and 0 makes them equal.
    """
    return sizes.select("source", F.pow(F.col("size").cast("double"), F.lit(evenness)).alias("weight"))


def source_sizes(docs: DataFrame) -> DataFrame:
    """``(source, size)``: bytes of text per source, one more for every document; null is a source."""
    size = F.sum(F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1)
    return materialize(docs.groupBy("source").agg(size.alias("size")), "source_sizes")


def repetition_rates(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    """``(source, rate, first, steps)`` that keep the total size and give every source its weight.

    Sources without a weight, or one that is null or not positive, get rate 0.
    """
    ship_package(sizes.sparkSession)
    weights = weights.where("weight > 0").select(F.col("source").alias("_source"), "weight")
    rates = sizes.join(weights, F.col("source").eqNullSafe(F.col("_source")), "left")
    totals = rates.where("weight is not null").agg(F.sum("weight").alias("weight")).crossJoin(sizes.agg(F.sum("size").alias("size")))
    total = totals.first()
    scale = float(total["size"] or 0) / (total["weight"] or 1.0)
    rates = rates.select("source", F.coalesce(F.col("weight") * scale / F.col("size"), F.lit(0.0)).alias("rate"))

    @F.pandas_udf("first int, steps array<double>")
    def steps(rate: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([poisson_steps(r) for r in rate], columns=["first", "steps"])

    return materialize(rates.withColumn("_steps", steps("rate")).select("source", "rate", "_steps.*"), "source_rates")


def mix_sources(
    docs: DataFrame, weights: DataFrame | None = None, seed: int = SEED, copy: str | None = "copy"
) -> DataFrame:
    """Rows of ``docs(doc_id, text, source, ...)``, repeated to the target weights and shuffled.

    ``weights(source, weight)`` default to :func:`target_weights`.  The mix is
    about as large as ``docs``.  All columns pass.  Column ``copy`` numbers the
    repetitions of a row from 0 and replaces an input column of that name; with
    None there is no such column.  Repeated rows are repeated alike.  Rows
    without an id share one draw; a null source is a source like any other.
    """
    sizes = source_sizes(docs)
    rates = repetition_rates(sizes, target_weights(sizes) if weights is None else weights)
    rates = rates.select(F.col("source").alias("rated"), "first", "steps")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit("\0null"))
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) + 0.5) / float(2**53)
    # whole rows travel in one column, so that no name of theirs can clash
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), "source", key.alias("key"), draw.alias("draw"))
    times = F.col("first") + F.size(F.filter("steps", lambda chance: chance < F.col("draw")))
    copies = (
        rows.join(rates, F.col("source").eqNullSafe(F.col("rated")))
        .select("row", "key", times.alias("times"))
        .where("times > 0")
        .select("row", "key", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("number"))
        .select("row", "number", F.xxhash64(F.lit(seed + 1), "key", "number").alias("place"))
    )
    shuffled = copies.repartition("place").sortWithinPartitions("place")
    columns = [F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != (copy or "").lower()]
    return shuffled.select(*columns, *([F.col("number").alias(copy)] if copy else []))


def source_mix_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed so that small sources weigh more, in training order within each file."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
