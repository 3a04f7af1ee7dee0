"""As-of joins of monthly targets onto irregular observation series.

``asof_observations`` answers, for every target date and every series, which
observation is nearest (either direction) or latest on or before the target.

Work is proportional to observations plus targets, never to fact rows:
observations are first reduced, with partial aggregation, to one candidate
per (series, month bucket) - the latest observation up to each first-of-month
and the earliest one from each first-of-month.  Only those few candidates and
the distinct targets meet in a window per series, so a series holding most of
the observations costs one aggregate, not one oversized task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ceil_month(d):
    first = F.trunc(d, "month")
    return F.when(d == first, first).otherwise(F.add_months(first, 1))


def asof_observations(
    targets: DataFrame,
    observations: DataFrame,
    target_col: str = "target",
    series_col: str = "param",
    date_col: str = "obs_date",
    value_col: str = "value",
    direction: str = "nearest",
) -> DataFrame:
    """One row per (distinct target, distinct series) with the chosen observation.

    ``targets`` holds first-of-month dates in ``target_col`` plus any key
    columns that identify them; ``observations`` holds (series, date, value).
    ``direction`` is ``"nearest"`` (smallest absolute day distance, ties to
    the earlier date) or ``"backward"`` (latest date on or before the target).
    A null value at the chosen date is returned as is; with no qualifying
    observation the date and value are null.  Targets must be first days of
    months, which is what makes the month buckets exact.
    """
    if direction not in ("nearest", "backward"):
        raise ValueError("direction must be 'nearest' or 'backward'")
    obs = observations.select(
        F.col(series_col).alias("_series"), F.col(date_col).alias("_d"), F.col(value_col).alias("_v")
    ).where(F.col("_d").isNotNull())

    # Latest observation in each (previous first-of-month, this first-of-month] bucket.
    back = obs.groupBy("_series", _ceil_month(F.col("_d")).alias("_m")).agg(
        F.max(F.struct(F.col("_d"), F.col("_v"))).alias("_back")
    )
    # Earliest observation in each [first-of-month, next first-of-month) bucket.
    fwd = obs.groupBy("_series", F.trunc(F.col("_d"), "month").alias("_m")).agg(
        F.min(F.struct(F.col("_d"), F.col("_v"))).alias("_fwd")
    )
    series = obs.select("_series").distinct()

    months = targets.select(F.col(target_col).cast("date").alias("_m")).where("_m is not null").distinct()
    if not months.where(F.dayofmonth("_m") != 1).isEmpty():
        raise ValueError("as-of targets must be first days of months")
    # The result has a row for every month and series, and so does this grid.
    grid = series.crossJoin(months).withColumn("_is_target", F.lit(True))
    candidates = back.join(fwd, ["_series", "_m"], "full").withColumn("_is_target", F.lit(False))
    cells = grid.unionByName(candidates, allowMissingColumns=True)

    # Candidates sort before a target of the same month: the backward bucket
    # ending at the target and the forward bucket starting there both qualify.
    upto = Window.partitionBy("_series").orderBy(F.col("_m"), F.col("_is_target")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ahead = Window.partitionBy("_series").orderBy(F.col("_m").desc(), F.col("_is_target")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    cells = cells.withColumn("_b", F.max("_back").over(upto))
    if direction == "nearest":
        cells = cells.withColumn("_f", F.min("_fwd").over(ahead))
    picked = cells.where(F.col("_is_target"))
    if direction == "nearest":
        db = F.datediff(F.col("_m"), F.col("_b._d"))
        df_ = F.datediff(F.col("_f._d"), F.col("_m"))
        use_back = F.col("_f").isNull() | (F.col("_b").isNotNull() & (db <= df_))
        chosen = F.when(use_back, F.col("_b")).otherwise(F.col("_f"))
    else:
        chosen = F.col("_b")
    return picked.select(
        F.col("_m").alias(target_col),
        F.col("_series").alias(series_col),
        chosen["_d"].alias(date_col),
        chosen["_v"].alias(value_col),
    )
