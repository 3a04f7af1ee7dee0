"""Questions about the score itself: which answers to trust, when it left its usual course, and what moves it later."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driverlens.functions.dates import month_start
from driverlens.functions.text import blank_to_null, collapse_space, ustrip
from driverlens.operators.dimension import stored_dimension
from driverlens.plans.macro import macro_month_table
from driverlens.session import materialize, output_path, ship_package
from driverlens.sources.tables import read_table

LEAST_MONTHS = 12
SEASON_MONTHS = 36
ANOMALY = 2.5


def clean_answers(answers: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct answers with tidy region names, and ``problem``: why an answer cannot be used, else null.

    A region known under exactly one name, whatever its case and spacing, gets
    that name.  Answers that share an id but differ are in conflict.
    """
    tidy = lambda c: blank_to_null(collapse_space(c))
    known = regions.select(F.lower(tidy("state")).alias("_name"), F.col("state").alias("_known")).where("_name is not null")
    known = known.groupBy("_name").agg(F.max("_known").alias("_known"), F.count("*").alias("_names")).where("_names = 1")
    named = answers.withColumn("state", tidy("state")).withColumn("_name", F.lower("state"))
    named = named.join(stored_dimension(known), "_name", "left").withColumn("state", F.coalesce("_known", "state"))
    distinct = materialize(named.select(answers.columns).distinct(), "distinct_answers")
    repeated = distinct.where("row_id is not null").groupBy("row_id").count().where("count > 1")
    repeated = repeated.select("row_id", F.lit(True).alias("_conflict"))
    score = F.col("nps").isNull() | F.isnan("nps") | ~F.col("nps").between(0, 10)
    month = F.col("month").isNull() | ~F.col("month").between(1, 12)
    problem = F.when(score, "score").when(month, "month").when(F.col("_conflict"), "conflict")
    return distinct.join(stored_dimension(repeated), "row_id", "left").select(*answers.columns, problem.alias("problem"))


def clean_survey_answers(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every distinct answer, tidied; usable ones and the others are also written as tables of their own."""
    cleaned = materialize(clean_answers(read_table(spark, data_dir, "responses"), read_table(spark, data_dir, "regions")), "cleaned_answers")
    base = output_path(spark, "survey_answers", out_dir)
    cleaned.where("problem is null").drop("problem").write.mode("overwrite").parquet(base + "/clean")
    cleaned.where("problem is not null").write.mode("overwrite").parquet(base + "/quarantine")
    return cleaned


def _expected(series: pd.DataFrame) -> pd.DataFrame:
    """Adds to one series of months its fitted trend and season, and each month's distance from it."""
    series = series.sort_values(["year", "month"])
    months, expected, z = len(series), np.full(len(series), np.nan), np.full(len(series), np.nan)
    if months >= LEAST_MONTHS:
        time = (12 * series["year"] + series["month"]).to_numpy(float)
        terms = [np.ones(months), time - time.mean()]
        if months >= SEASON_MONTHS:
            terms += [(series["month"] == m).to_numpy(float) for m in range(2, 13)]
        weight, mean = np.sqrt(series["answers"].to_numpy(float)), series["mean_nps"].to_numpy()
        level = np.average(mean, weights=weight**2)  # fitting what lies above it keeps large scores precise
        terms = np.column_stack(terms)
        fitted = np.linalg.lstsq(terms * weight[:, None], (mean - level) * weight, rcond=None)[0]
        expected = level + terms @ fitted
        apart = (mean - expected) * weight
        spread = np.sqrt((apart**2).mean())
        if spread > 1e-9 * (1 + abs(level)):
            z = apart / spread
    return series.assign(expected=expected, z=z)


def unusual_months(answers: DataFrame, threshold: float = ANOMALY) -> DataFrame:
    """Per region and for the country: every month's mean score beside its trend and season, and whether it left them.

    ``z`` is the distance from the fit in usual distances, more answers
    weighing more.  Series of less than a year, or that fit perfectly, have none.
    """
    ship_package(answers.sparkSession)
    region = F.nullif(ustrip("state"), F.lit("")).alias("state")
    scored = answers.where("nps is not null").dropDuplicates()
    regions = scored.groupBy(region, "year", "month").agg(F.count("*").alias("answers"), F.sum("nps").alias("total"))
    regions = materialize(regions, "region_month_totals")  # both levels read it; the answers are compared once
    country = regions.groupBy("year", "month").agg(F.sum("answers").alias("answers"), F.sum("total").alias("total"))
    both = regions.where("state is not null").withColumn("level", F.lit("region")).unionByName(
        country.withColumns({"state": F.lit(None).cast("string"), "level": F.lit("country")})
    )
    monthly = both.select("level", "state", "year", "month", "answers", (F.col("total") / F.col("answers")).alias("mean_nps"))
    schema = "level string, state string, year int, month int, answers bigint, mean_nps double, expected double, z double"
    fitted = monthly.groupBy("level", "state").applyInPandas(_expected, schema)  # a series has one row a month
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    z = F.round(known("z"), 3)
    return fitted.select("level", "state", "year", "month", "answers", "mean_nps", known("expected").alias("expected"), z.alias("z"), (F.abs(z) >= threshold).alias("is_anomaly"))


def score_anomalies(spark: SparkSession, data_dir: str, threshold: float = ANOMALY) -> DataFrame:
    """Months in which the score of a region or the country left its own trend and season."""
    return unusual_months(read_table(spark, data_dir, "responses"), threshold)


def _changes(monthly: DataFrame, *keys: str) -> DataFrame:
    """``monthly(*keys, month, value)`` as changes from the calendar month before; months without one are left out."""
    before = monthly.select(*keys, F.add_months("month", 1).alias("month"), F.col("value").alias("_before"))
    return monthly.join(before, [*keys, "month"]).select(*keys, "month", (F.col("value") - F.col("_before")).alias("change"))


def lagged_correlations(scores: DataFrame, factors: DataFrame, max_lag: int = 12) -> DataFrame:
    """How monthly changes of each factor go with the score's change 0 to ``max_lag`` months later.

    ``scores(month, value)`` and ``factors(factor, month, value)`` hold a row
    for each month; null values are missing.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    moved = _changes(factors.where("value is not null"), "factor").select("factor", "month", "change", lags)
    moved = moved.select("factor", "lag", F.add_months("month", F.col("lag")).alias("month"), F.col("change").alias("x"))
    pairs = moved.join(_changes(scores.where("value is not null")).withColumnRenamed("change", "y"), "month")
    varied = (F.count("*") >= 3) & (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    correlation = F.try_divide(F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y"))
    found = pairs.groupBy("factor", "lag").agg(F.count("*").alias("months"), F.when(varied, correlation).alias("correlation"))
    every = factors.select("factor").distinct().select("factor", lags).join(found, ["factor", "lag"], "left")
    strongest = F.row_number().over(Window.partitionBy("factor").orderBy(F.abs("correlation").desc_nulls_last(), "lag"))
    return every.select(
        "factor",
        "lag",
        F.coalesce("months", F.lit(0)).cast("long").alias("months"),
        "correlation",
        ((strongest == 1) & F.col("correlation").isNotNull()).alias("is_strongest"),
    )


def delayed_drivers(spark: SparkSession, data_dir: str, max_lag: int = 12) -> DataFrame:
    """For every monthly indicator, how many months after its changes the survey score moves."""
    answers = read_table(spark, data_dir, "responses").dropDuplicates()
    scores = answers.groupBy(month_start("year", "month").alias("month")).agg(F.avg("nps").alias("value"))
    macro = macro_month_table(spark, data_dir)
    rates = read_table(spark, data_dir, "key_rate")
    rates = rates.withColumn("month", F.try_to_date(F.concat(F.lit("1."), F.col("period")), "d.M.yyyy")).drop("period")
    long = None
    for table in (macro, rates):
        values = [c for c in table.columns if c != "month"]
        table = table.select("month", *[F.col(c).cast("double").alias(c) for c in values])
        table = table.unpivot("month", values, "factor", "value")
        long = table if long is None else long.unionByName(table)
    monthly = long.where("month is not null").groupBy("factor", "month").agg(F.avg("value").alias("value"))
    return lagged_correlations(materialize(scores, "monthly_scores"), materialize(monthly, "monthly_factors"), max_lag)
