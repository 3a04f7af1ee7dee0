"""Weather features per region and survey month.

The monthly summary is computed from the daily table alone (its size does
not grow with the survey) and then attached to answers with a checked
broadcast.  "Monthly" means a two-month window: the previous month and the
month itself.  The three ``_sum`` columns are means of the daily values,
named as the features have always been named.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.functions.dates import month_start
from driverlens.operators.dimension import stored_dimension
from driverlens.session import materialize
from driverlens.sources.batches import commit_batch, committed_batches, read_batches
from driverlens.sources.tables import WEATHER_MEASURES

# Output name of the window mean of each daily measure.
MEAN_NAMES = {
    "temp_max": "temp_max_avg",
    "temp_min": "temp_min_avg",
    "precipitation": "precipitation_sum",
    "wind_speed_max": "wind_speed_max_avg",
    "humidity_max": "humidity_max_avg",
    "humidity_mean": "humidity_mean_avg",
    "cloudcover": "cloudcover_avg",
    "solar_radiation": "solar_radiation_sum",
    "snowfall": "snowfall_sum",
}

# WMO weather codes of the four day categories; other codes count nowhere.
WEATHER_CATEGORIES = {
    "days_clear": [0],
    "days_cloudy": [1, 2, 3],
    "days_rain_drizzle": [45, 51, 53, 55, 56, 57, 61, 63, 65, 66, 67, 80, 81, 82],
    "days_snow": [48, 71, 73, 75, 77, 85, 86],
}

FEATURES = list(MEAN_NAMES.values()) + list(WEATHER_CATEGORIES)
SUMMARY_COLUMNS = ["state", "year", "month"] + FEATURES


def _window_aggregates():
    means = [F.avg(m).alias(MEAN_NAMES[m]) for m in WEATHER_MEASURES]
    counts = [F.count_if(F.col("weathercode").isin(codes)).alias(name) for name, codes in WEATHER_CATEGORIES.items()]
    return means + counts


def _by_window_month(daily: DataFrame) -> DataFrame:
    """Each distinct daily row counted for its own month and the month after."""
    m = F.trunc(F.col("date"), "month")
    return daily.dropDuplicates().withColumn("_key", F.explode(F.array(m, F.add_months(m, 1))))


def _finish(df: DataFrame) -> DataFrame:
    return df.select(
        "state",
        F.year("_key").alias("year"),
        F.month("_key").alias("month"),
        *[F.col(c) for c in MEAN_NAMES.values()],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in WEATHER_CATEGORIES],
    )


def weather_monthly_summary(daily: DataFrame) -> DataFrame:
    """Per state and month M whose window lies inside the state's data: means and day counts.

    Keys are every month M such that M and the month before lie between the
    state's first and last data month, so a gap in the data still yields a
    row (null means, zero counts).
    """
    agg = _by_window_month(daily).groupBy("state", "_key").agg(*_window_aggregates())
    span = daily.groupBy("state").agg(
        F.min(F.trunc("date", "month")).alias("_first"), F.max(F.trunc("date", "month")).alias("_last")
    )
    keys = span.where(F.add_months("_first", 1) <= F.col("_last")).select(
        "state",
        F.explode(F.sequence(F.add_months("_first", 1), F.col("_last"), F.expr("INTERVAL 1 MONTH"))).alias("_key"),
    )
    return _finish(keys.join(agg, ["state", "_key"], "left"))


def weather_for_keys(daily: DataFrame, keys: DataFrame) -> DataFrame:
    """The window summary of given (state, year, month) keys; a key with no rows gets null means and zero counts."""
    k = keys.select("state", month_start("year", "month").alias("_key")).distinct()
    wanted_states = k.select("state").distinct()
    rows = _by_window_month(daily.join(stored_dimension(wanted_states), "state", "left_semi"))
    agg = rows.join(stored_dimension(k), ["state", "_key"], "left_semi").groupBy("state", "_key").agg(*_window_aggregates())
    return _finish(k.join(agg, ["state", "_key"], "left"))


def weather_join(answers: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach the 13 weather features by exact (state, year, month); no match gives nulls."""
    return answers.join(stored_dimension(summary.select(*SUMMARY_COLUMNS)), ["state", "year", "month"], "left")


def expand_to_daily(answers: DataFrame, daily: DataFrame) -> DataFrame:
    """One row per answer and weather day of the answer's own calendar month in its region.

    The days of a region and month are gathered in one row of a small table, so
    every answer is looked up once and stays where it lies, even when one region
    holds most of them.
    """
    day_cols = [c for c in daily.columns if c != "state"]
    days = F.collect_list(F.struct(*day_cols)).alias("_days")
    months = daily.groupBy("state", F.trunc("date", "month").alias("_month")).agg(days)
    keyed = answers.withColumn("_month", month_start("year", "month"))
    joined = keyed.join(stored_dimension(months, row_cells=31 * len(day_cols)), ["state", "_month"], "inner")
    return joined.select(*answers.columns, F.inline("_days"))


DAILY_MEASURES = ["weathercode", *WEATHER_MEASURES]
COMPLETED_SCHEMA = "state string, date date, weathercode int, " + ", ".join(f"{m} double" for m in WEATHER_MEASURES) + ", filled int"


def fill_from_fetched(daily: DataFrame, fetched: DataFrame) -> DataFrame:
    """One row per state and day of either table; ``filled`` counts the measures taken from ``fetched``.

    A stored value always wins.  A measure that ``daily`` lacks comes from the
    latest payload that has it, by ``fetched_at`` and then ``path``; of several
    values for a day the largest counts.  NaN is a missing value.
    """
    stored = daily.select("state", "date", F.lit(None).cast("timestamp_ntz").alias("fetched_at"), F.lit(None).cast("string").alias("path"), *DAILY_MEASURES, F.lit(True).alias("_stored"))
    both = stored.unionByName(fetched.select("state", "date", "fetched_at", "path", *DAILY_MEASURES, F.lit(False).alias("_stored")))
    candidate = lambda m: F.struct("_stored", "fetched_at", "path", F.col(m).alias("value"))
    has_value = lambda m: F.col(m).isNotNull() & ~F.isnan(m)
    best = both.groupBy("state", "date").agg(*[F.max(F.when(has_value(m), candidate(m))).alias(m) for m in DAILY_MEASURES])
    filled = sum(F.when(F.col(f"{m}._stored"), 0).when(F.col(m).isNotNull(), 1).otherwise(0) for m in DAILY_MEASURES)
    return best.select("state", "date", *[F.col(f"{m}.value").alias(m) for m in DAILY_MEASURES], filled.cast("int").alias("filled"))


def surveyed_keys(answers: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct (state, year, month) of the answers whose state is a known region (exact text)."""
    keys = answers.select("state", "year", "month").distinct()
    return keys.join(stored_dimension(regions.select("state")), "state", "left_semi")


def missing_weather_keys(answers: DataFrame, regions: DataFrame, stored: DataFrame) -> DataFrame:
    """Surveyed region-month keys absent from the stored summary, with coordinates and fetch range."""
    keys = surveyed_keys(answers, regions).join(stored.select("state", "year", "month"), ["state", "year", "month"], "left_anti")
    first = month_start("year", "month")
    return keys.join(stored_dimension(regions.select("state", "latitude", "longitude")), "state", "inner").select(
        "state", "year", "month", "latitude", "longitude",
        F.add_months(first, -1).alias("start_date"),
        F.last_day(first).alias("end_date"),
    )


SUMMARY_SCHEMA = (
    "state string, year int, month int, "
    + ", ".join(f"{c} double" for c in MEAN_NAMES.values())
    + ", "
    + ", ".join(f"{c} bigint" for c in WEATHER_CATEGORIES)
)


def read_stored_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored summary: every committed batch under ``table_dir`` (none yet gives an empty table)."""
    return read_batches(spark, table_dir, committed_batches(spark, table_dir), SUMMARY_SCHEMA)


def refresh_weather_summary(spark: SparkSession, answers: DataFrame, regions: DataFrame, daily: DataFrame, table_dir: str) -> DataFrame:
    """Append summaries of surveyed keys not yet stored; stored rows are never recomputed.

    New rows are a batch that counts once it is committed, so a run stopped at
    any point leaves either no trace in the table or the whole batch.
    Rerunning finds no missing keys and adds nothing.
    """
    stored = read_stored_summary(spark, table_dir)
    missing = surveyed_keys(answers, regions).join(stored.select("state", "year", "month"), ["state", "year", "month"], "left_anti")
    # The missing keys (a few per region and month) are written once, so the
    # answers are scanned once however often the keys are used below.
    missing = materialize(missing, "missing_weather_keys")
    new_rows = materialize(weather_for_keys(daily, missing).select(*SUMMARY_COLUMNS), "new_weather_summary")
    if not new_rows.isEmpty():
        commit_batch(new_rows, table_dir, uuid.uuid4().hex)
    return read_stored_summary(spark, table_dir)
