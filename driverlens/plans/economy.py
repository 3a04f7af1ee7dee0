"""Economic dimensions and their joins onto survey answers.

Balances are melted and matched to survey months with an as-of join;
consumer prices come from workbook cells; key rate and exchange rates are
monthly.  Every dimension is aggregated to its join key first and attached
with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.functions.dates import month_start
from driverlens.functions.text import sanitize_label
from driverlens.operators import enrich
from driverlens.operators.asof import asof_observations
from driverlens.operators.dimension import stored_dimension
from driverlens.plans.survey import region_month_scores
from driverlens.session import materialize
from driverlens.sources.tables import read_table


def melt_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """One observation (param, obs_date, value) per balance-sheet row and date column."""
    return enrich.melt_balances(read_table(spark, data_dir, "balances_wide"))


def feature_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance labels sanitized into safe feature names for reports."""
    params = melt_balances(spark, data_dir).select("param").distinct()
    return params.select("param", sanitize_label("param").alias("label"))


def balances_for_months(months: DataFrame, observations: DataFrame, direction: str) -> DataFrame:
    """As-of balance observations for distinct (year, month) rows."""
    targets = months.select(month_start("year", "month").alias("target")).distinct()
    picked = asof_observations(targets, observations, direction=direction)
    return picked.select(
        F.year("target").alias("year"), F.month("target").alias("month"), "param", "obs_date", "value"
    )


def balances_asof(spark: SparkSession, data_dir: str, direction: str) -> DataFrame:
    answers = read_table(spark, data_dir, "responses").select("year", "month")
    return balances_for_months(answers, melt_balances(spark, data_dir), direction)


def balances_asof_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each survey month and balance label, the observation nearest the first of the month."""
    return balances_asof(spark, data_dir, "nearest")


def balances_asof_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leak-free variant: the latest observation on or before the first of the month."""
    return balances_asof(spark, data_dir, "backward")


def fx_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded monthly mean of the four daily exchange rates."""
    return enrich.fx_monthly_mean(read_table(spark, data_dir, "fx_daily"))


FX_MONTHLY_MEAN_SQL = """
SELECT date_trunc('month', data)::DATE AS month, avg(USD) AS USD, avg(YEN) AS YEN, avg(EUR) AS EUR, avg(CNY) AS CNY
FROM fx_daily GROUP BY 1
"""


def fx_month_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer with its month's mean exchange rates."""
    answers = read_table(spark, data_dir, "responses").select("row_id", "year", "month")
    return enrich.fx_month_join(answers, fx_monthly_mean(spark, data_dir))


FX_MONTH_JOIN_SQL = """
WITH fx AS (
  SELECT date_trunc('month', data)::DATE AS m, avg(USD) AS USD, avg(YEN) AS YEN, avg(EUR) AS EUR, avg(CNY) AS CNY
  FROM fx_daily GROUP BY 1)
SELECT r.row_id, r.year, r.month, fx.USD, fx.YEN, fx.EUR, fx.CNY
FROM responses r LEFT JOIN fx ON fx.m = make_date(r.year, r.month, 1)
"""


def key_rate_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer with every key-rate row of its ``M.YYYY`` period (fan-out kept)."""
    answers = read_table(spark, data_dir, "responses").select("row_id", "year", "month")
    return enrich.key_rate_join(answers, read_table(spark, data_dir, "key_rate"))


KEY_RATE_JOIN_SQL = """
SELECT r.row_id, r.year, r.month, k.key_rate, k.inflation_yoy
FROM responses r LEFT JOIN key_rate k ON k.period = r.month::VARCHAR || '.' || r.year::VARCHAR
"""


def price_sheet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed consumer-price rows: period, territory code, name and four indices."""
    return enrich.price_sheet_table(read_table(spark, data_dir, "price_sheets"))


PRICE_SHEET_TABLE_SQL = """
SELECT regexp_extract(sheet, '^(\\d{2})\\((\\d{4})\\)$', 2)::INT AS year,
       regexp_extract(sheet, '^(\\d{2})\\((\\d{4})\\)$', 1)::INT AS month,
       row_no, trim(c0)::BIGINT AS code, c1 AS name,
       replace(replace(c2, ' ', ''), ',', '.')::DOUBLE AS cpi,
       replace(replace(c3, ' ', ''), ',', '.')::DOUBLE AS food,
       replace(replace(c4, ' ', ''), ',', '.')::DOUBLE AS non_food,
       replace(replace(c5, ' ', ''), ',', '.')::DOUBLE AS services
FROM price_sheets
WHERE regexp_matches(sheet, '^\\d{2}\\(\\d{4}\\)$') AND row_no >= 7 AND c0 IS NOT NULL AND trim(c0) <> ''
"""


def prices_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer with the price indices of its period and territory code."""
    answers = read_table(spark, data_dir, "responses").select("row_id", "year", "month", "code")
    out = enrich.prices_by_code(answers, price_sheet_table(spark, data_dir))
    return out.select("row_id", "year", "month", "code", *enrich.PRICE_COLUMNS)


PRICES_BY_CODE_SQL = """
WITH p AS (""" + PRICE_SHEET_TABLE_SQL + """),
best AS (SELECT year, month, code, arg_min(struct_pack(cpi, food, non_food, services), row_no) AS b FROM p GROUP BY ALL)
SELECT r.row_id, r.year, r.month, r.code, best.b.cpi AS cpi, best.b.food AS food, best.b.non_food AS non_food, best.b.services AS services
FROM responses r LEFT JOIN best ON best.year = r.year AND best.month = r.month AND best.code = r.code
"""


def prices_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each answer with the price indices of its aliased region name."""
    answers = read_table(spark, data_dir, "responses").select("row_id", "year", "month", "state")
    out = enrich.prices_by_region(answers, read_table(spark, data_dir, "region_aliases"), price_sheet_table(spark, data_dir))
    return out.select("row_id", "year", "month", "state", "matched_name", *enrich.PRICE_COLUMNS)


def region_month_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and month: mean score, the nearest balance observations and the month's mean rates."""
    # One pass over the answers: the region-month scores are written once and
    # the survey months for the as-of targets are read from them.
    scores = materialize(region_month_scores(read_table(spark, data_dir, "responses")), "region_month_scores")
    nearest = balances_for_months(scores, melt_balances(spark, data_dir), "nearest")
    fx = fx_monthly_mean(spark, data_dir)
    # Both right-hand sides are month-level dimensions (months x labels, and
    # months), attached to the region-month aggregate behind a size check.
    out = enrich.fx_month_join(scores.join(stored_dimension(nearest), ["year", "month"], "inner"), fx)
    return out.select(
        "state", "year", "month", "answers", "mean_nps", "param", "obs_date", "value", "USD", "YEN", "EUR", "CNY"
    )
