"""Economic enrichment of survey answers: balances, prices, key rate, exchange rates.

Each dimension is reduced to one row per join key before it meets the
answers (aggregate before join), and is attached with a size-checked
broadcast so the answer table is scanned once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.functions.dates import month_start, period_key_dot
from driverlens.functions.text import blank_to_null, collapse_space, parse_locale_number, ustrip
from driverlens.operators.dimension import stored_dimension
from driverlens.sources.tables import CURRENCIES, DATE_COLUMN

PRICE_COLUMNS = ["cpi", "food", "non_food", "services"]


# ---------------------------------------------------------------- balances

def melt_balances(wide: DataFrame, label_col: str = "label") -> DataFrame:
    """Unpivot the wide balance sheet to (param, obs_date, value).

    Columns null in every row are dropped first (one aggregate decides which);
    columns not named ``d_YYYY_MM_DD`` are dropped; null cells stay.
    """
    date_cols = [c for c in wide.columns if DATE_COLUMN.match(c)]
    if not date_cols:
        return wide.sparkSession.createDataFrame([], "param string, obs_date date, value double")
    counts = wide.agg(*[F.count(F.col(c)).alias(c) for c in date_cols]).first()
    kept = [c for c in date_cols if counts[c] > 0]
    if not kept:
        return wide.sparkSession.createDataFrame([], "param string, obs_date date, value double")
    long = wide.select(F.col(label_col).alias("param"), *[F.col(c) for c in kept]).unpivot(
        ["param"], kept, "column", "value"
    )
    obs_date = F.to_date(F.regexp_replace(F.substring(F.col("column"), 3, 10), "_", "-"), "yyyy-MM-dd")
    return long.select("param", obs_date.alias("obs_date"), F.col("value").cast("double").alias("value"))


# ---------------------------------------------------------------- prices

SHEET_NAME = r"^(\d{2})\((\d{4})\)$"


def price_sheet_table(cells: DataFrame, first_data_row: int = 7) -> DataFrame:
    """Typed consumer-price rows from workbook cells of sheets named ``MM(YYYY)``.

    Rows before ``first_data_row`` are banner and header; rows with a blank
    territory code are subtotals and are dropped.  A kept row whose code or
    index is not a number fails the job; a null or blank index cell gives null.
    """
    kept = cells.where(F.col("sheet").rlike(SHEET_NAME) & (F.col("row_no") >= first_data_row)).where(
        F.col("c0").isNotNull() & (F.length(ustrip("c0")) > 0)
    )
    code_text = ustrip("c0")
    code = F.when(code_text.rlike(r"^[+-]?\d+$"), code_text.try_cast("bigint"))

    # Checked in a filter, which runs whichever columns are read later.  A missing index stays null.
    indices = {"c2": "cpi", "c3": "food", "c4": "non_food", "c5": "services"}
    problem = F.when(code.isNull(), "territory code")
    for cell, name in indices.items():
        problem = problem.when(blank_to_null(cell).isNotNull() & parse_locale_number(cell).isNull(), name)
    where = F.concat(F.lit(" in price sheet "), F.col("sheet"), F.lit(" row "), F.col("row_no").cast("string"))
    failure = F.raise_error(F.concat(F.lit("bad "), problem, where)).cast("boolean")

    return kept.where(F.when(problem.isNotNull(), failure).otherwise(True)).select(
        F.regexp_extract("sheet", SHEET_NAME, 2).cast("int").alias("year"),
        F.regexp_extract("sheet", SHEET_NAME, 1).cast("int").alias("month"),
        F.col("row_no"),
        code.alias("code"),
        F.col("c1").alias("name"),
        *(parse_locale_number(cell).cast("double").alias(name) for cell, name in indices.items()),
    )


def _first_row(prices: DataFrame, keys: list[str]) -> DataFrame:
    """One price row per key: the lowest ``row_no``."""
    best = F.min(F.struct("row_no", *PRICE_COLUMNS)).alias("_p")
    return prices.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_p.{c}").alias(c) for c in PRICE_COLUMNS])


def prices_by_code(answers: DataFrame, prices: DataFrame) -> DataFrame:
    """Attach the four indices of the answer's period and territory code (first row wins)."""
    dim = _first_row(prices.where(F.col("code").isNotNull()), ["year", "month", "code"])
    return answers.join(stored_dimension(dim), ["year", "month", "code"], "left")


def matched_region_name(answers: DataFrame, aliases: DataFrame, state_col: str = "state") -> DataFrame:
    """Add ``matched_name``: the alias of the state for that year, else its all-years alias, else the state."""
    aliases = aliases.dropDuplicates(["name", "year"])
    by_year = aliases.where(F.col("year").isNotNull()).select(
        F.col("name").alias("_ay_name"), F.col("year").alias("_ay_year"), F.col("alias").alias("_ay_alias")
    )
    any_year = aliases.where(F.col("year").isNull()).select(
        F.col("name").alias("_a_name"), F.col("alias").alias("_a_alias")
    )
    out = answers.join(
        stored_dimension(by_year),
        (F.col(state_col) == F.col("_ay_name")) & (F.col("year") == F.col("_ay_year")),
        "left",
    ).join(stored_dimension(any_year), F.col(state_col) == F.col("_a_name"), "left")
    return out.withColumn("matched_name", F.coalesce("_ay_alias", "_a_alias", state_col)).drop(
        "_ay_name", "_ay_year", "_ay_alias", "_a_name", "_a_alias"
    )


def region_price_dimension(prices: DataFrame) -> DataFrame:
    """(year, month, name_key) -> indices, where a trimmed-name match beats a space-collapsed one."""
    first = prices.select("year", "month", ustrip("name").alias("name_key"), F.lit(1).alias("pass"), "row_no", *PRICE_COLUMNS)
    second = prices.select("year", "month", collapse_space("name").alias("name_key"), F.lit(2).alias("pass"), "row_no", *PRICE_COLUMNS)
    both = first.unionByName(second).where(F.col("name_key").isNotNull())
    best = F.min(F.struct("pass", "row_no", *PRICE_COLUMNS)).alias("_p")
    return both.groupBy("year", "month", "name_key").agg(best).select(
        "year", "month", "name_key", *[F.col(f"_p.{c}").alias(c) for c in PRICE_COLUMNS]
    )


def prices_by_region(answers: DataFrame, aliases: DataFrame, prices: DataFrame, state_col: str = "state") -> DataFrame:
    """Attach indices by aliased region name: trimmed sheet name first, space-collapsed second."""
    named = matched_region_name(answers, aliases, state_col)
    dim = stored_dimension(region_price_dimension(prices))
    joined = named.join(
        dim,
        (named["year"] == dim["year"]) & (named["month"] == dim["month"]) & (named["matched_name"] == dim["name_key"]),
        "left",
    )
    return joined.select(*[named[c] for c in named.columns], *[dim[c] for c in PRICE_COLUMNS])


# ---------------------------------------------------------------- key rate

def key_rate_join(answers: DataFrame, key_rate: DataFrame) -> DataFrame:
    """Left-join every key-rate row whose ``M.YYYY`` period equals the answer's month (fan-out kept)."""
    rate_cols = [c for c in key_rate.columns if c != "period"]
    dim = key_rate.select(F.col("period").alias("_period"), *rate_cols)
    keyed = answers.withColumn("_period", period_key_dot("year", "month"))
    return keyed.join(stored_dimension(dim), "_period", "left").drop("_period")


# ---------------------------------------------------------------- exchange rates

def fx_monthly_mean(fx: DataFrame, date_col: str = "data", currencies: list[str] = CURRENCIES) -> DataFrame:
    """Unrounded monthly mean of each currency over the rows present (nulls skipped)."""
    return fx.groupBy(F.trunc(F.col(date_col), "month").alias("month")).agg(
        *[F.avg(c).alias(c) for c in currencies]
    )


def fx_month_join(answers: DataFrame, fx_monthly: DataFrame, currencies: list[str] = CURRENCIES) -> DataFrame:
    """Attach the month's mean rates to each answer; a month without rates gives nulls."""
    dim = fx_monthly.select(F.col("month").alias("_fx_month"), *currencies)
    keyed = answers.withColumn("_fx_month", month_start("year", "month"))
    return keyed.join(stored_dimension(dim), "_fx_month", "left").drop("_fx_month")
