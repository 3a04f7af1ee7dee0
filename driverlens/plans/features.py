"""The enriched answer tables that models and reports start from.

Everything that varies by region and month is first gathered into one
region-month dimension (a few thousand rows however many answers there
are), then joined to the answers once with a checked broadcast.  The
answers are read once and never shuffled for enrichment.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.functions.dates import month_start
from driverlens.operators import enrich
from driverlens.operators import weather as W
from driverlens.operators.asof import asof_observations
from driverlens.operators.columns import incomplete_column_report, null_counts, one_hot, one_hot_levels, unique_names
from driverlens.operators.dimension import stored_dimension
from driverlens.session import leaves_only_results, materialize, output_path
from driverlens.sources.tables import CURRENCIES, read_table

MODEL_FACTORS = W.FEATURES + CURRENCIES + ["key_rate", "inflation_yoy"]
MODEL_COLUMNS = ["row_id", "start_date", "year", "month", "state", "nps"] + MODEL_FACTORS

REGION_MONTH = ("state", "year", "month")

PROTECTED = ("row_id", "state", "nps", "year", "month")

DIMENSION_COLUMNS = (
    ["state", "year", "month"] + enrich.PRICE_COLUMNS + ["key_rate", "inflation_yoy"] + CURRENCIES + W.FEATURES
)


def enrich_answers(answers: DataFrame, weather_summary: DataFrame, fx_monthly: DataFrame, key_rate: DataFrame) -> DataFrame:
    """Answers, or their regions and months, with region-month weather, monthly mean rates and the month's key rate (left joins)."""
    out = W.weather_join(answers, weather_summary)
    out = enrich.fx_month_join(out, fx_monthly)
    return enrich.key_rate_join(out, key_rate.select("period", "key_rate", "inflation_yoy"))


def _enriched(spark: SparkSession, data_dir: str, answers: DataFrame) -> DataFrame:
    return enrich_answers(
        answers,
        W.weather_monthly_summary(read_table(spark, data_dir, "weather_daily")),
        enrich.fx_monthly_mean(read_table(spark, data_dir, "fx_daily")),
        read_table(spark, data_dir, "key_rate"),
    )


def scored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "responses").where(F.col("nps").isNotNull())


def model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling input: every scored answer with weather, exchange rates and key rate of its month."""
    return _enriched(spark, data_dir, scored_answers(spark, data_dir)).select(*MODEL_COLUMNS)


def counted_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored answers that agree in score, region and month as one row, counted in ``answers``; written once.

    Factors depend on region and month only, so jobs read the answers once for
    this table, which stays small however many answers there are.
    """
    counted = scored_answers(spark, data_dir).groupBy(*REGION_MONTH, "nps").agg(F.count("*").alias("answers"))
    return materialize(counted, "counted_answers")


def model_dimension(spark: SparkSession, data_dir: str, answers: DataFrame) -> DataFrame:
    """The model table's outside factors, once per region and month of ``answers`` (key-rate fan-out kept)."""
    keys = answers.select("state", "year", "month").distinct()
    return stored_dimension(_enriched(spark, data_dir, keys).select("state", "year", "month", *MODEL_FACTORS))


def model_table_sql(weather_summary_sql: str) -> str:
    return f"""
WITH s AS ({weather_summary_sql}),
fx AS (SELECT date_trunc('month', data)::DATE AS m, avg(USD) AS USD, avg(YEN) AS YEN, avg(EUR) AS EUR, avg(CNY) AS CNY
       FROM fx_daily GROUP BY 1)
SELECT r.row_id, r.start_date, r.year, r.month, r.state, r.nps,
       {", ".join("s." + c for c in W.FEATURES)},
       fx.USD, fx.YEN, fx.EUR, fx.CNY, k.key_rate, k.inflation_yoy
FROM responses r
LEFT JOIN s ON s.state = r.state AND s.year = r.year AND s.month = r.month
LEFT JOIN fx ON fx.m = make_date(r.year, r.month, 1)
LEFT JOIN key_rate k ON k.period = r.month::VARCHAR || '.' || r.year::VARCHAR
WHERE r.nps IS NOT NULL
"""


def region_month_dimension_of(
    answers: DataFrame, aliases: DataFrame, prices: DataFrame, key_rate: DataFrame, fx_monthly: DataFrame, weather_summary: DataFrame
) -> DataFrame:
    """One enrichment row per distinct (state, year, month) of the answers (key-rate fan-out kept)."""
    keys = answers.select("state", "year", "month").distinct()
    out = enrich.prices_by_region(keys, aliases, prices).drop("matched_name")
    out = enrich.key_rate_join(out, key_rate.select("period", "key_rate", "inflation_yoy"))
    out = enrich.fx_month_join(out, fx_monthly)
    out = W.weather_join(out, weather_summary)
    return out.select(*DIMENSION_COLUMNS)


def region_month_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prices by region, key rate, mean rates and weather per surveyed region-month, written as a table.

    Joining it to the answers on (state, year, month), null-safe, gives the
    same result as the four separate joins, with a single broadcast.
    """
    dim = _region_months(spark, data_dir, read_table(spark, data_dir, "responses"))
    path = output_path(spark, "region_month_dimension", out_dir)
    dim.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _region_months(spark: SparkSession, data_dir: str, answers: DataFrame) -> DataFrame:
    return region_month_dimension_of(
        answers,
        read_table(spark, data_dir, "region_aliases"),
        enrich.price_sheet_table(read_table(spark, data_dir, "price_sheets")),
        read_table(spark, data_dir, "key_rate"),
        enrich.fx_monthly_mean(read_table(spark, data_dir, "fx_daily")),
        W.weather_monthly_summary(read_table(spark, data_dir, "weather_daily")),
    )


def incomplete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of the enriched table and whether one null drops it."""
    return incomplete_column_report(model_table(spark, data_dir))


def one_hot_levels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The region one-hot encoding's levels in code-point order, with column names and row counts."""
    return one_hot_levels(read_table(spark, data_dir, "responses"), "state")


ONE_HOT_LEVELS_SQL = """
SELECT state AS level, 'state_' || state AS column_name,
       (row_number() OVER (ORDER BY state) - 1)::INT AS position, count(*) AS rows
FROM responses WHERE state IS NOT NULL GROUP BY state
"""


def balance_labels(observations: DataFrame) -> list[str]:
    """The labels of the balance sheet, sorted."""
    return sorted(r[0] for r in observations.select("param").distinct().collect())


def balance_features(answers: DataFrame, observations: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Nearest balance observation per survey month, one column for each label; ``columns`` names it."""
    months = answers.select("year", "month").distinct().select(month_start("year", "month").alias("target"))
    picked = asof_observations(months, observations, direction="nearest")
    values = [F.max(F.when(F.col("param") == label, F.col("value"))).alias(name) for label, name in columns.items()]
    return picked.groupBy(F.year("target").alias("year"), F.month("target").alias("month")).agg(F.count("*"), *values).drop("count(1)")


def _safe_name(label: str) -> str:
    """A balance label as a column name storable in Parquet."""
    return "bal_" + re.sub(r"[^0-9A-Za-zА-Яа-яЁё_]+", "_", label.strip()).strip("_")


@leaves_only_results
def feature_table_build(spark: SparkSession, data_dir: str, out_dir: str | None = None, prices_by: str = "region") -> DataFrame:
    """The full feature table: balances, prices, key rate, rates and weather; complete columns only; region one-hot.

    Everything but the answers' own columns depends on region and month (and
    code, for prices by code).  So balances, prices, rates and weather are
    joined, checked for nulls and encoded once per region and month, and the
    answers meet the columns that survive in a single size-checked join.  The
    enriched table is written too, with all columns.  Prices come by aliased region name
    (``prices_by="region"``) or territory code (``"code"``).  A second table,
    ``feature_table_labels``, says which balance label each column holds.
    """
    answers = read_table(spark, data_dir, "responses")
    prices = enrich.price_sheet_table(read_table(spark, data_dir, "price_sheets"))
    observations = enrich.melt_balances(read_table(spark, data_dir, "balances_wide"))
    columns = unique_names(balance_labels(observations), _safe_name)
    balances = balance_features(answers, observations, columns)
    keys = REGION_MONTH + (("code",) if prices_by == "code" else ())
    out = answers.select(*keys).distinct().join(stored_dimension(balances), ["year", "month"], "left")
    if prices_by == "code":
        out = enrich.prices_by_code(out, prices)
    else:
        out = enrich.prices_by_region(out, read_table(spark, data_dir, "region_aliases"), prices).drop("matched_name")
    out = enrich.key_rate_join(out, read_table(spark, data_dir, "key_rate").select("period", "key_rate", "inflation_yoy"))
    out = enrich.fx_month_join(out, enrich.fx_monthly_mean(read_table(spark, data_dir, "fx_daily")))
    out = W.weather_join(out, W.weather_monthly_summary(read_table(spark, data_dir, "weather_daily")))
    dim = stored_dimension(out)
    factors = [c for c in dim.columns if c not in keys]
    with_factors(answers, dim, factors, keys).write.mode("overwrite").parquet(output_path(spark, "feature_table_enriched", out_dir))
    # Every row of the dimension has an answer, so one null there is one in the table.
    # The region is encoded (a null region sets every flag false) and the score is the target.
    counts = null_counts(answers) | null_counts(dim.select(*factors))
    dropped = [c for c, n in counts.items() if n > 0 and c not in PROTECTED]
    flags = one_hot(dim.withColumn("region", F.col("state")).drop(*[c for c in dropped if c in factors]), "region", prefix="state_")
    # A row's flags travel through the join as one short array.
    kept = [c for c in factors if c not in dropped]
    regions = [c for c in flags.columns if c not in (*keys, *kept)]
    packed = F.array(*[F.col(f"`{c}`") for c in regions]).cast("array<boolean>").alias("_regions")
    encoded = with_factors(answers, stored_dimension(flags.select(*keys, *kept, packed), len(flags.columns)), [*kept, "_regions"], keys)
    encoded = encoded.select("*", *[F.get("_regions", F.lit(i)).alias(c) for i, c in enumerate(regions)])
    encoded = encoded.drop("state", "_regions", *[c for c in dropped if c not in factors])
    labels = spark.createDataFrame([(name, label) for label, name in columns.items()], "column_name string, label string")
    labels.write.mode("overwrite").parquet(output_path(spark, "feature_table_labels", out_dir))
    final_path = output_path(spark, "feature_table", out_dir)
    encoded.write.mode("overwrite").parquet(final_path)
    return spark.read.parquet(final_path)


def factor_dimension(spark: SparkSession, data_dir: str, answers: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Every outside factor per region and month of ``answers``, and what each column holds.

    Prices, key rate, rates and weather as in the region-month dimension, one
    column per balance label and a 0/1 column ``state_<value>`` per region,
    nulls kept.  The columns are numbered in the order of those names, since
    labels that differ only in case or punctuation cannot be column names.
    """
    observations = enrich.melt_balances(read_table(spark, data_dir, "balances_wide"))
    dim = materialize(_region_months(spark, data_dir, answers), "scored_region_months")
    regions = [r[0] for r in dim.where("state is not null").select("state").distinct().collect()]
    shared = [c for c in DIMENSION_COLUMNS if c not in ("state", "year", "month")]
    factors = [("column", c, c) for c in shared] + [("balance", v, v) for v in balance_labels(observations)]
    factors = sorted(factors + [("region", r, f"state_{r}") for r in regions], key=lambda factor: factor[2])
    numbered = {f"factor_{i:04}": factor for i, factor in enumerate(factors)}
    balances = balance_features(answers, observations, {v: c for c, (kind, v, _) in numbered.items() if kind == "balance"})
    columns = [
        F.col(value).alias(c) if kind == "column" else F.coalesce(F.col("state") == value, F.lit(False)).cast("int").alias(c)
        for c, (kind, value, _) in numbered.items()
        if kind != "balance"
    ]
    dim = dim.select("state", "year", "month", *columns).join(balances, ["year", "month"], "left")
    return stored_dimension(dim), {c: name for c, (_, _, name) in numbered.items()}


def with_factors(answers: DataFrame, dim: DataFrame, columns: list[str], keys: tuple[str, ...] = REGION_MONTH) -> DataFrame:
    """``answers`` with ``columns`` of every row of ``dim`` for their region and month; a null region is one too."""
    dim = dim.select(*[F.col(c).alias(f"_{c}") for c in keys], *columns)
    same = [answers[c].eqNullSafe(dim[f"_{c}"]) for c in keys]
    return answers.join(dim, same, "left").drop(*[f"_{c}" for c in keys])


def factor_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, dict[str, str]]:
    """Scored answers with every outside factor of their region and month, and what each factor column holds."""
    dim, names = factor_dimension(spark, data_dir, counted_answers(spark, data_dir))
    scored = scored_answers(spark, data_dir).select("row_id", "state", "year", "month", "nps")
    return with_factors(scored, dim, list(names)), names
