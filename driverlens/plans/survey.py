"""Survey-level jobs: region-month scores, trends, coverage, segments and encodings.

All of them read ``responses`` once; groupings are by (state, year, month),
whose partial aggregation keeps a dominant region from landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driverlens.functions.dates import month_start, period_key_dot, period_key_iso, period_key_slash
from driverlens.functions.text import ustrip
from driverlens.session import materialize
from driverlens.sources.tables import read_table


def region_month_scores(answers: DataFrame) -> DataFrame:
    """Number of scored answers and their mean per exact (state, year, month); null state is a group."""
    return answers.groupBy("state", "year", "month").agg(
        F.count("nps").alias("answers"), F.avg("nps").alias("mean_nps")
    )


def region_month_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and number of scored answers per region and survey month."""
    return region_month_scores(read_table(spark, data_dir, "responses"))


REGION_MONTH_NPS_SQL = """
SELECT state, year, month, count(nps) AS answers, avg(nps) AS mean_nps
FROM responses GROUP BY state, year, month
"""


def linear_trend(monthly: DataFrame) -> DataFrame:
    """Per state, least-squares line of mean score against the month's zero-based position."""
    pts = monthly.where(F.col("mean_nps").isNotNull())
    w = Window.partitionBy("state").orderBy("year", "month")
    pts = pts.withColumn("x", (F.row_number().over(w) - 1).cast("double"))
    return pts.groupBy("state").agg(
        F.count("*").alias("months"),
        F.regr_slope("mean_nps", "x").alias("slope"),
        F.regr_intercept("mean_nps", "x").alias("intercept"),
    )


def region_nps_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the straight-line trend of the monthly mean score over the survey's months."""
    return linear_trend(region_month_nps(spark, data_dir))


REGION_NPS_TREND_SQL = """
WITH m AS (
  SELECT state, year, month, avg(nps) AS y FROM responses GROUP BY state, year, month HAVING count(nps) > 0
), p AS (
  SELECT state, y, (row_number() OVER (PARTITION BY state ORDER BY year, month) - 1)::DOUBLE AS x FROM m
)
SELECT state, count(*) AS months, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM p GROUP BY state
"""


def period_keys_of(year_months: DataFrame) -> DataFrame:
    first = month_start("year", "month")
    prev = F.add_months(first, -1)
    return year_months.select(
        "year", "month",
        first.alias("first_day"),
        F.last_day(first).alias("last_day"),
        F.year(prev).alias("prev_year"),
        F.month(prev).alias("prev_month"),
        prev.alias("window_start"),
        period_key_slash("year", "month").alias("key_slash"),
        period_key_dot("year", "month").alias("key_dot"),
        period_key_iso("year", "month").alias("key_iso"),
    )


def period_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each survey month: first and last day, previous month, weather window start and text keys."""
    return period_keys_of(read_table(spark, data_dir, "responses").select("year", "month").distinct())


PERIOD_KEYS_SQL = """
WITH ym AS (SELECT DISTINCT year, month FROM responses)
SELECT year, month, make_date(year, month, 1) AS first_day,
       last_day(make_date(year, month, 1)) AS last_day,
       year(make_date(year, month, 1) - INTERVAL 1 MONTH)::INT AS prev_year,
       month(make_date(year, month, 1) - INTERVAL 1 MONTH)::INT AS prev_month,
       (make_date(year, month, 1) - INTERVAL 1 MONTH)::DATE AS window_start,
       month::VARCHAR || '/' || year::VARCHAR AS key_slash,
       month::VARCHAR || '.' || year::VARCHAR AS key_dot,
       strftime(make_date(year, month, 1), '%Y-%m') AS key_iso
FROM ym
"""


def key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last survey month, distinct months and regions, and row count, in one pass."""
    r = read_table(spark, data_dir, "responses")
    first = month_start("year", "month")
    return r.agg(
        F.min(first).alias("first_month"),
        F.max(first).alias("last_month"),
        F.count_distinct("year", "month").alias("months"),
        F.count_distinct("state").alias("states"),
        F.count("*").alias("rows"),
    )


KEY_COVERAGE_SQL = """
SELECT min(make_date(year, month, 1)) AS first_month, max(make_date(year, month, 1)) AS last_month,
       count(DISTINCT (year, month)) AS months, count(DISTINCT state) AS states, count(*) AS rows
FROM responses
"""


def responses_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers with exact repeated rows collapsed to one (nulls compare equal)."""
    return read_table(spark, data_dir, "responses").dropDuplicates()


RESPONSES_DISTINCT_SQL = "SELECT DISTINCT * FROM responses"


def segment(answers: DataFrame, year: int = 2024, states: list[str] | None = None) -> DataFrame:
    out = answers.where(F.col("year") == F.lit(year))
    if states is not None:
        out = out.where(F.col("state").isin(list(states)))
    return out.select("row_id", "start_date", "year", "month", "state", "nps")


def segment_filter(spark: SparkSession, data_dir: str, year: int = 2024, states: list[str] | None = None) -> DataFrame:
    """Score columns of one survey year, optionally for a list of regions (exact text)."""
    return segment(read_table(spark, data_dir, "responses"), year, states)


SEGMENT_FILTER_SQL = "SELECT row_id, start_date, year, month, state, nps FROM responses WHERE year = 2024"


def net_promoter_scores(answers: DataFrame) -> DataFrame:
    """Net promoter score per region and survey month, and per month over all answers.

    Exact repeated answers count once.  Regions are compared without
    surrounding white space; answers without one count for the country only.
    ``change`` is null where the calendar month before has no row.
    """
    scored = answers.where("nps is not null").dropDuplicates()
    counts = [
        F.count("*").alias("answers"),
        F.count_if(F.col("nps") >= 9).alias("promoters"),
        F.count_if(F.col("nps") <= 6).alias("detractors"),
    ]
    regions = scored.groupBy(F.nullif(ustrip("state"), F.lit("")).alias("state"), "year", "month").agg(*counts)
    regions = materialize(regions, "region_month_counts")  # both levels read it; the answers are compared once
    sums = [F.sum(c).alias(c) for c in ("answers", "promoters", "detractors")]
    country = regions.groupBy("year", "month").agg(*sums).withColumn("state", F.lit(None).cast("string"))
    both = regions.where("state is not null").withColumn("level", F.lit("region"))
    both = both.unionByName(country.withColumn("level", F.lit("country")))
    both = both.withColumn("net_score", 100.0 * (F.col("promoters") - F.col("detractors")) / F.col("answers"))
    months = F.col("year") * 12 + F.col("month")
    before = Window.partitionBy("level", "state").orderBy(months).rangeBetween(-1, -1)
    return both.withColumn("change", F.col("net_score") - F.max("net_score").over(before)).select(
        "level", "state", "year", "month", "answers", "promoters", "detractors", "net_score", "change"
    )


def net_promoter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net promoter score of every region and of the country per survey month, with its monthly change."""
    return net_promoter_scores(read_table(spark, data_dir, "responses"))


NET_PROMOTER_REPORT_SQL = r"""
WITH scored AS (
  SELECT DISTINCT *, nullif(regexp_replace(state, '^[\s\x{00a0}]+|[\s\x{00a0}]+$', '', 'g'), '') AS region
  FROM responses WHERE nps IS NOT NULL
), levels AS (
  SELECT 'region' AS level, region AS state, year, month, nps FROM scored WHERE region IS NOT NULL
  UNION ALL SELECT 'country', NULL, year, month, nps FROM scored
), m AS (
  SELECT level, state, year, month, count(*) AS answers, count(*) FILTER (nps >= 9) AS promoters,
         count(*) FILTER (nps <= 6) AS detractors
  FROM levels GROUP BY ALL
), s AS (SELECT *, 100.0 * (promoters - detractors) / answers AS net_score FROM m)
SELECT a.*, a.net_score - b.net_score AS change
FROM s a LEFT JOIN s b ON a.level = b.level AND a.state IS NOT DISTINCT FROM b.state
  AND a.year * 12 + a.month = b.year * 12 + b.month + 1
"""
