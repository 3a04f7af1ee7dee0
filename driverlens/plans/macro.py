"""Monthly macro indicators from stored statistics payloads.

Statistics pages are decoded into table rows, the date and value columns of
each page are found by header keywords, and every series is stamped with
its month.  The month dimension combines all series so that news and survey
rows can be joined to it on one key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.functions.dates import parse_day_first, parse_day_first_or_iso, parse_month_cell
from driverlens.functions.text import parse_locale_number
from driverlens.sources import html, payloads
from driverlens.session import materialize, output_path
from driverlens.sources.tables import read_table

STAT_PREFIX = "landing/stat_html/"

# Header keywords per statistics source: each inner list is one value column,
# matched by any of its alternatives; (all, any) pairs need every word of the
# first part and one of the second.
VALUE_WORDS: dict[str, list] = {
    "ruonia": [["ruonia", "руония"]],
    "mosprime": [["знач", "став"]],
    "reserves": [["резерв", "млрд", "знач"]],
    "m2": [["м2"]],
    "trade": [["экспорт"], ["импорт"]],
    "unemployment": [["безработиц"]],
    "real_income": [["реальные доходы", "индекс реальных"]],
    "ipi": [["индекс промышленного", "ипп"]],
    "pmi_manufacturing": [(["pmi"], ["производств", "manufactur"])],
    "pmi_services": [(["pmi"], ["услуг", "services"])],
}
DATE_WORDS = ["ата", "date"]
NEEDS_DATE_HEADER = ("ruonia", "mosprime")
FIRST_TABLE_SOURCES = ("reserves",)
LAST_COLUMN_FALLBACK = ("ruonia", "mosprime", "reserves")

# Series produced by each source, in value-column order.
SERIES = {
    "m2": ["m2"],
    "trade": ["trade_export", "trade_import"],
    "unemployment": ["unemp_rate"],
    "real_income": ["real_income_index"],
    "ipi": ["ipi_index"],
    "pmi_manufacturing": ["pmi_manuf"],
    "pmi_services": ["pmi_services"],
}


def _payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_payloads")


def stat_pages(payload_table: DataFrame) -> DataFrame:
    return payload_table.where(F.col("kind") == "stat_html")


def stat_tables(payload_table: DataFrame) -> DataFrame:
    return html.stat_tables_from_html(stat_pages(payload_table))


def stat_tables_from_html(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table row of the stored statistics pages as header and cell texts."""
    return stat_tables(_payloads(spark, data_dir))


def fx_rates_from_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rate per currency and document day from stored daily currency documents."""
    return payloads.fx_rates_from_xml(_payloads(spark, data_dir))


def fx_xml_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored currency documents that do not parse."""
    return payloads.fx_rejects(_payloads(spark, data_dir))


def index_close_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily index closes from stored index-history pages."""
    return payloads.index_close_from_json(_payloads(spark, data_dir))


def weather_days_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per location and day from stored daily-weather payloads."""
    return payloads.weather_days_from_json(_payloads(spark, data_dir))


# ---------------------------------------------------------------- column discovery

def _word_match(h: Column, word) -> Column:
    if isinstance(word, tuple):
        need_all, need_any = word
        return reduce(lambda a, b: a & b, [h.contains(w) for w in need_all]) & reduce(lambda a, b: a | b, [h.contains(w) for w in need_any])
    return reduce(lambda a, b: a | b, [h.contains(w) for w in word])


def _matcher(word):
    """A one-argument predicate for higher-order functions (which pass an index to two-argument lambdas)."""
    return lambda h: _word_match(h, word)


def _first_position(headers: Column, pred) -> Column:
    """Zero-based position of the first header matching ``pred``, or null."""
    pos = F.array_position(F.transform(headers, pred), True)
    return F.when(pos > 0, (pos - 1).cast("int"))


def stat_heads(payload_table: DataFrame) -> DataFrame:
    return html.table_heads_from_html(stat_pages(payload_table))


def column_choices(tables: DataFrame, pages: DataFrame) -> DataFrame:
    """Per statistics page: the data table and its date and value columns, chosen by header keywords.

    ``tables`` holds ``(path, table_no, header)``, once or more per table.
    """
    heads = tables.groupBy("path", "table_no").agg(F.first("header").alias("header"))
    heads = heads.withColumn("source", F.regexp_extract("path", "^" + STAT_PREFIX + "([^/]+)/", 1))
    heads = heads.withColumn("_h", F.transform("header", lambda h: F.lower(F.trim(h))))

    per_source = []
    for source, words in VALUE_WORDS.items():
        has_value = reduce(lambda a, b: a | b, [F.exists("_h", _matcher(w)) for w in words])
        if source in NEEDS_DATE_HEADER:
            has_value = has_value & F.exists("_h", lambda h: h.contains("дата"))
        per_source.append((source, has_value))
    qualifies = F.lit(False)
    for source, cond in per_source:
        qualifies = F.when(F.col("source") == source, cond).otherwise(qualifies)
    heads = heads.withColumn("_ok", qualifies)

    chosen = heads.where("_ok").groupBy("path").agg(F.min("table_no").alias("_t_match"))
    page_rows = pages.select("path", F.regexp_extract("path", "^" + STAT_PREFIX + "([^/]+)/", 1).alias("source"))
    page_rows = page_rows.join(chosen, "path", "left")
    table_no = (
        F.when(F.col("source").isin(*FIRST_TABLE_SOURCES), F.lit(0))
        .when(F.col("_t_match").isNotNull(), F.col("_t_match"))
        .when(F.col("source").isin(*NEEDS_DATE_HEADER), F.lit(0))
    )
    page_rows = page_rows.withColumn("table_no", table_no.cast("int"))
    picked = page_rows.join(heads.select("path", "table_no", "_h"), ["path", "table_no"], "left")

    date_col = F.coalesce(_first_position(F.col("_h"), lambda h: reduce(lambda a, b: a | b, [h.contains(w) for w in DATE_WORDS])), F.lit(0))
    value_exprs = F.lit(None).cast("array<int>")
    for source, words in VALUE_WORDS.items():
        cols = []
        for w in words:
            pos = _first_position(F.col("_h"), _matcher(w))
            if source in LAST_COLUMN_FALLBACK:
                pos = F.coalesce(pos, (F.size("_h") - 1).cast("int"))
            cols.append(pos)
        value_exprs = F.when(F.col("source") == source, F.array(*cols)).otherwise(value_exprs)
    return picked.select(
        "path", "source", "table_no",
        F.when(F.col("table_no").isNotNull(), date_col).cast("int").alias("date_col"),
        F.when(F.col("table_no").isNotNull(), value_exprs).alias("value_cols"),
    )


def macro_column_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each statistics page, the data table and the date and value columns picked by header keywords."""
    p = _payloads(spark, data_dir)
    return column_choices(stat_heads(p), stat_pages(p).select("path"))


# ---------------------------------------------------------------- series

def chosen_cells(tables: DataFrame, choices: DataFrame) -> DataFrame:
    """Rows of each page's chosen table with its date cell and value cells."""
    t = tables.join(choices.where(F.col("table_no").isNotNull()), ["path", "table_no"], "inner")
    return t.select(
        "path", "source", "row_no",
        F.try_element_at("cells", (F.col("date_col") + 1).cast("int")).alias("date_text"),
        F.transform("value_cols", lambda i: F.try_element_at(F.col("cells"), (i + 1).cast("int"))).alias("value_texts"),
    )


def month_series(tables: DataFrame, choices: DataFrame) -> DataFrame:
    """(series, month, value) of the monthly statistics sources, repeated and revised rows kept."""
    cells = chosen_cells(tables, choices).where(F.col("source").isin(*SERIES))
    month = parse_month_cell("date_text")
    # Money supply pages whose dates carry letters are retried with only
    # digits and separators kept, when no row of the page parsed as is.
    relaxed = parse_month_cell(F.regexp_replace("date_text", r"[^0-9./\- ]", ""))
    cells = cells.withColumn("_m", month)
    page_ok = cells.groupBy("path").agg(F.max(F.col("_m").isNotNull().cast("int")).alias("_page_ok"))
    cells = cells.join(page_ok, "path", "left")
    cells = cells.withColumn(
        "month", F.when((F.col("source") == "m2") & (F.col("_page_ok") == 0), relaxed).otherwise(F.col("_m"))
    ).where(F.col("month").isNotNull())
    exploded = []
    for source, names in SERIES.items():
        for i, name in enumerate(names):
            exploded.append(
                cells.where(F.col("source") == source).select(
                    F.lit(name).alias("series"), "month",
                    parse_locale_number(F.try_element_at("value_texts", F.lit(i + 1))).alias("value"),
                    "path", "row_no",
                )
            )
    return reduce(DataFrame.unionByName, exploded)


def macro_month_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-stamped values of money supply, trade, unemployment, income, output and PMI."""
    p = _payloads(spark, data_dir)
    t = materialize(stat_tables(p), "stat_tables")
    return month_series(t, column_choices(stat_heads(p), stat_pages(p).select("path"))).select("series", "month", "value")


def _daily_values(tables: DataFrame, choices: DataFrame, source: str, parse_date) -> DataFrame:
    cells = chosen_cells(tables, choices).where(F.col("source") == source)
    return cells.select(
        parse_date(F.col("date_text")).alias("date"),
        parse_locale_number(F.try_element_at("value_texts", F.lit(1))).alias("value"),
    ).where(F.col("date").isNotNull() & F.col("value").isNotNull())


def ruonia_monthly_mean(tables: DataFrame, choices: DataFrame) -> DataFrame:
    d = _daily_values(tables, choices, "ruonia", parse_day_first)
    return d.groupBy(F.trunc("date", "month").alias("month")).agg(F.round(F.avg("value"), 4).alias("ruonia_avg_month_pct"))


def rate_monthly_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean of the daily overnight rate, to four decimals."""
    p = _payloads(spark, data_dir)
    t = materialize(stat_tables(p), "stat_tables")
    return ruonia_monthly_mean(t, column_choices(stat_heads(p), stat_pages(p).select("path")))


def _last_of_month(d: DataFrame, series: str, digits: int | None) -> DataFrame:
    v = F.max_by("value", "date")
    v = F.round(v, digits) if digits is not None else v
    return d.groupBy(F.trunc("date", "month").alias("month")).agg(v.alias("value")).select(F.lit(series).alias("series"), "month", "value")


def monthly_last_values(tables: DataFrame, choices: DataFrame, closes: DataFrame) -> DataFrame:
    mosprime = _last_of_month(_daily_values(tables, choices, "mosprime", parse_day_first_or_iso), "mosprime_month_last", 4)
    reserves = _last_of_month(_daily_values(tables, choices, "reserves", parse_day_first_or_iso), "cb_reserves", None)
    index = _last_of_month(closes.select(F.col("trade_date").alias("date"), F.col("close").alias("value")), "imoex_month_close", None)
    return mosprime.unionByName(index).unionByName(reserves)


def rate_monthly_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last valid value of each month: interbank rate (4 places), index close and reserves."""
    p = _payloads(spark, data_dir)
    t = materialize(stat_tables(p), "stat_tables")
    return monthly_last_values(t, column_choices(stat_heads(p), stat_pages(p).select("path")), payloads.index_close_from_json(p))


FX_CODES = ("USD", "EUR", "CNY")


def calendar_means(rates: DataFrame, months: list | None = None, codes: tuple[str, ...] = FX_CODES) -> DataFrame:
    """Per month and code, the mean over calendar days of that day's rate (6 places); days without one skipped.

    By default every month with a rate of any currency has a row; a code without rates in it is null.
    """
    per_day = rates.where(F.col("code").isin(*codes)).groupBy("day", "code").agg(F.max("rate").alias("rate"))
    per_month = per_day.groupBy(F.trunc("day", "month").alias("month")).pivot("code", list(codes)).agg(F.round(F.avg("rate"), 6))
    per_month = per_month.select("month", *[F.col(c).alias(f"{c}_avg_month_cbr") for c in codes])
    if months is None:
        wanted = rates.where("day is not null").select(F.trunc("day", "month").alias("month")).distinct()
    else:
        wanted = rates.sparkSession.createDataFrame([(m,) for m in months], "month date")
    return wanted.join(per_month, "month", "left")


def fx_calendar_mean(spark: SparkSession, data_dir: str, months: list | None = None, codes: tuple[str, ...] = FX_CODES) -> DataFrame:
    """For each month, the mean official rate over its calendar days for USD, EUR and CNY."""
    return calendar_means(payloads.fx_rates_from_xml(_payloads(spark, data_dir)), months, codes)


def pmi_pairs(series: DataFrame) -> DataFrame:
    m = series.where(F.col("series") == "pmi_manuf").select(F.col("month").alias("_mm"), F.col("value").alias("pmi_manuf"))
    s = series.where(F.col("series") == "pmi_services").select(F.col("month").alias("_ms"), F.col("value").alias("pmi_services"))
    j = m.join(s, F.col("_mm") == F.col("_ms"), "full")
    return j.select(F.coalesce("_mm", "_ms").alias("month"), "pmi_manuf", "pmi_services")


def pmi_outer_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manufacturing and services PMI aligned on month with a full outer join."""
    return pmi_pairs(macro_month_series(spark, data_dir))


MACRO_COLUMNS = [
    "ruonia_avg_month_pct", "mosprime_month_last", "imoex_month_close", "m2", "cb_reserves", "trade_export",
    "trade_import", "unemp_rate", "real_income_index", "ipi_index", "pmi_manuf", "pmi_services",
]


def _month_dimension_and_choices(payload_table: DataFrame, codes: tuple[str, ...] = FX_CODES) -> tuple[DataFrame, DataFrame]:
    """All monthly series in one table keyed by month; a month repeated in a source fans out.

    Each decoded input (statistics tables, column choices, series, month-end
    values, currency means) is written once and read back, so the joins below
    run over small stored tables instead of re-running the decoders.
    """
    t = materialize(stat_tables(payload_table), "stat_tables")
    choices = materialize(column_choices(stat_heads(payload_table), stat_pages(payload_table).select("path")), "stat_column_choices")
    series = materialize(month_series(t, choices), "macro_series")
    last = materialize(monthly_last_values(t, choices, payloads.index_close_from_json(payload_table)), "macro_last_values")
    fx = materialize(calendar_means(payloads.fx_rates_from_xml(payload_table), codes=codes), "fx_calendar_means")

    def single(name: str) -> DataFrame:
        return series.where(F.col("series") == name).select("month", F.col("value").alias(name))

    trade = series.where(F.col("series").isin("trade_export", "trade_import")).groupBy("path", "row_no", "month").pivot(
        "series", ["trade_export", "trade_import"]
    ).agg(F.first("value")).select("month", "trade_export", "trade_import")

    sources = [
        ruonia_monthly_mean(t, choices),
        last.where(F.col("series") == "mosprime_month_last").select("month", F.col("value").alias("mosprime_month_last")),
        last.where(F.col("series") == "imoex_month_close").select("month", F.col("value").alias("imoex_month_close")),
        single("m2"),
        last.where(F.col("series") == "cb_reserves").select("month", F.col("value").alias("cb_reserves")),
        trade,
        single("unemp_rate"),
        single("real_income_index"),
        single("ipi_index"),
        pmi_pairs(series),
        fx,
    ]
    months = reduce(DataFrame.unionByName, [s.select("month") for s in sources]).where(F.col("month").isNotNull()).distinct()
    out = months
    for s in sources:
        out = out.join(s.where(F.col("month").isNotNull()), "month", "left")
    return out.select("month", *MACRO_COLUMNS, *[f"{c}_avg_month_cbr" for c in codes]), choices


def month_dimension(payload_table: DataFrame) -> DataFrame:
    """All monthly series in one table keyed by month (see ``_month_dimension_and_choices``)."""
    return _month_dimension_and_choices(payload_table)[0]


def source_rejects(payload_table: DataFrame, choices: DataFrame) -> DataFrame:
    """Payloads left out of the month dimension: undecodable documents and pages with no usable table."""
    no_table = choices.where(F.col("table_no").isNull()).select("path", F.lit("no table with the expected headers").alias("reason"))
    return payloads.fx_rejects(payload_table).unionByName(payloads.index_rejects(payload_table)).unionByName(no_table)


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored payload a decoding job leaves out, with the reason: currency, index, weather,
    news-API and RSS bodies that do not parse, weather and news-API error responses, and statistics
    pages without a table carrying the expected headers."""
    p = _payloads(spark, data_dir)
    feed = read_table(spark, data_dir, "feed_payloads")
    choices = column_choices(stat_heads(p), stat_pages(p).select("path"))
    out = (
        source_rejects(p, choices)
        .unionByName(payloads.weather_rejects(p))
        .unionByName(payloads.news_api_rejects(feed))
        .unionByName(payloads.rss_rejects(feed))
    )
    return out.select("path", "reason")


def macro_month_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every monthly macro series from the statistics payloads in one month dimension, written as a table.

    Sources that cannot be decoded contribute nothing and are listed in a
    rejects table written beside it.
    """
    p = _payloads(spark, data_dir)
    dim, choices = _month_dimension_and_choices(p)
    path = output_path(spark, "macro_month_table", out_dir)
    dim.write.mode("overwrite").parquet(path)
    source_rejects(p, choices).write.mode("overwrite").parquet(path + "_rejects")
    return spark.read.parquet(path)


def answers_with_macro(
    spark: SparkSession, data_dir: str, codes: tuple[str, ...] = FX_CODES, out_dir: str | None = None
) -> DataFrame:
    """Every distinct survey answer with the macro indicators of its survey month, written as a table.

    ``codes`` are the currencies to attach.  Sources that cannot be decoded
    are listed in a rejects table beside the result.
    """
    p = _payloads(spark, data_dir)
    dim, choices = _month_dimension_and_choices(p, codes)
    dim = materialize(dim, "macro_month_dimension")
    answers = read_table(spark, data_dir, "responses")
    joined = answers.withColumn("_month", F.make_date("year", "month", F.lit(1)))
    joined = joined.join(dim.withColumnRenamed("month", "_month"), "_month", "left").drop("_month").dropDuplicates()
    path = output_path(spark, "answers_with_macro", out_dir)
    joined.write.mode("overwrite").parquet(path)
    source_rejects(p, choices).write.mode("overwrite").parquet(path + "_rejects")
    return spark.read.parquet(path)
