"""Decoders of stored payloads: daily currency XML, index-history JSON, weather JSON, news API JSON, RSS.

All of them use Spark's own ``from_xml`` / ``from_json`` with a declared
schema, so decoding stays in the JVM and is split across tasks by payload.
A body that does not parse lands in a corrupt-record column; the
``*_rejects`` functions list those bodies so a job can report them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driverlens.functions.dates import parse_iso_utc, parse_rfc822
from driverlens.functions.text import parse_locale_number, ustrip

CORRUPT = "_corrupt_record"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _decode_xml(body: Column, schema: str) -> Column:
    return F.from_xml(body, f"{schema}, {CORRUPT} string", _PARSE_OPTIONS)


def _decode_json(body: Column, schema: str) -> Column:
    return F.from_json(body, f"{schema}, {CORRUPT} string", _PARSE_OPTIONS)


def rejects(decoded: DataFrame, parsed_col: str = "_p") -> DataFrame:
    """Paths of bodies that did not parse, with the reason."""
    return decoded.where(F.col(f"{parsed_col}.{CORRUPT}").isNotNull()).select("path", F.lit("unparseable body").alias("reason"))


# ---------------------------------------------------------------- currency XML

FX_XML_SCHEMA = "_Date string, Valute array<struct<CharCode: string, Nominal: string, Value: string>>"


def decode_fx_xml(payloads: DataFrame) -> DataFrame:
    return payloads.where(F.col("kind") == "fx_xml").select("path", _decode_xml(F.col("body"), FX_XML_SCHEMA).alias("_p"))


def fx_rates_from_xml(payloads: DataFrame) -> DataFrame:
    """One rate per Valute element: value (decimal comma) / nominal, keyed by trimmed code and document day.

    Missing nominal counts as 1 and missing value as 0; nominal 0 gives no row.
    """
    d = decode_fx_xml(payloads).where(F.col(f"_p.{CORRUPT}").isNull())
    v = d.select(F.try_to_date(ustrip(F.col("_p._Date")), "dd.MM.yyyy").alias("day"), F.explode("_p.Valute").alias("v"))
    nominal = F.when(F.col("v.Nominal").isNull(), F.lit(1.0)).otherwise(parse_locale_number(F.col("v.Nominal")))
    value = F.when(F.col("v.Value").isNull(), F.lit(0.0)).otherwise(parse_locale_number(F.col("v.Value")))
    out = v.select("day", ustrip(F.col("v.CharCode")).alias("code"), nominal.alias("_n"), value.alias("_v"))
    out = out.where(F.col("_n").isNull() | (F.col("_n") != 0))
    return out.select("day", "code", (F.col("_v") / F.col("_n")).alias("rate"))


def fx_rejects(payloads: DataFrame) -> DataFrame:
    return rejects(decode_fx_xml(payloads))


# ---------------------------------------------------------------- index history JSON

INDEX_SCHEMA = "history struct<columns: array<string>, data: array<array<string>>>"


def index_rejects(payloads: DataFrame) -> DataFrame:
    return rejects(decode_index_json(payloads))


def decode_index_json(payloads: DataFrame) -> DataFrame:
    return payloads.where(F.col("kind") == "index_json").select("path", _decode_json(F.col("body"), INDEX_SCHEMA).alias("_p"))


def index_close_from_json(payloads: DataFrame, date_name: str = "TRADEDATE", close_name: str = "CLOSE") -> DataFrame:
    """Daily closes from index-history pages, locating the date and close columns by name on each page."""
    d = decode_index_json(payloads).where(F.col(f"_p.{CORRUPT}").isNull())
    d = d.select(
        F.array_position("_p.history.columns", date_name).alias("_di"),
        F.array_position("_p.history.columns", close_name).alias("_ci"),
        F.explode("_p.history.data").alias("_row"),
    ).where((F.col("_di") > 0) & (F.col("_ci") > 0))
    date_text = F.try_element_at("_row", F.col("_di").cast("int"))
    close_text = F.try_element_at("_row", F.col("_ci").cast("int"))
    out = d.select(
        F.try_to_date(ustrip(date_text), "yyyy-MM-dd").alias("trade_date"),
        ustrip(close_text).try_cast("double").alias("close"),
    )
    return out.where(F.col("trade_date").isNotNull() & F.col("close").isNotNull() & ~F.isnan("close"))


# ---------------------------------------------------------------- weather JSON

# Payload array name -> project column name of the daily weather measures.
WEATHER_ARRAYS = {
    "temperature_2m_max": "temp_max",
    "temperature_2m_min": "temp_min",
    "precipitation_sum": "precipitation",
    "wind_speed_10m_max": "wind_speed_max",
    "weathercode": "weathercode",
    "relative_humidity_2m_max": "humidity_max",
    "relative_humidity_2m_mean": "humidity_mean",
    "cloudcover_mean": "cloudcover",
    "shortwave_radiation_sum": "solar_radiation",
    "snowfall_sum": "snowfall",
}

WEATHER_SCHEMA = (
    "latitude double, longitude double, daily struct<time: array<string>, "
    + ", ".join(f"{k}: array<{'int' if k == 'weathercode' else 'double'}>" for k in WEATHER_ARRAYS)
    + ">"
)

def weather_days_from_json(payloads: DataFrame, *keep: str) -> DataFrame:
    """One row per payload and array position: the parallel daily arrays zipped (shorter arrays give nulls).

    ``keep`` names further columns of the payloads to carry along.
    """
    d = payloads.where(F.col("kind") == "weather_json").select(
        "path", *keep, _decode_json(F.col("body"), WEATHER_SCHEMA).alias("_p")
    ).where(F.col("_p.daily").isNotNull())
    names = ["time"] + list(WEATHER_ARRAYS)
    zipped = F.arrays_zip(*[F.coalesce(F.col(f"_p.daily.{n}"), F.array()).alias(n) for n in names])
    rows = d.select("path", *keep, F.col("_p.latitude").alias("latitude"), F.col("_p.longitude").alias("longitude"), F.explode(zipped).alias("_z"))
    return rows.select(
        "path", *keep, "latitude", "longitude",
        F.try_to_date(F.col("_z.time"), "yyyy-MM-dd").alias("date"),
        *[F.col(f"_z.{k}").alias(v) for k, v in WEATHER_ARRAYS.items()],
    )


# ---------------------------------------------------------------- news API JSON

NEWS_API_SCHEMA = (
    "status string, articles array<struct<source: struct<id: string, name: string>, title: string, "
    "url: string, publishedAt: string>>"
)


def decode_news_api(payloads: DataFrame) -> DataFrame:
    return payloads.where((F.col("feed") == "newsapi") & (F.col("status") == 200)).select(
        "path", "fetched_at", _decode_json(F.col("body"), NEWS_API_SCHEMA).alias("_p")
    )


def parse_utc_instant(text: Column) -> Column:
    """An ISO instant with ``Z`` or an explicit offset; without a zone it is not an instant (null)."""
    s = ustrip(text)
    zoned = s.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    return F.coalesce(parse_iso_utc(s), F.when(zoned, F.try_to_timestamp(s)))


def news_from_api_json(payloads: DataFrame) -> DataFrame:
    """One row per article of responses whose status is ok: publication instant, source name, title, url."""
    d = decode_news_api(payloads).where(F.col(f"_p.{CORRUPT}").isNull() & (F.col("_p.status") == "ok"))
    a = d.select("path", "fetched_at", F.posexplode("_p.articles").alias("article_no", "a"))
    return a.select(
        "path",
        F.col("article_no").cast("int").alias("article_no"),
        "fetched_at",
        parse_utc_instant(F.col("a.publishedAt")).alias("published_at"),
        F.col("a.source.name").alias("source"),
        F.col("a.title").alias("title"),
        F.col("a.url").alias("url"),
    )


def news_api_rejects(payloads: DataFrame) -> DataFrame:
    """News-API bodies that do not parse, and responses whose status is not ok."""
    d = decode_news_api(payloads)
    errors = d.where(F.col(f"_p.{CORRUPT}").isNull() & ~F.coalesce(F.col("_p.status") == "ok", F.lit(False)))
    return rejects(d).unionByName(errors.select("path", F.lit("error response").alias("reason")))


def weather_rejects(payloads: DataFrame) -> DataFrame:
    """Weather bodies that do not parse or carry no daily arrays (error responses)."""
    d = payloads.where(F.col("kind") == "weather_json").select("path", _decode_json(F.col("body"), WEATHER_SCHEMA).alias("_p"))
    empty = d.where(F.col(f"_p.{CORRUPT}").isNull() & F.col("_p.daily").isNull())
    return rejects(d).unionByName(empty.select("path", F.lit("no daily data").alias("reason")))


# ---------------------------------------------------------------- RSS

RSS_SCHEMA = (
    "channel struct<item: array<struct<title: string, link: string, pubDate: string, "
    "source: struct<_VALUE: string, _url: string>>>>"
)

RSS_DEFAULT_SOURCE = "Google News"


def decode_rss(payloads: DataFrame) -> DataFrame:
    return payloads.where((F.col("feed") == "rss") & (F.col("status") == 200)).select(
        "path", "fetched_at", _decode_xml(F.col("body"), RSS_SCHEMA).alias("_p")
    )


def news_from_rss(payloads: DataFrame, default_source: str = RSS_DEFAULT_SOURCE) -> DataFrame:
    """One row per dated RSS item in document order; undated or unparseable dates are skipped."""
    d = decode_rss(payloads).where(F.col(f"_p.{CORRUPT}").isNull())
    items = d.select("path", "fetched_at", F.posexplode("_p.channel.item").alias("item_no", "i"))
    out = items.select(
        "path",
        F.col("item_no").cast("int").alias("item_no"),
        "fetched_at",
        parse_rfc822(ustrip(F.col("i.pubDate"))).alias("published_at"),
        F.when(F.col("i.source").isNull(), F.lit(default_source)).otherwise(F.coalesce(F.col("i.source._VALUE"), F.lit(""))).alias("source"),
        F.col("i.title").alias("title"),
        F.col("i.link").alias("url"),
    )
    return out.where(F.col("published_at").isNotNull())


def rss_rejects(payloads: DataFrame) -> DataFrame:
    return rejects(decode_rss(payloads))
