"""Declared schemas of the landed input tables and readers for them.

Every table is read with its schema stated here, never inferred, so a file
that drifts fails at the scan instead of deep inside a join.  The balance
sheet is wide with one column per observation date; its schema is declared
by rule (``label`` text, ``d_YYYY_MM_DD`` doubles) and completed from the file
footer.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESPONSES = T.StructType([
    T.StructField("row_id", T.LongType(), False),
    T.StructField("start_date", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("month", T.IntegerType(), False),
    T.StructField("state", T.StringType()),
    T.StructField("code", T.LongType()),
    T.StructField("nps", T.DoubleType()),
])

REGIONS = T.StructType([
    T.StructField("state", T.StringType(), False),
    T.StructField("latitude", T.DoubleType(), False),
    T.StructField("longitude", T.DoubleType(), False),
])

REGION_ALIASES = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("alias", T.StringType(), False),
    T.StructField("year", T.IntegerType()),
])

WEATHER_MEASURES = [
    "temp_max", "temp_min", "precipitation", "wind_speed_max", "humidity_max",
    "humidity_mean", "cloudcover", "solar_radiation", "snowfall",
]

WEATHER_DAILY = T.StructType(
    [
        T.StructField("state", T.StringType(), False),
        T.StructField("date", T.DateType(), False),
        T.StructField("weathercode", T.IntegerType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in WEATHER_MEASURES]
)

PRICE_SHEETS = T.StructType(
    [T.StructField("sheet", T.StringType(), False), T.StructField("row_no", T.IntegerType(), False)]
    + [T.StructField(f"c{i}", T.StringType()) for i in range(6)]
)

KEY_RATE = T.StructType([
    T.StructField("period", T.StringType(), False),
    T.StructField("key_rate", T.DoubleType(), False),
    T.StructField("inflation_yoy", T.DoubleType()),
])

CURRENCIES = ["USD", "YEN", "EUR", "CNY"]

FX_DAILY = T.StructType(
    [T.StructField("data", T.DateType(), False)] + [T.StructField(c, T.DoubleType()) for c in CURRENCIES]
)

NEWS = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("date_text", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("url", T.StringType(), False),
    T.StructField("text", T.StringType()),
    T.StructField("snippet", T.StringType()),
])

FEED_PAYLOADS = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("feed", T.StringType(), False),
    T.StructField("status", T.IntegerType(), False),
    T.StructField("body", T.StringType(), False),
])

SOURCE_PAYLOADS = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampNTZType(), False),
    T.StructField("body", T.StringType(), False),
])

SCHEMAS = {
    "responses": RESPONSES,
    "regions": REGIONS,
    "region_aliases": REGION_ALIASES,
    "weather_daily": WEATHER_DAILY,
    "price_sheets": PRICE_SHEETS,
    "key_rate": KEY_RATE,
    "fx_daily": FX_DAILY,
    "news": NEWS,
    "feed_payloads": FEED_PAYLOADS,
    "source_payloads": SOURCE_PAYLOADS,
}

DATE_COLUMN = re.compile(r"^d_(\d{4})_(\d{2})_(\d{2})$")


def _nullable(schema: T.StructType) -> T.StructType:
    # Parquet readers treat every column as nullable; the promises above are
    # checked by the jobs that rely on them, not by the reader.
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``data_dir`` with its declared schema."""
    if name == "balances_wide":
        return read_balances_wide(spark, data_dir)
    schema = SCHEMAS[name]
    return spark.read.schema(_nullable(schema)).parquet(table_path(data_dir, name))


def balances_schema(file_schema: T.StructType) -> T.StructType:
    """The wide balance sheet's schema: ``label`` text, date columns as doubles.

    Columns that are neither keep the type they were landed with, so that the
    melt step can see and drop them.
    """
    names = [f.name for f in file_schema.fields]
    if "label" not in names:
        raise ValueError("balance sheet has no label column")
    fields = []
    for f in file_schema.fields:
        if f.name == "label":
            fields.append(T.StructField("label", T.StringType(), True))
        elif DATE_COLUMN.match(f.name):
            fields.append(T.StructField(f.name, T.DoubleType(), True))
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def read_balances_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "balances_wide")
    footer = spark.read.parquet(path).schema
    return spark.read.schema(balances_schema(footer)).parquet(path)
