"""Generic table reading and writing by URI (CSV, Parquet, JSON Lines).

The format comes from the lower-cased file extension unless one is given.
Errors are raised, never turned into empty results.  JSON is written as JSON
Lines, one object per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS = {"csv": "csv", "parquet": "parquet", "pq": "parquet", "json": "json", "jsonl": "json"}


def infer_format(uri: str, file_format: str | None = None) -> str:
    if file_format:
        fmt = file_format.lower()
    else:
        tail = uri.rstrip("/").rsplit("/", 1)[-1]
        if "." not in tail:
            raise ValueError(f"cannot tell the format of {uri!r}; pass file_format")
        fmt = tail.rsplit(".", 1)[-1].lower()
    if fmt in ("xlsx", "xls"):
        raise ValueError("workbooks are read through the price-sheet and balance-sheet decoders")
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}")
    return FORMATS[fmt]


def read_table_file(
    spark: SparkSession,
    uri: str,
    schema: T.StructType | None = None,
    file_format: str | None = None,
    multi_line: bool = False,
    **options: str,
) -> DataFrame:
    """Read a CSV, Parquet or JSON table.

    CSV is read with a header and double-quote escaping.  ``multi_line`` lets
    quoted fields span lines, at the price of not splitting files, so it is
    off unless asked for.
    """
    fmt = infer_format(uri, file_format)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"').option("encoding", "UTF-8")
        if schema is None:
            reader = reader.option("inferSchema", "true")
    if multi_line and fmt in ("csv", "json"):
        reader = reader.option("multiLine", "true")
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(uri)


def write_table_file(df: DataFrame, uri: str, file_format: str | None = None, **options: str) -> str:
    """Overwrite ``uri`` with ``df`` as CSV (UTF-8 with header), Parquet or JSON Lines."""
    fmt = infer_format(uri, file_format)
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true").option("escape", '"').option("encoding", "UTF-8")
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.save(uri)
    return uri
