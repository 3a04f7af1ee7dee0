"""Tables that grow by whole batches, with a log that names the valid ones.

A batch is written to its own folder and counts only once its name is in the
log: an empty file, written after the data and in one step on any storage.  A
run that stops in between leaves nothing that readers would see, and no folder
is renamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _file_system(spark: SparkSession, path: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the valid batches of a table, sorted; a table that does not exist has none."""
    files, log = _file_system(spark, f"{table_dir.rstrip('/')}/commits")
    return sorted(status.getPath().getName() for status in files.listStatus(log)) if files.exists(log) else []


def read_batches(spark: SparkSession, table_dir: str, names: list[str], schema: str) -> DataFrame:
    """The rows of the named batches."""
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table_dir.rstrip('/')}/batches/{name}" for name in names])


def commit_batch(rows: DataFrame, table_dir: str, name: str) -> None:
    """Add ``rows`` to a table as batch ``name``; what an earlier run left of it uncommitted is overwritten."""
    rows.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batches/{name}")
    files, entry = _file_system(rows.sparkSession, f"{table_dir.rstrip('/')}/commits/{name}")
    files.create(entry, True).close()
