"""Landing paths read as file streams."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from driverlens.session import checkpoint_root


def default_state_dir(spark: SparkSession, name: str, source_path: str) -> str:
    """The state folder of stream ``name`` over ``source_path`` under the shared checkpoint folder.

    Keyed by the source path, so rerunning over the same landing folder
    resumes its progress while another folder never sees that state.
    """
    digest = hashlib.sha1(source_path.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/streams/{name}-{digest}"


def stream_path(spark: SparkSession, source_path: str) -> str:
    """A folder of landed files streams as is; a single landed file streams as a one-name glob.

    Spark's file stream source takes a plain path as the root of its files,
    which a file cannot be, so a file ``d/x.parquet`` is read as ``d/{x.parquet}``.
    """
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(source_path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{p.getParent().toString()}/{{{p.getName()}}}"
    return source_path
