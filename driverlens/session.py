"""Session settings and the shared work folder.

Jobs that write tables or cut lineage use the folder named by the cluster in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
fresh scratch folder of its own, so tests and laptops work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "driverlens", driver_memory: str = "16g"
) -> SparkSession:
    """A session with the settings the jobs rely on (UTC clock, adaptive execution).

    ``driver_memory`` only matters for local sessions, where the driver JVM
    is also the executor.
    """
    builder = SparkSession.builder.master(master).appName(app).config("spark.driver.memory", driver_memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a new scratch folder is made and registered; on a cluster an unset
    folder is an error, since a machine-local path would not survive the loss
    of an executor.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running driverlens jobs")
    root = tempfile.mkdtemp(prefix="driverlens-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd"))
    return root


def output_path(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """Where a job writes table ``name``: ``out_dir`` if given, else a new run folder."""
    if out_dir:
        return out_dir.rstrip("/") + "/" + name
    run = uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/tables/{run}/{name}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``driverlens`` importable by Python workers of this session (once per application).

    Jobs that run Python on executors (Pandas UDFs, ``mapInPandas``,
    ``applyInPandas``) call this; the package is zipped from where the driver
    imports it and added with ``addPyFile``, as a cluster deployment would.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    import driverlens

    pkg_dir = os.path.dirname(os.path.abspath(driverlens.__file__))
    staging = tempfile.mkdtemp(prefix="driverlens-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "driverlens"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir="driverlens"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(key)


_WORK_FOLDERS: ContextVar[list[str] | None] = ContextVar("work_folders", default=None)


def leaves_only_results(job: Callable) -> Callable:
    """A job whose :func:`materialize` tables are deleted when it ends, also if it fails.

    For jobs that write their result with ``output_path`` and return it as
    read from there; what they return must not depend on a deleted table.
    """

    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        folders: list[str] = []
        outer = _WORK_FOLDERS.set(folders)
        try:
            return job(spark, *args, **kwargs)
        finally:
            _WORK_FOLDERS.reset(outer)
            for folder in folders:
                path = spark._jvm.org.apache.hadoop.fs.Path(folder)
                path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

    return run


def materialize(df, name: str, out_dir: str | None = None):
    """Write ``df`` once to the shared folder and read it back.

    Used where one decoded or aggregated input feeds several branches of a
    job: the work runs once, lineage is cut, and a lost executor re-reads
    the written table instead of recomputing it.
    """
    spark = df.sparkSession
    path = output_path(spark, name, out_dir)
    if out_dir is None and (folders := _WORK_FOLDERS.get()) is not None:
        folders.append(path.removesuffix(f"/{name}"))
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
