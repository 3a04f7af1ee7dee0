"""Each article url emitted once while landed news rows arrive as a stream.

Seen urls are kept in checkpointed streaming state (RocksDB when the session
has not chosen a state store, since the set of urls grows with the data);
emitted rows are appended to a Parquet table by the exactly-once file sink,
so a restart after a stop neither re-emits a url nor loses one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driverlens.streaming.files import default_state_dir, stream_path
from driverlens.sources.tables import NEWS, _nullable, table_path

COLUMNS = ["url", "fetched_at", "feed", "source", "title", "date_text"]
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
DEFAULT_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def run_url_dedup_stream(spark: SparkSession, source_path: str, state_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Append every not-yet-seen url's first arriving row to ``state_dir/table`` and return the table."""
    if spark.conf.get(STATE_STORE, DEFAULT_STORE) == DEFAULT_STORE:
        spark.conf.set(STATE_STORE, ROCKSDB)
    stream = spark.readStream.schema(_nullable(NEWS)).option("maxFilesPerTrigger", max_files_per_trigger).parquet(stream_path(spark, source_path))
    table = f"{state_dir.rstrip('/')}/table"
    query = (
        stream.select(*COLUMNS)
        .dropDuplicates(["url"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(table)


def news_url_dedup_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """One row per distinct article url, emitted once as news rows stream in."""
    source = table_path(data_dir, "news")
    state_dir = state_dir or default_state_dir(spark, "news_url_dedup", source)
    return run_url_dedup_stream(spark, source, state_dir)
