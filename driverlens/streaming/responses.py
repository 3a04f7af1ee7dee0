"""Region-month scores kept current while survey answers land.

Answers are read as a file stream; the aggregate is keyed by the survey wave
(state, year, month), so an answer that arrives late still updates its own
group and nothing is dropped for lateness.  Progress and aggregation state
live in the checkpoint, so a stopped run resumes without counting any file
twice.  Each micro-batch's updated groups are committed under the batch's
number.  From time to time the latest update of every group is committed as a
snapshot, so that readers need only the last snapshot and the few updates after
it, however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.sources.batches import commit_batch, committed_batches, read_batches
from driverlens.sources.tables import _nullable, RESPONSES, table_path
from driverlens.streaming.files import default_state_dir, stream_path

KEYS = ["state", "year", "month"]
UPDATE_SCHEMA = "state string, year int, month int, answers long, mean_nps double, batch_id long"
SNAPSHOT_EVERY = 20


def region_month_updates(answers: DataFrame) -> DataFrame:
    """The streaming aggregate: scored answers and mean score per exact (state, year, month)."""
    return answers.groupBy(*KEYS).agg(F.count("nps").alias("answers"), F.avg("nps").alias("mean_nps"))


def _number(name: str) -> int:
    return int(name.partition("-")[2])


def batches_to_read(committed: list[str]) -> list[str]:
    """The last snapshot and the updates after it."""
    last = max((_number(n) for n in committed if n.startswith("snapshot-")), default=-1)
    updates = [n for n in committed if n.startswith("update-") and _number(n) > last]
    return [f"snapshot-{last}"] * (last >= 0) + updates


def current_table(table_dir: str, spark: SparkSession) -> DataFrame:
    """The latest update of every group."""
    updates = read_batches(spark, table_dir, batches_to_read(committed_batches(spark, table_dir)), UPDATE_SCHEMA)
    latest = updates.groupBy(*KEYS).agg(F.max_by(F.struct("answers", "mean_nps"), "batch_id").alias("_r"))
    return latest.select(*KEYS, "_r.answers", "_r.mean_nps")


def commit_updates(updates: DataFrame, batch_id: int, table_dir: str) -> None:
    """Commit a micro-batch's updated groups, and every ``SNAPSHOT_EVERY`` batches a snapshot of all groups.

    A batch that is already committed is left as it is, since a restarted
    stream may send its last batch again.
    """
    spark = updates.sparkSession
    done = committed_batches(spark, table_dir)
    numbered = lambda rows: rows.select(*KEYS, "answers", "mean_nps", F.lit(batch_id).cast("long").alias("batch_id"))
    if f"update-{batch_id}" not in done:
        commit_batch(numbered(updates), table_dir, f"update-{batch_id}")
    if (batch_id + 1) % SNAPSHOT_EVERY == 0 and f"snapshot-{batch_id}" not in done:
        commit_batch(numbered(current_table(table_dir, spark)), table_dir, f"snapshot-{batch_id}")


def run_region_month_stream(
    spark: SparkSession, source_path: str, state_dir: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Process every landed answer file not yet processed, then return the current table.

    ``state_dir`` holds the checkpoint and the written updates; reuse it to
    resume.
    """
    stream = spark.readStream.schema(_nullable(RESPONSES)).option("maxFilesPerTrigger", max_files_per_trigger).parquet(stream_path(spark, source_path))
    table_dir = f"{state_dir.rstrip('/')}/table"
    query = (
        region_month_updates(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda updates, batch_id: commit_updates(updates, batch_id, table_dir))
        .option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return current_table(table_dir, spark)


def responses_region_month_stream(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Region-month mean scores maintained from the answers read as a stream."""
    source = table_path(data_dir, "responses")
    state_dir = state_dir or default_state_dir(spark, "responses_region_month", source)
    return run_region_month_stream(spark, source, state_dir)
