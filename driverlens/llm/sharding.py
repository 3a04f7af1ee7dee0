"""Sharding by rendezvous hashing: every record goes to the shard that it scores highest.

A record's score on a shard depends on its key, the shard's number and weight
and nothing else.  A new shard therefore takes only the records it wins, and a
removed one gives up only its own; no other record moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driverlens.session import materialize

SHARDS = 16
SLOT_BUCKETS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard with the highest score; shards of weight 0 get no records.

    The score is ``-weight / ln(u)``, with ``u`` in (0, 1) drawn by a hash of
    the key's text and the shard number: a shard's share of the records is
    its share of the total weight.  A null key counts as a key of its own.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a positive weight")
    name = F.coalesce(key.cast("string"), F.lit("\0null"))
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            bits = F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11)  # 53 bits, exact in a double
            score = -float(weight) / F.ln((bits + 0.5) / float(2**53))
            scores.append(F.struct(score.alias("score"), F.lit(-shard).alias("shard")))
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return -best["shard"]


def number_in_shard(records: DataFrame, buckets: int = SLOT_BUCKETS) -> DataFrame:
    """``records(doc_id, shard, ...)`` with ``slot``: 0, 1, 2, ... without gaps in every shard.

    A shard's records are numbered in hash buckets of the key, each behind the
    sum of the buckets before it, so no task holds a whole shard.
    """
    records = records.withColumn("_bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    records = materialize(records, "shard_records")
    sizes = records.groupBy("shard", "_bucket").count()  # shards * buckets rows
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_bucket")) - F.col("count")
    sizes = sizes.select("shard", "_bucket", before.alias("_before"))
    others = sorted(set(records.columns) - {"doc_id", "shard", "_bucket"})
    row = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy("doc_id", *others))
    numbered = records.withColumn("_row", row).join(F.broadcast(sizes), ["shard", "_bucket"])
    return numbered.withColumn("slot", (F.col("_before") + F.col("_row") - 1).cast("long")).drop("_row", "_before", "_bucket")


def assign_shards(docs: DataFrame, weights: Sequence[float] = (1.0,) * SHARDS, key: str = "doc_id") -> DataFrame:
    """``docs`` with a column ``shard``; all columns and rows pass, one named ``shard`` is replaced.

    Rows that share a key share a shard, repeated rows and null keys included.
    """
    return docs.withColumn("shard", rendezvous_shard(F.col(key), weights))


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document over 16 equal shards, and its shard if there were 17."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    records = assign_shards(docs).select(
        "doc_id",
        size.alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        rendezvous_shard(F.col("doc_id"), (1.0,) * (SHARDS + 1)).alias("grown_shard"),
    )
    return number_in_shard(records).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
