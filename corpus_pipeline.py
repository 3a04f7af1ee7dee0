"""Training-corpus pipeline: from raw documents to a clean, mixed and sharded corpus.

Every stage is a function ``(spark, docs, data_dir) -> DataFrame`` over all
documents that the stage before it kept.  All columns pass through every stage.
Documents without an id, repeated rows and null sources are treated as others
are; what that means is stated by the operator that a stage calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from driverlens.llm.decontamination import drop_contaminated
from driverlens.llm.near_duplicates import drop_near_duplicates
from driverlens.llm.quality_votes import drop_low_quality
from driverlens.llm.sharding import assign_shards
from driverlens.llm.source_mix import mix_sources
from driverlens.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules together judge to be bad, null and empty texts among them."""
    return drop_low_quality(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.  Null and empty texts are no copies of each other."""
    return drop_near_duplicates(docs)


def keep_benchmarks_out(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold text of the benchmark items.  Null and empty texts hold none."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, and shuffle them."""
    return mix_sources(docs, copy=None)


def deal_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the shard that every document is trained from."""
    return assign_shards(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", keep_benchmarks_out),
    ("source mix", mix_to_target_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The finished corpus of ``documents``; each stage is written to the shared folder before the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
