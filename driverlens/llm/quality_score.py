"""Quality score of documents: logistic regression over hashed word n-grams.

Training follows the regularised leader: per-coordinate step sizes for rare
n-grams, and an L1 term that leaves most weights at exactly zero.  Parts of the
training sample are learnt in parallel and their weights averaged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.llm.hashing import window_hashes, word_hashes
from driverlens.session import ship_package

WEIGHT_BITS = 18
MAX_TRAINING_ROWS = 20_000
PARTS = 4
PASSES = 5
THRESHOLD = 0.3
# runs of letters and digits, and runs of other visible characters
_TOKENS = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+")
_ECHO = np.uint64(0x5DEECE66D)


def hashed_ngrams(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """Weight positions and values of a text's one- and two-word n-grams; values have length 1.

    A word that repeats the one before it is read as one special word, so that
    echoes of any word share a weight.  A text without words has only the
    constant term at position 0.
    """
    words = word_hashes(_TOKENS.findall(text.lower())) if text else np.empty(0, np.uint64)
    words[1:][words[1:] == words[:-1]] = _ECHO
    grams = np.concatenate([window_hashes(words, 1), window_hashes(words, 2)])
    places, times = np.unique(grams >> np.uint64(64 - WEIGHT_BITS), return_counts=True)
    values = np.sqrt(times)
    if len(values):
        values = values / np.sqrt((values**2).sum())
    return np.append(places.astype(np.int64), 0), np.append(values, 1.0)


class FollowTheLeader:
    """Follow-the-regularised-leader (proximal) updates for the logistic loss."""

    def __init__(self, alpha: float = 2.0, beta: float = 1.0, l1: float = 0.01, l2: float = 0.001):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z = np.zeros(1 << WEIGHT_BITS)
        self.n = np.zeros(1 << WEIGHT_BITS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -shrunk / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def learn(self, places: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(places)
        gradient = (1 / (1 + np.exp(-(weights @ values))) - label) * values
        step = (np.sqrt(self.n[places] + gradient**2) - np.sqrt(self.n[places])) / self.alpha
        # a position can stand twice (the constant term): add.at counts both
        np.add.at(self.z, places, gradient - step * weights)
        np.add.at(self.n, places, gradient**2)


def _train_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    rows = [(*hashed_ngrams(text), label) for b in batches for text, label in zip(b["text"], b["label"], strict=True)]
    if rows:
        model = FollowTheLeader()
        for _ in range(PASSES):
            for places, values, label in rows:
                model.learn(places, values, label)
        weights = model.weights()
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"place": used, "weight": weights[used]})


def train_quality_model(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> np.ndarray:
    """Weights learnt from ``labelled(doc_id, text, label)``, whose ``label`` is 0 or 1.

    ``labelled`` must hold about ``max_rows`` rows at most; each of ``PARTS``
    tasks keeps the n-grams of its share in memory.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.select("doc_id", F.col("text").cast("binary").alias("text"), F.col("label").cast("int"))
    rows = rows.withColumn("order", F.xxhash64("doc_id"))
    parts = rows.repartition(PARTS, "order").sortWithinPartitions("order", "doc_id", "label").select("text", "label")
    learnt = parts.mapInPandas(_train_part, "place long, weight double")
    table = learnt.groupBy("place").agg((F.sum("weight") / PARTS).alias("weight")).toPandas()  # 2 ** WEIGHT_BITS rows at most
    weights = np.zeros(1 << WEIGHT_BITS, np.float32)
    weights[table["place"].to_numpy(np.int64)] = table["weight"]
    return weights


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``(doc_id, score)`` for every row of ``docs(doc_id, text, ...)``: the chance of label 1.

    Null and empty texts get the score of the constant term.  Repeated rows
    score alike; other columns are not read.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        dots = [weights[places] @ values for places, values in map(hashed_ngrams, texts)]
        return pd.Series(1 / (1 + np.exp(-np.array(dots, float))))

    return docs.select("doc_id", score(F.col("text").cast("binary")).alias("score"))


def training_sample(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``(doc_id, text, label)`` of about ``max_rows`` labelled documents, or all if there are fewer.

    Rows are chosen by a hash of their id.  Labels other than 0 and 1 are left out.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    share = min(1.0, max_rows / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id", F.lit("training")), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # bounded by max_rows


def quality_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones.

    ``held_out`` marks the fifth, chosen by the CRC-32 of the id, whose labels
    were not used.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = score_quality(docs, train_quality_model(training_sample(docs, labels)))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
