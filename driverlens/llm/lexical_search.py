"""Ranked full-text search of a set of queries over all documents.

A document scores by how often it holds a query's terms, weighed by their
rarity and by the document's length.  Most documents hold only common terms of
a query, so they are grouped by which terms they hold: a group's best possible
score follows from those terms, and groups are scored from the highest
downwards only until no other can reach the best ``top`` documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driverlens.session import materialize, ship_package

QUERY_BYTES = 1 << 20  # queries searched at once hold about this much text
_CELLS = 1 << 23  # term counts that a task holds at once: 32 MB
# lower-cases A-Z; what is neither a letter, a digit nor outside ASCII parts the terms
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes | None) -> list[bytes]:
    """Terms of a UTF-8 text in order; null has none."""
    return text.translate(_TERM_BYTES).split() if text else []


def _index_terms(vocabulary: Broadcast):
    """Keeps of every document its length in terms, and which terms of the vocabulary it holds how often."""

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = vocabulary.value.get
        for batch in batches:
            lengths, places, counts = [], [], []
            for text in batch.pop("text"):
                terms = terms_of(text)
                found = Counter(map(number, terms))
                found.pop(None, None)
                lengths.append(len(terms))
                places.append(np.fromiter(found, np.int32, len(found)).tobytes())
                counts.append(np.fromiter(found.values(), np.int32, len(found)).tobytes())
            yield batch.assign(length=lengths, terms=places, counts=counts)

    return index


def _count_documents(size: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        documents = np.zeros(size, np.int64)
        for batch in batches:
            documents += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.int32), minlength=size)
        yield pd.DataFrame({"term": np.flatnonzero(documents), "documents": documents[documents > 0]})

    return count


class BestDocuments:
    """The best documents of one query among those seen so far; equal scores by ascending id."""

    def __init__(self, top: int):
        self.top, self.ids, self.scores = top, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that another document must reach to matter."""
        return int(self.scores[-1]) if len(self.scores) == self.top else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids[scores > 0]), np.append(self.scores, scores[scores > 0])
        order = np.lexsort((ids, -scores))[: self.top]
        self.ids, self.scores = ids[order], scores[order]


def group_by_mask(held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct columns of a boolean matrix, and for each column which of them it equals."""
    bits = np.packbits(held, axis=0)
    words = np.zeros((held.shape[1], -(-len(bits) // 8)), np.uint64)
    words.view(np.uint8)[:, : len(bits)] = bits.T
    group = np.zeros(len(words), np.int64)
    for word in words.T:  # 64 terms at a time
        group = np.unique(group * len(words) + np.unique(word, return_inverse=True)[1], return_inverse=True)[1]
    first = np.full(group.max(initial=-1) + 1, -1)
    first[group] = np.arange(len(group))
    return held[:, first], group


def add_best(best: BestDocuments, ids: np.ndarray, counts: np.ndarray, norms: np.ndarray, weights: np.ndarray) -> None:
    """Add to ``best`` every document that belongs there.

    ``counts`` has a row for each term of the query and a column for each
    document; ``norms`` are the documents' length norms.
    """
    masks, group = group_by_mask(counts > 0)
    # a term gives most where it is most frequent and the norm is least
    highest = weights * _part(counts.max(axis=1).astype(np.int64), norms.min())
    bounds = highest @ masks
    members = np.argsort(-bounds[group], kind="stable")
    ordered, at = bounds[group][members], 0
    while at < len(members) and ordered[at] >= best.least:
        end = np.searchsorted(-ordered, -ordered[min(at + 4 * best.top, len(members)) - 1], "right")  # whole groups
        chosen = members[at:end]
        scores = weights @ _part(counts[:, chosen].astype(np.int64), norms[chosen])
        best.add(ids[chosen], scores)
        at = end


def _part(counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * counts // (1000 * counts + 20 * norms)


def _search(queries: Broadcast, size: int, documents: int, all_terms: int, top: int):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [BestDocuments(top) for _ in queries.value]
        rows = max(1, _CELLS // max(1, size))
        for batch in batches:
            for start in range(0, len(batch), rows):
                part = batch.iloc[start : start + rows]
                counts = np.zeros((size, len(part)), np.int32)
                column = np.repeat(np.arange(len(part)), part["terms"].map(len) // 4)
                counts[np.frombuffer(b"".join(part["terms"]), np.int32), column] = np.frombuffer(
                    b"".join(part["counts"]), np.int32
                )
                norms = 50 + 50 * part["length"].to_numpy(np.int64) * documents // all_terms
                ids = part["doc_id"].to_numpy(np.int64)
                for best, (_, terms, weights) in zip(found, queries.value, strict=True):
                    add_best(best, ids, counts[terms], norms, weights)
        for best, (item, _, _) in zip(found, queries.value, strict=True):
            if len(best.ids):
                yield pd.DataFrame({"item_id": item, "doc_id": best.ids, "score": best.scores})

    return search


def _search_block(docs: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """Search for queries that are few enough to be sent to every task."""
    spark = docs.sparkSession
    items = [(row[0], sorted(set(terms_of(row[1])))) for row in queries.collect()]
    vocabulary = {term: i for i, term in enumerate(sorted({t for _, terms in items for t in terms}))}
    indexed = docs.mapInPandas(
        _index_terms(spark.sparkContext.broadcast(vocabulary)), "doc_id long, length long, terms binary, counts binary"
    )
    indexed = materialize(indexed, "term_index").where("length > 0")
    documents, all_terms = indexed.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = indexed.select("terms").mapInPandas(_count_documents(len(vocabulary)), "term long, documents long")
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, count in holding.groupBy("term").agg(F.sum("documents")).collect():  # the vocabulary at most
        frequency[term] = count
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * f + 1))) for f in frequency.tolist()]
    weights = np.array(weights, np.int64)
    numbered = [(item, np.array([vocabulary[t] for t in terms])) for item, terms in items if terms]
    sent = spark.sparkContext.broadcast([(item, terms, weights[terms]) for item, terms in numbered])
    search = _search(sent, len(vocabulary), documents, all_terms, top)
    key = queries.schema["item_id"].dataType.simpleString()
    return indexed.where("doc_id is not null").mapInPandas(search, f"item_id {key}, doc_id long, score long")


def search_documents(docs: DataFrame, queries: DataFrame, top: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``top`` best documents of ``docs(doc_id, text)`` for each query.

    ``queries(item_id, text)`` are searched in blocks of about ``QUERY_BYTES``
    of text; each block reads the documents once.  Only scores above 0 count,
    and equal scores are ranked by ascending ``doc_id``.  Null texts and texts
    without terms match nothing; documents with a null id count in the
    statistics but are not returned.  Queries that share an id are ranked as
    one list.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    queries = queries.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    text_bytes = queries.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + text_bytes // QUERY_BYTES
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = _search_block(docs, queries.where(block == 0), top)
    for i in range(1, blocks):
        found = found.unionByName(_search_block(docs, queries.where(block == i), top))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.select("item_id", F.row_number().over(order).alias("rank"), "doc_id", "score")
    return ranked.where(F.col("rank") <= top)


def benchmark_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_documents(docs, items)
