"""Near-duplicate documents by a multi-index Hamming join over min-hash signatures.

Every document's word-shingle set gets a signature of ``chunks * width``
symbols of 16 bits; two signatures differ in about ``1 - similarity`` of their
symbols.  The signature is cut into chunks, and each chunk is indexed once for
every way of leaving out ``errors`` of its symbols.  By the pigeonhole
principle, signatures that differ in at most ``chunks * (errors + 1) - 1``
symbols agree on at least one index key, so none of those pairs is missed.

Documents that share a key are compared on their full shingle sets.  To avoid
all pairs of a popular key:

* documents with equal sets are compared once, through one representative;
* the members of a key gather under its smallest document, which merges the
  many keys of one group of copies into few clusters;
* large clusters are split into blocks that each hold that smallest document;
  members joined to it there need no comparison with other blocks, and only the
  rest is compared with all blocks;
* a task returns only links that join documents not yet joined in it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.llm.components import connected_components
from driverlens.llm.hashing import constants, mix, shingle_set
from driverlens.llm.membership import likely_members, without_ids
from driverlens.session import materialize, ship_package

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
CHUNKS = 10
CHUNK_WIDTH = 5
CHUNK_ERRORS = 1
BLOCK_DOCUMENTS = 1_000
BLOCK_SHINGLES = 1_000_000


def signature(shingles: np.ndarray, symbols: int) -> np.ndarray:
    """The low 16 bits of ``symbols`` independent min-hashes of a non-empty set."""
    factors, offsets = constants(symbols, seed=11), constants(symbols, seed=12)
    least = np.full(symbols, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 1024):  # bounded memory for very long texts
        part = shingles[start : start + 1024, None] * factors + offsets
        np.minimum(least, part.min(axis=0), out=least)
    return mix(least) & np.uint64(0xFFFF)


def index_keys(symbols: np.ndarray, chunks: int, errors: int) -> np.ndarray:
    """Keys of every chunk with every choice of ``errors`` symbols left out."""
    table = symbols.reshape(chunks, -1)
    width = table.shape[1]
    kept = np.array(list(combinations(range(width), width - errors)))
    factors = constants(width - errors, seed=13)
    slots = np.arange(chunks * len(kept), dtype=np.uint64).reshape(chunks, -1)
    hashes = (mix(table[:, kept] + np.uint64(1)) * factors).sum(axis=2, dtype=np.uint64)
    return mix(hashes + mix(slots + np.uint64(1))).ravel()


def _sketches(docs: DataFrame, size: int, chunks: int, width: int, errors: int) -> DataFrame:
    """Per document: size of its shingle set, a 128-bit hash of the set, and its index keys."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, size)
                if len(shingles):
                    digest = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()
                    keys = index_keys(signature(shingles, chunks * width), chunks, errors)
                    rows.append((len(shingles), digest, keys.view(np.int64)))
                else:
                    rows.append((0, None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_hash", "keys"])
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, set_hash binary, keys array<long>")


def _compare(ids: list[int], sides: list[int], sets: list[np.ndarray], percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links between documents, leaving out those implied by earlier ones, and the group that they put each document in.

    Documents on two sides are compared across only.  Intersection sizes are
    counted through posting lists of shared shingles.
    """
    count = len(ids)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(count), sizes)
    _, shingle, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    postings = owner[np.argsort(shingle, kind="stable")]
    ends = np.cumsum(frequency)
    starts = ends - frequency
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    side = np.array(sides)
    crossing = side.min() != side.max()
    group, links = np.arange(count), []
    for i in range(count):
        # those in the first document's group need no link to each other, and all others are compared with them
        if side[i] != side[0] if crossing else i and group[i] == group[0]:
            continue
        mine = shingle[bounds[i] : bounds[i + 1]]
        mine = mine[frequency[mine] > 1]
        if not len(mine):
            continue
        shared = np.bincount(np.concatenate([postings[starts[s] : ends[s]] for s in mine]), minlength=count)
        linked = (100 * shared >= percent * (sizes[i] + sizes - shared)) & (group != group[i])
        if crossing:
            linked &= side != side[i]
        for j in np.flatnonzero(linked):
            if group[j] != group[i]:
                group[group == group[j]] = group[i]
                links.append((ids[i], ids[j]))
    return links, group


def _links(cells: DataFrame, size: int, percent: int) -> DataFrame:
    """``(hub, a, b, n_shingles)`` from ``cells(hub, rest, block, side, doc_id, text)``: links between documents of a cell.

    Documents of a cell without ``rest`` that are not joined to its smallest one are returned with a null ``b``.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ("hub", "rest", "block", "doc_id", "side", "text")
        rows = (row for batch in batches for row in zip(*(batch[c] for c in columns), strict=True))
        for (hub, rest, _), members in groupby(rows, key=itemgetter(0, 1, 2)):
            ids, sides, sets = zip(*((r[3], r[4], shingle_set(r[5], size)) for r in members), strict=True)
            if len(ids) > 1:
                links, group = _compare(ids, sides, sets, percent)
                found = [(hub, a, b, None) for a, b in links]
                if rest < 0:
                    found += [(hub, ids[i], None, len(sets[i])) for i in np.flatnonzero(group != group[0])]
                yield pd.DataFrame(found, columns=["hub", "a", "b", "n_shingles"]).astype("Int64")

    cell = ["hub", "rest", "block"]
    dealt = cells.repartition(*cell).sortWithinPartitions(*cell, "doc_id")
    return dealt.mapInPandas(compare, "hub long, a long, b long, n_shingles long")


def _cluster_links(members: DataFrame, texts: DataFrame, size: int, percent: int, documents: int, shingles: int) -> DataFrame:
    """Links that join all similar documents of each cluster of ``members(hub, doc_id, n_shingles)``."""
    parts = F.ceil(F.greatest(F.count("*") / documents, F.sum("n_shingles") / shingles)).cast("int")
    large = materialize(members.groupBy("hub").agg(parts.alias("blocks")).where("blocks > 1"), "large_clusters")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = members.join(large, "hub", "left").withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
    everywhere = F.when(F.col("doc_id") == F.col("hub"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array("block"))
    cells = placed.select("hub", F.lit(-1).alias("rest"), F.explode(everywhere).alias("block"), F.lit(0).alias("side"), "doc_id")
    found = materialize(_links(cells.join(texts, "doc_id"), size, percent), "cluster_links")

    apart = found.where("b is null").join(large, "hub").select("hub", F.col("a").alias("doc_id"), "n_shingles", "blocks")
    apart = materialize(apart, "unjoined_members")
    links = found.where("b is not null")
    if not apart.isEmpty():
        rests = materialize(apart.groupBy("hub").agg(parts.alias("rests")), "unjoined_parts")
        rest = F.pmod(F.xxhash64("doc_id"), F.col("rests")).cast("int")
        some = apart.join(rests, "hub").select(
            "hub", rest.alias("rest"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("side"), "doc_id"
        )
        every = placed.join(rests, "hub").select(
            "hub", F.explode(F.sequence(F.lit(0), F.col("rests") - 1)).alias("rest"), "block", F.lit(1).alias("side"), "doc_id"
        )
        links = links.unionByName(_links(some.unionByName(every).join(texts, "doc_id"), size, percent))
    return links.select("a", "b")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    chunks: int = CHUNKS,
    width: int = CHUNK_WIDTH,
    errors: int = CHUNK_ERRORS,
    block_documents: int = BLOCK_DOCUMENTS,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``docs(doc_id, text, ...)``.

    Two documents are linked when ``percent`` of the union of their shingle
    sets is shared.  ``component_id`` is the smallest ``doc_id`` reachable
    over links; ``kept`` marks that document.

    Null texts and texts without words have no shingles and stand alone.
    Repeated rows give repeated result rows.  A row without ``doc_id`` is kept,
    with a null ``component_id``.  Columns other than the two are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = materialize(_sketches(texts, shingle_words, chunks, width, errors), "sketches")

    sets = sketches.where("doc_id is not null and set_hash is not null").groupBy("set_hash")
    sets = materialize(
        sets.agg(
            F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")
        ),
        "shingle_sets",
    )
    index = sets.select(F.col("first_id").alias("doc_id"), "n_shingles", F.explode("keys").alias("key"))
    hubs = index.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    members = materialize(index.join(hubs, "key").select("hub", "doc_id", "n_shingles").distinct(), "clusters")

    compared = likely_members(texts, members, "doc_id")
    links = _cluster_links(members, compared, shingle_words, percent, block_documents, block_shingles)
    components = connected_components(links)

    return (
        sketches.select("doc_id", "n_shingles", "set_hash")
        .join(sets.select("set_hash", "first_id"), "set_hash", "left")
        .withColumn("first_id", F.coalesce("first_id", "doc_id"))
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "first_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, the one with the smallest ``doc_id``.

    Repeated rows of one ``doc_id`` are copies too: one of them stays.  Rows
    without ``doc_id`` stay, since nothing tells them apart.  All columns pass.
    """
    groups = materialize(near_duplicate_groups(docs, **options).select("doc_id", "kept"), "near_duplicate_groups")
    repeated = groups.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    repeated = materialize(repeated, "repeated_ids")
    distinct = without_ids(docs, materialize(groups.where("not kept").select("doc_id"), "dropped_ids"), "doc_id")
    if repeated.isEmpty():
        return distinct
    once = distinct.join(repeated, "doc_id", "left_anti")
    return once.unionByName(distinct.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on shingles of four words."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4)
