"""Benchmark decontamination: find item-sized windows of benchmark text inside documents.

The search is a prefix-filtered set join, in DataFrame functions only.  Every
benchmark window is a set of word shingles ordered by how rare they are in the
corpus.  A document that contains the whole window contains its rarest shingle
too, so that one-shingle prefix is all that has to be joined.  Length and
position bounds discard windows that would begin or end outside the document,
and the window is confirmed by the text of its first and last shingles, which
together cover every word of it.

Only shingles that the benchmark holds leave the document scan.  Spark
broadcasts them when the benchmark is small and shuffles both sides when not.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.llm.membership import without_ids
from driverlens.session import materialize

WINDOW_WORDS = 10
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"  # ASCII except digits and a-z
_SEPARATORS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of ``text`` with A-Z lower-cased; other letters keep their case.  Null has none."""
    ascii_only = F.length(text) == F.octet_length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    return F.coalesce(F.filter(F.split(lower, _SEPARATORS), lambda w: w != ""), F.array().cast("array<string>"))


def _count_words(text: Column) -> Column:
    return F.coalesce(F.size(F.filter(F.split(text, _SEPARATORS_ANY_CASE), lambda w: w != "")), F.lit(0))


def _shingles(words: str, size: int) -> Column:
    """Every run of ``size`` words of the array column ``words``, joined by spaces."""
    if size == 1:
        return F.col(words)
    # single words are read by position; slice() would copy the whole array every time
    runs = F.transform(
        F.col(words), lambda word, i: F.concat_ws(" ", word, *(F.get(F.col(words), i + k) for k in range(1, size)))
    )
    return F.slice(runs, 1, F.greatest(F.size(words) - (size - 1), F.lit(0)))


def _windows(items: DataFrame, window: int) -> DataFrame:
    """Distinct ``(item_id, window, length)``: runs of ``window`` words, or all words of a shorter item."""
    words = items.select("item_id", _words(F.col("text")).alias("words")).where("size(words) > 0")
    return (
        words.withColumn("length", F.least(F.size("words"), F.lit(window)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)))
        .select("item_id", F.slice("words", F.col("start"), F.col("length")).alias("words"), "length")
        .select("item_id", F.concat_ws(" ", "words").alias("window"), "length")
        .distinct()
    )


def _key() -> Column:
    """The id of a document or, without one, a hash of its text."""
    return F.coalesce("doc_id", F.when(F.col("text").isNotNull(), F.xxhash64("text")))


def _occurrences(docs: DataFrame, windows: DataFrame, half: int) -> DataFrame:
    """``(doc_id, start, length, window)`` for every place where a window stands in a document.

    Documents without an id stand under their key.
    """
    spark = docs.sparkSession
    parts = (
        windows.select("window", "length")
        .distinct()
        .withColumn("size", F.least("length", F.lit(half)))
        .withColumn("words", F.split("window", " "))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("length") - F.col("size"))))
        .withColumn("shingle", F.concat_ws(" ", F.slice("words", F.col("offset") + 1, F.col("size"))))
        .select("window", "length", "size", "offset", "shingle")
    )
    parts = materialize(parts, "window_shingles")
    known = materialize(parts.select("shingle", "size").distinct(), "benchmark_shingles")

    words = docs.where(_key().isNotNull()).select(_key().alias("doc_id"), _words(F.col("text")).alias("words"))
    found = spark.createDataFrame([], "doc_id long, n_words int, position int, shingle string")
    # At most `half` sizes: one, unless the benchmark has items shorter than a shingle.
    for size in sorted(row["size"] for row in known.select("size").distinct().collect()):
        runs = words.select("doc_id", F.size("words").alias("n_words"), _shingles("words", size).alias("runs"))
        # posexplode() would make Spark test for empty arrays first, splitting the text again for every word
        runs = runs.select("doc_id", "n_words", F.posexplode_outer("runs").alias("position", "shingle"))
        found = found.unionByName(runs.join(known.where(F.col("size") == size).drop("size"), "shingle"))
    found = materialize(found.distinct(), "document_shingles")

    rarity = found.groupBy("shingle").agg(F.count("*").alias("documents_hit"))
    prefix = parts.join(rarity, "shingle", "left").groupBy("window", "length", "size")
    prefix = prefix.agg(
        F.min(F.struct(F.coalesce("documents_hit", F.lit(0)).alias("hits"), "offset", "shingle")).alias("rarest")
    )
    prefix = prefix.where("rarest.hits > 0").select("window", "length", "size", "rarest.offset", "rarest.shingle")
    prefix = materialize(prefix, "window_prefixes")

    candidates = (
        found.join(prefix, "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .where("start >= 0 and start + length <= n_words")
        .select("doc_id", "start", "length", "window", "size")
        .withColumn("words", F.split("window", " "))
        .withColumn("first", F.concat_ws(" ", F.slice("words", 1, F.col("size"))))
        .withColumn("last", F.concat_ws(" ", F.slice("words", F.col("length") - F.col("size") + 1, F.col("size"))))
        .withColumn("last_start", F.col("start") + F.col("length") - F.col("size"))
        .drop("words", "size")
    )
    at = found.select("doc_id", "position", "shingle")
    begins = at.toDF("doc_id", "start", "first")
    ends = at.toDF("doc_id", "last_start", "last")
    return (
        candidates.join(begins, ["doc_id", "start", "first"], "left_semi")
        .join(ends, ["doc_id", "last_start", "last"], "left_semi")
        .select("doc_id", "start", "length", "window")
    )


def _hits(docs: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Per document with a hit: ``n_hit`` words inside windows, and the ``items`` they belong to."""
    half = (window + 1) // 2  # two shingles cover a window
    windows = materialize(_windows(items, window), "benchmark_windows")
    occurrences = materialize(_occurrences(docs, windows, half), "window_occurrences")
    words = occurrences.groupBy("doc_id").agg(F.collect_set(F.struct("start", "length")).alias("places"))
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p.start, p.start + p.length - 1)))
    words = words.select("doc_id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"))
    found = occurrences.select("doc_id", "window").distinct().join(windows.select("window", "item_id"), "window")
    found = found.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    return words.join(found, "doc_id", "left")


def benchmark_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """How much of every row of ``docs(doc_id, text, ...)`` is text of ``items(item_id, text, ...)``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurrence of
    a window), ``items`` (ids, sorted as strings), ``n_items`` and
    ``contaminated``.

    A window is ``window`` consecutive words of an item, or the whole item if
    it is shorter.  Null texts have no words; items without words match
    nothing.  Items without an id count as hits but are not listed.  Repeated
    documents are reported once per row; rows that share an id share their
    hits, as do rows without one that share their text.  Other columns are not read.
    """
    counted = docs.select("doc_id", _key().alias("_key"), _count_words(F.col("text")).cast("long").alias("n_words"))
    return counted.join(_hits(docs, items, window).withColumnRenamed("doc_id", "_key"), "_key", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the documents that hold a window of benchmark text; all columns pass."""
    windows = materialize(_windows(items, window), "benchmark_windows")
    hit = _occurrences(docs, windows, (window + 1) // 2).select(F.col("doc_id").alias("_key")).distinct()
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), _key().alias("_key"))
    return without_ids(rows, materialize(hit, "contaminated"), "_key").select("row.*")


def benchmark_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of all documents; ``items_sha256`` hashes the comma-joined item ids."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    overlap = benchmark_overlap(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return overlap.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated"
    )
