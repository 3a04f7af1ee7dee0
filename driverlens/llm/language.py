"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams by rank.  A document is
given the language whose profile has the smallest out-of-place distance: the
sum, over the document's own most frequent n-grams, of how far their ranks lie
apart, with the profile length for n-grams that the profile lacks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driverlens.session import ship_package

PROFILE_SIZE = 300
LONGEST_GRAM = 3
UNKNOWN = "und"
_BITS = 21  # of a code point


@cache
def _letters() -> np.ndarray:
    """For every code point, itself if it is a letter, else a space."""
    table = np.full(0x110000, 32, np.uint64)
    letters = [c for c in range(0x110000) if chr(c).isalpha()]
    table[letters] = letters
    return table


def count_grams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of 1 to 3 characters, packed in 64 bits, and their counts.

    Letters are lower-cased; what lies between words counts as one space.
    """
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    codes = np.concatenate([[np.uint64(32)], _letters()[codes], [np.uint64(32)]])
    codes = codes[np.concatenate([[True], (codes[1:] != 32) | (codes[:-1] != 32)])]
    grams = [codes[codes != 32]]
    packed = codes
    for length in range(2, LONGEST_GRAM + 1):
        packed = (packed[:-1] << np.uint64(_BITS)) | codes[length - 1 :]
        grams.append(packed)
    if not len(grams[0]):
        return np.empty(0, np.uint64), np.empty(0, int)
    return np.unique(np.concatenate(grams), return_counts=True)


def _add_up(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    distinct, which = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(which, np.concatenate(counts)).astype(np.int64)


def _language_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts per language, added up within each batch."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            grams, counts, held = [], [], 0
            for text in texts:
                found = count_grams(text)
                grams.append(found[0])
                counts.append(found[1])
                held += len(found[0])
                if held > 2_000_000:
                    total = _add_up(grams, counts)
                    grams, counts, held = [total[0]], [total[1]], 0
            distinct, total = _add_up(grams, counts)
            yield pd.DataFrame({"lang": lang, "gram": distinct.view(np.int64), "times": total})


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of every ``lang`` in ``labelled(text, lang)``, by rank.

    Ties go to the smaller n-gram.  Rows without a language or text teach nothing.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("lang is not null and text is not null").select("lang", "text")
    times = rows.mapInPandas(_language_counts, "lang string, gram long, times long")
    times = times.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    top = times.withColumn("rank", rank).where(F.col("rank") <= size).toPandas()  # languages * size rows
    return {
        lang: part.sort_values("rank")["gram"].to_numpy(np.int64).view(np.uint64)
        for lang, part in top.groupby("lang")
    }


class Profiles:
    """Profiles arranged so that a document is measured against all languages at once."""

    def __init__(self, profiles: dict[str, np.ndarray], size: int = PROFILE_SIZE):
        self.size = size
        self.languages = sorted(profiles)
        self.grams = np.unique(np.concatenate([np.empty(0, np.uint64), *profiles.values()]))
        self.ranks = np.full((len(self.languages), len(self.grams)), -1)
        for row, lang in enumerate(self.languages):
            self.ranks[row, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and score: 1 for ranks equal to the profile's, 0 for no n-gram in common."""
        grams, counts = count_grams(text)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        grams = grams[np.argsort(-counts, kind="stable")[: self.size]]
        at = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == grams, self.ranks[:, at], -1)
        apart = np.where(ranks >= 0, np.abs(ranks - np.arange(len(grams))), self.size)
        distance = apart.sum(axis=1)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(grams)))


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text, ...)``.

    Texts that are null or have no letter get ``und`` and score 0, as does
    everything if no profile was learnt.  Equal distances go to the first
    language in alphabetical order.  Other columns are not read.
    """
    ship_package(docs.sparkSession)
    model = Profiles(profiles)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return docs.select("doc_id", predict("text").alias("found")).select("doc_id", "found.*")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from four fifths of them.

    ``held_out`` marks the fifth, chosen by the CRC-32 of the id, that the
    profiles have not seen.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    profiles = learn_profiles(docs.where(~held_out))
    return identify_language(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
