"""Batch sentiment scoring of article texts with a supplied classifier.

The classifier is a parameter: a zero-argument factory returning a callable
that maps a list of texts to a list of ``{label: probability}`` dicts.  It is
built once per task inside an iterator Pandas UDF, texts are cut to a token
budget and sent in fixed-size batches, and the labels are lower-cased.

``LexiconClassifier`` is used when no model is supplied.  It adds up the
polarity of a text's words, which ``learn_polarity`` takes from the articles
themselves: a word is positive if it stands in articles with positive seed words
more often than in articles with negative ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from functools import partial

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driverlens.functions.text import polarity
from driverlens.session import ship_package

Classifier = Callable[[list[str]], list[dict[str, float]]]

MAX_TOKENS = 256
BATCH_SIZE = 32

_WORD = re.compile(r"\w+", re.UNICODE)


# Words whose tone is known beforehand.
POSITIVE_SEEDS = (
    "рост", "вырос", "рекордный", "сильный", "лучший", "стабильный", "прибыль", "повысил",
    "запустил", "расширил", "новый", "быстрый", "качество", "соглашение", "инвестиции", "получил",
)  # fmt: off
NEGATIVE_SEEDS = (
    "сбой", "штраф", "жалобы", "слабый", "снижение", "снизил", "суд", "старый", "проверка",
    "закрыл", "обращение", "падение", "убыток",
)  # fmt: off
SEEDS = dict.fromkeys(POSITIVE_SEEDS, 2.0) | dict.fromkeys(NEGATIVE_SEEDS, -2.0)
PRIOR_ARTICLES = 20
LEAST_POLARITY = 0.4
MOST_WORDS = 50_000


def learn_polarity(texts: DataFrame, text_col: str = "text") -> dict[str, float]:
    """Polarity of words, from how often they occur in articles with positive and with negative seed words.

    It is the logarithm of how much the odds of a positive article rise when
    the word is there.  Rare words are drawn to 0 as if they had also been in
    ``PRIOR_ARTICLES`` average articles, and words near 0 are left out.  Seeds
    keep their own polarity.  Repeated texts count once; of more than
    ``MOST_WORDS`` words the most frequent stay, which bounds the model.
    """
    words = F.array_distinct(F.split(F.lower(text_col), r"(?U)[^\p{L}\p{N}_]+"))
    holds = lambda seeds: F.arrays_overlap("words", F.array(*map(F.lit, seeds)))
    articles = texts.select(text_col).distinct().select(words.alias("words"))
    articles = articles.select("words", holds(POSITIVE_SEEDS).alias("good"), holds(NEGATIVE_SEEDS).alias("bad")).where("good <> bad")
    counted = articles.select(F.explode("words").alias("word"), "good").groupBy("word")
    counted = counted.agg(F.count("*").alias("articles"), F.count_if("good").alias("good"))
    total = articles.agg(F.count("*").alias("articles"), F.count_if("good").alias("good")).first()
    if not 0 < total["good"] < total["articles"]:
        return dict(SEEDS)
    usual = total["good"] / total["articles"]
    good, bad = F.col("good") + PRIOR_ARTICLES * usual, F.col("articles") - F.col("good") + PRIOR_ARTICLES * (1 - usual)
    polarity = F.ln(good / bad) - math.log(usual / (1 - usual))
    found = counted.select("word", "articles", polarity.alias("polarity")).where(F.abs("polarity") >= LEAST_POLARITY)
    found = found.where("word <> ''").orderBy(F.desc("articles"), "word").limit(MOST_WORDS)
    return {row["word"]: row["polarity"] for row in found.collect()} | SEEDS


class LexiconClassifier:
    """Negative / neutral / positive probabilities from the polarity of a text's words."""

    def __init__(self, polarity: dict[str, float] | None = None, max_tokens: int = MAX_TOKENS):
        self.polarity = SEEDS if polarity is None else polarity
        self.max_tokens = max_tokens

    def __call__(self, texts: list[str]) -> list[dict[str, float]]:
        out = []
        for text in texts:
            words = _WORD.findall((text or "").lower())[: self.max_tokens]
            found = [self.polarity[w] for w in words if w in self.polarity]
            negative, positive = -sum(p for p in found if p < 0), sum(p for p in found if p > 0)
            # long texts need more words of one tone to be called anything but neutral
            scale = 1 / (1 + len(words) / 50)
            z = [math.exp(min(negative * scale, 50)), math.exp(0.5), math.exp(min(positive * scale, 50))]
            out.append({label: x / sum(z) for label, x in zip(("NEGATIVE", "NEUTRAL", "POSITIVE"), z, strict=True)})
        return out


def cut_text(text: str | None, max_tokens: int = MAX_TOKENS) -> str:
    """The text up to the end of its ``max_tokens``-th word."""
    ends = [m.end() for _, m in zip(range(max_tokens + 1), _WORD.finditer(text or ""))]
    return (text or "") if len(ends) <= max_tokens else text[: ends[max_tokens - 1]]


SCORES_TYPE = T.MapType(T.StringType(), T.DoubleType())


def score_texts(text: Column, classifier_factory: Callable[[], Classifier] = LexiconClassifier, batch_size: int = BATCH_SIZE) -> Column:
    """A map of lower-cased label -> probability per text, scored in batches by a classifier built once per task."""

    @F.pandas_udf(SCORES_TYPE)
    def _score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        classify = classifier_factory()
        for texts in batches:
            values = [cut_text(t) for t in texts]
            scored: list[dict[str, float]] = []
            for start in range(0, len(values), batch_size):
                for d in classify(values[start:start + batch_size]):
                    scored.append({str(k).lower(): float(v) for k, v in d.items()})
            yield pd.Series(scored)

    return _score(text)


def learnt_classifier(texts: DataFrame, text_col: str = "text") -> Callable[[], Classifier]:
    """Makes classifiers by word polarity as learnt from ``texts``."""
    return partial(LexiconClassifier, learn_polarity(texts, text_col))


def score_sentiment(
    texts: DataFrame,
    text_col: str = "text",
    classifier_factory: Callable[[], Classifier] | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Add ``scores`` and ``positivity`` = round(p_positive - p_negative, 4) to a table of texts.

    Without a classifier, word polarity is learnt from the texts themselves.
    """
    ship_package(texts.sparkSession)
    classifier_factory = classifier_factory or learnt_classifier(texts, text_col)
    scored = texts.withColumn("scores", score_texts(F.col(text_col), classifier_factory, batch_size))
    return scored.withColumn("positivity", polarity("scores"))
