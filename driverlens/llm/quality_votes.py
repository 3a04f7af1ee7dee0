"""Document quality by weak supervision: rules vote or abstain, and their accuracies are learnt.

No rule decides alone.  Expectation-maximisation finds, without labels, how
often each rule votes for good and for bad documents, and combines the votes
of a document into the probability that it is good.  The learning input is the
number of documents per pattern of votes: at most ``3 ** rules`` rows, however
large the corpus.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.llm.hashing import window_hashes, word_hashes
from driverlens.session import materialize, ship_package

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
KEEP_PROBABILITY = 0.5
DOUBT = 0.001  # share of votes that are random in any rule, so that no single vote can decide
_SPACE = [0x20, *range(0x09, 0x0E)]

# name: (vote for "good" when, vote for "bad" when); otherwise the rule abstains
RULES = {
    "length": ("n_words >= 50", "n_words < 20"),
    "symbols": ("n_symbols < 0.01 * word_chars", "n_symbols > 0.03 * word_chars"),
    "punctuation": ("n_punctuation < 0.08 * word_chars", "n_punctuation > 0.14 * word_chars"),
    "capitals": ("n_capitals < 0.08 * word_chars", "n_capitals > 0.25 * word_chars"),
    "echoes": ("n_echoes <= 0.04 * n_words", "n_echoes > 0.15 * n_words"),
    "repeated_text": ("n_repeat_words <= 0.1 * n_words", "n_repeat_words > 0.3 * n_words"),
    "repeated_lines": ("n_dup_lines = 0 and n_lines > 1", "n_dup_lines > 1 and n_dup_lines > 0.3 * n_lines"),
    "word_length": ("word_chars between 3 * n_words and 10 * n_words", "word_chars not between 2 * n_words and 15 * n_words"),
}

COUNTS = "n_words long, word_chars long, n_symbols long, n_punctuation long, n_capitals long, n_lines long, n_dup_lines long, n_echoes long, n_repeat_words long"


def count_features(text: bytes | None) -> tuple[int, ...]:
    """The counts that the rules read, in the order of ``COUNTS``; all 0 for a null text."""
    text = text or b""
    words = word_hashes(text.split())
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    windows = window_hashes(words, REPEAT_WINDOW)
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1) if len(windows) else np.empty(0, int)
    edges = np.zeros(len(words) + 1, int)  # +1 where a repeated window begins, -1 behind its end
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WINDOW, -1)
    punctuation = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
    return (
        len(words),
        int(seen[:0x80].sum() + seen[0xC0:].sum() - seen[_SPACE].sum()),  # without UTF-8 continuation bytes
        int(seen[list(b"#*$%&|<>")].sum()),
        int(seen[punctuation].sum()),
        int(seen[ord("A") : ord("Z") + 1].sum()),
        len(lines),
        len(lines) - len(set(lines)),
        int((words[1:] == words[:-1]).sum()),
        int((np.cumsum(edges) > 0).sum()),
    )


def with_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``_counts`` of the rule inputs of its ``text``."""

    @F.pandas_udf(COUNTS)
    def counts(texts: pd.Series) -> pd.DataFrame:
        names = [part.split()[0] for part in COUNTS.split(", ")]
        return pd.DataFrame([count_features(t) for t in texts], columns=names)

    ship_package(docs.sparkSession)
    return docs.withColumn("_counts", counts(F.col("text").cast("binary")))


def _vote(rule: str) -> Column:
    """1 for good, 2 for bad, 0 for no vote, from the columns of ``COUNTS``."""
    good, bad = RULES[rule]
    return F.when(F.expr(bad), 2).when(F.expr(good), 1).otherwise(0)


def learn_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over distinct vote patterns (rows) and their document counts.

    Returns the share of good and bad documents, and for each class, rule and
    vote (0, 1, 2) its probability.  Starts from the majority of the votes.
    """
    good, bad = (patterns == 1).sum(1), (patterns == 2).sum(1)
    posterior = (good + 1) / (good + bad + 2)
    onehot = (patterns[:, :, None] == np.arange(3)).astype(float)
    for _ in range(rounds):
        weight = np.stack([posterior, 1 - posterior]) * counts
        share = (weight.sum(1) + 1) / (counts.sum() + 2)
        votes = np.einsum("kp,prv->krv", weight, onehot) + 0.1
        votes = (1 - DOUBT) * votes / votes.sum(2, keepdims=True) + DOUBT / 3
        log_odds = np.einsum("krv,prv->kp", np.log(votes), onehot) + np.log(share)[:, None]
        updated = 1 / (1 + np.exp(np.clip(log_odds[1] - log_odds[0], -500, 500)))
        if np.abs(updated - posterior).max() < 1e-9:
            break
        posterior = updated
    return share, votes


def quality_probability(counted: DataFrame) -> Column:
    """Probability that a document is good, as an expression over the columns of ``COUNTS``.

    Learns from all rows of ``counted``.  An empty table gives an undecided 0.5.
    """
    votes = counted.groupBy(*(_vote(rule).alias(rule) for rule in RULES)).agg(F.count("*").alias("documents"))
    table = votes.toPandas()  # at most 3 ** len(RULES) rows
    if table.empty:
        return F.lit(0.5)
    share, chances = learn_votes(table[list(RULES)].to_numpy(), table["documents"].to_numpy(float))
    log_odds = F.lit(float(np.log(share[0] / share[1])))
    for i, rule in enumerate(RULES):
        weights = [float(w) for w in np.log(chances[0, i] / chances[1, i])]
        log_odds = log_odds + F.element_at(F.array(*map(F.lit, weights)), _vote(rule) + 1)
    return 1 / (1 + F.exp(-log_odds))


def _base_failed() -> Column:
    return F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words")


def document_quality(docs: DataFrame) -> DataFrame:
    """Per row of ``docs(doc_id, text, ...)``: its counts, ``quality_probability`` and ``kept``.

    Documents of fewer than 20 words, or with over 30 % of their words in
    repeated 8-word windows, fail whatever the votes say.  Null and empty
    texts have no words and so fail.  Repeated rows are judged alike, each on
    its own row; no other column than the two is read.
    """
    counted = with_counts(docs.select("doc_id", "text")).select("doc_id", "_counts.*")
    counted = materialize(counted, "document_counts")
    scored = counted.withColumn("quality_probability", quality_probability(counted)).withColumn(
        "base_failed", _base_failed()
    )
    return scored.withColumn("kept", ~F.col("base_failed") & (F.col("quality_probability") >= KEEP_PROBABILITY))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that :func:`document_quality` rejects; all columns pass."""
    counts = materialize(with_counts(docs.select("text")).select("_counts.*"), "document_counts")
    probability = quality_probability(counts)
    judged = with_counts(docs.select(F.struct("*").alias("_row"), "text")).select("_row", "_counts.*")
    return judged.where(~_base_failed() & (probability >= KEEP_PROBABILITY)).select("_row.*")


def document_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document."""
    scored = document_quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return scored.select(*columns, "quality_probability")
