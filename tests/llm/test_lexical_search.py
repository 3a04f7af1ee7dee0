"""Ranked search against a plain scan of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from driverlens.llm import lexical_search
from driverlens.llm.lexical_search import BestDocuments, add_best, benchmark_search_report, group_by_mask, search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def plain_search(docs, queries, top):
    counted = {i: Counter(terms(text)) for i, text in docs}
    lengths = {i: sum(c.values()) for i, c in counted.items() if c}
    n, total = len(lengths), sum(lengths.values())
    df = Counter(t for c in counted.values() for t in c)
    found = []
    for item, text in queries:
        scores = []
        for i, length in lengths.items():
            m = 50 + 50 * length * n // total
            score = 0
            for t in set(terms(text)):
                tf = counted[i][t]
                weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                score += weight * (1_000_000_000 * tf // (1000 * tf + 20 * m))
            if score > 0:
                scores.append((-score, i))
        found += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def invented_rows(seed, docs=400, queries=9):
    """Made-up texts over few words, so that ties and common terms abound; some rows are odd."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(90)] + ["É", "é", "Das", "x1"]
    text = lambda most: " ,-"[rng.randrange(3)].join(words[int(len(words) * rng.random() ** 2)] for _ in range(rng.randint(1, most)))
    rows = [(i, text(30)) for i in range(docs)]
    rows[:5] = [(0, None), (1, ""), (2, " ,;"), (3, "w1 " * 40_000), (4, rows[5][1])]
    return rows, [(i, text(100)) for i in range(queries)] + [(90, None), (91, "..."), (92, "absent words")]


def test_equals_a_plain_scan(spark, monkeypatch):
    docs, queries = invented_rows(1)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 700)  # several blocks of queries
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, score string").repartition(3)
    found = search_documents(table, spark.createDataFrame(queries, "item_id long, text string"), top=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 7)


def test_empty_tables_give_no_rows(spark):
    docs, queries = invented_rows(2, docs=20, queries=1)
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    queries = spark.createDataFrame(queries, "item_id long, text string")
    assert search_documents(docs.where("false"), queries).count() == 0
    assert search_documents(docs, queries.where("false")).count() == 0


def test_groups_are_the_distinct_sets_of_terms():
    held = np.random.default_rng(5).random((130, 300)) < 0.01
    masks, group = group_by_mask(held)
    assert (masks[:, group] == held).all()
    assert masks.shape[1] == len({column.tobytes() for column in held.T})


def test_groups_that_cannot_reach_the_best_are_not_scored(monkeypatch):
    scored = []
    part = lexical_search._part
    monkeypatch.setattr(lexical_search, "_part", lambda c, n: scored.append(c.size) or part(c, n))
    counts = np.zeros((2, 10_000), np.int32)
    counts[0] = 1
    counts[1, :60] = 1
    best = BestDocuments(5)
    add_best(best, np.arange(10_000), counts, np.full(10_000, 100), np.array([1, 1000]))
    assert best.ids.tolist() == [0, 1, 2, 3, 4]
    assert max(scored) == 2 * 60


def test_report_equals_a_plain_scan_of_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    found = benchmark_search_report(spark, folder)
    assert found.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, found.collect())) == plain_search(docs, items, 50)
