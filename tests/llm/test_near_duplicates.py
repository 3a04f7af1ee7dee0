"""Near-duplicate groups against a brute-force comparison of all pairs of full shingle sets."""

from __future__ import annotations

import random

import pytest

from driverlens.llm.components import connected_components
from driverlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id string, hub int"


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows: list[tuple], size: int, percent: int) -> dict[int, int]:
    sets = {r[0]: shingles(r[1], size) for r in rows}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                group[high] = low
    return {i: root(i) for i in sets}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(30, 120))) for _ in range(25)]
    texts = list(base)
    for text in base[:12]:  # chains of copies with a growing number of changed words
        for edits in range(8):
            words = text.split()
            for _ in range(edits):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
    texts += [None, "", "  \n", "one", "One", "ONE two", "one two", "Éa b", "éa b", base[0].upper(), "x " * 30_000]
    return [(i * 3 + 1, t, "clash", 7) for i, t in enumerate(texts)]


@pytest.mark.parametrize("block", [4, 1000])
def test_groups_match_all_pairs(spark, rows, block):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = near_duplicate_groups(docs, block_documents=block).collect()
    expected = brute_force(rows, 5, 80)
    assert {r.doc_id: r.component_id for r in found} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.n_shingles for r in found} == {r[0]: len(shingles(r[1], 5)) for r in rows}
    assert len(expected) - len(set(expected.values())) >= 20  # the planted copies do form groups


def test_one_document_of_each_group_stays(spark, rows):
    extra = [rows[0], rows[0], (None, rows[0][1], "no id", 1), (None, None, "no id", 1)]
    kept = drop_near_duplicates(spark.createDataFrame(rows + extra, SCHEMA))
    assert kept.columns == ["doc_id", "text", "component_id", "hub"]
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == sorted(set(brute_force(rows, 5, 80).values()))
    assert ids.count(None) == 2


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_groups(empty).collect() == []
    assert drop_near_duplicates(empty).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(1000 + i, 999) for i in range(1, 50)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 999 for i in [999, *range(1001, 1050)]}
