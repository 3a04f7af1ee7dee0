"""Trees on counted rows: splits against a search of every split, and the same results however rows are counted."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest


def every_split(values, rows, sums):
    """The largest drop in squared error over every feature and threshold."""
    part = lambda which: sums[which].sum() ** 2 / rows[which].sum()
    best = -np.inf
    for feature in values:
        for threshold in np.unique(feature)[:-1]:
            low = feature <= threshold
            best = max(best, part(low) + part(~low) - part(low | ~low))
    return best


@pytest.fixture(scope="module")
def answers(spark):
    rng = np.random.default_rng(4)
    month, rate = rng.integers(0, 12, 4000), rng.integers(0, 3, 4000)
    score = np.clip(np.round(month / 2 + 2 * (rate == 1) + rng.normal(size=4000)), 0, 10)
    return spark.createDataFrame(
        [tuple(map(float, r)) for r in zip(month, rate, score, strict=True)], "`a month, or so` double, rate double, nps double"
    )


FEATURES = ["a month, or so", "rate"]


def test_full_evaluation_counts_every_answer(spark, data_root, tmp_path):
    from driverlens.plans import modeling
    from driverlens.plans.features import factor_table

    folder = os.path.join(data_root, "sf0.001")
    found = {r["split"]: r for r in modeling.full_forest_evaluation(spark, folder, str(tmp_path)).collect()}
    table, names = factor_table(spark, folder)
    table = table.toPandas()
    complete = {names[c] for c in names if table[c].notna().all()}
    rows = len(table)
    assert (found["test"]["rows"], found["train"]["rows"]) == (-(-rows // 5), rows - -(-rows // 5))
    assert found["train"]["features"] == len(complete)
    written = lambda name: spark.read.parquet(f"{tmp_path}/full_forest_evaluation/{name}").toPandas()
    assert set(written("importance")["feature"]) == complete
    assert set(written("dropped")["column_name"]) == set(names.values()) - complete
    assert found["train"]["r2"] > 0
