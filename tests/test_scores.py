"""Clean answers, unusual months and delayed drivers on made-up series with planted cases."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from driverlens.plans import scores

ANSWERS = "row_id long, start_date timestamp_ntz, year int, month int, state string, code long, nps double"


def test_clean_answers(spark):
    row = lambda i, state, nps=5.0, month=1: (i, None, 2024, month, state, None, nps)
    rows = [
        row(1, " big  Town\n"), row(1, "Big Town"), row(2, "Nowhere  land"), row(3, " "), row(4, "Big town", None),
        row(5, None, float("nan")), row(6, "x", 11.0), row(7, "x", 1.0, 13), row(8, "a"), row(8, "b"), row(9, "twin"),
    ]  # fmt: off
    regions = spark.createDataFrame([("Big Town ", 1.0), ("Twin", 1.0), ("TWIN", 2.0)], "state string, latitude double")
    clean = lambda rows: scores.clean_answers(rows, regions)
    first = clean(spark.createDataFrame(rows + rows[:3], ANSWERS))
    found = sorted(((r.row_id, r.state, r.problem) for r in first.collect()), key=repr)
    assert found == sorted(
        [
            (1, "Big Town ", None), (2, "Nowhere land", None), (3, None, None), (4, "Big Town ", "score"), (5, None, "score"),
            (6, "x", "score"), (7, "x", "month"), (8, "a", "conflict"), (8, "b", "conflict"), (9, "twin", None),
        ],
        key=repr,
    )  # fmt: off
    again = clean(first.drop("problem"))
    assert again.exceptAll(first).isEmpty() and first.exceptAll(again).isEmpty()


def test_unusual_months(spark):
    rng = np.random.default_rng(1)
    rows = []
    for i in range(48):
        for k in range(20):
            score = 5 + 0.02 * i + (i % 12 == 3) + 0.1 * rng.normal() - 3 * (i == 30)
            rows.append((len(rows), None, 2021 + i // 12, i % 12 + 1, " A", k, score))
    rows += [(len(rows) + i, None, 2024, i + 1, "short", None, 5.0) for i in range(5)]
    found = scores.unusual_months(spark.createDataFrame(rows, ANSWERS)).collect()
    region = [r for r in found if r.state == "A"]
    assert [(r.year, r.month) for r in region if r.is_anomaly] == [(2023, 7)]
    assert sum(r.answers * (r.mean_nps - r.expected) for r in region) == pytest.approx(0, abs=1e-6)
    assert all(r.expected is None and r.z is None and r.is_anomaly is None for r in found if r.state == "short")
    raised = scores.unusual_months(spark.createDataFrame([(*r[:-1], r[-1] + 100) for r in rows], ANSWERS)).collect()
    assert {(r.level, r.state, r.year, r.month): r.z for r in raised} == {(r.level, r.state, r.year, r.month): r.z for r in found}


def test_the_planted_delay_is_strongest(spark):
    rng = np.random.default_rng(2)
    month = lambda i: dt.date(2020 + i // 12, i % 12 + 1, 1)
    rate = rng.normal(size=60).cumsum()
    score = spark.createDataFrame([(month(i), float(-2 * rate[i - 4])) for i in range(4, 60)], "month date, value double")
    factors = [("rate", month(i), float(x)) for i, x in enumerate(rate) if i != 20] + [("flat", month(i), 1.0) for i in range(60)]
    factors = spark.createDataFrame([*factors, ("none", month(0), None)], "factor string, month date, value double")
    found = {(r.factor, r.lag): r for r in scores.lagged_correlations(score, factors, 6).collect()}
    assert len(found) == 21
    assert [k for k, r in found.items() if r.is_strongest] == [("rate", 4)]
    assert found["rate", 4].correlation == pytest.approx(-1) and found["rate", 4].months == 53
    assert found["flat", 0].correlation is None and found["flat", 0].months == 55
    assert found["none", 0].months == 0
