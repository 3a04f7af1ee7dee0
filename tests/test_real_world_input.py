"""Inputs as they occur outside tidy samples: omitted tags, zone names, constant columns, very common values."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from driverlens.functions.dates import parse_rfc822
from driverlens.operators import sentiment
from driverlens.operators.enrich import price_sheet_table
from driverlens.plans import macro, survey


def test_feed_dates_with_zone_names(spark):
    texts = [f"Fri, 05 Jan 2024 13:00:00 {z}" for z in ("GMT", "UT", "+0000", "Z")] + ["Fri, 05 Jan 2024 13:00:00 XYZ"]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_rfc822("t").cast("long")).collect()
    assert [r[0] for r in found] == [1704459600] * 4 + [None]


def test_bad_price_code_fails_even_if_unused(spark):
    row = ("01(2024)", 9, "{}", "n", "100,5", None, "1", "2")
    schema = "sheet string, row_no int, " + ", ".join(f"c{i} string" for i in range(6))
    good, bad = (spark.createDataFrame([tuple(v.format(c) if isinstance(v, str) else v for v in row)], schema) for c in ("7", "x1"))
    assert price_sheet_table(good).select("cpi").first()[0] == 100.5
    with pytest.raises(Exception, match="bad territory code in price sheet"):
        price_sheet_table(bad).select("cpi").collect()


def test_every_classifier_gets_256_words():
    text = "слово, " * 300
    assert sentiment.cut_text(text).count("слово") == 256
    assert sentiment.cut_text("a b") == "a b" and sentiment.cut_text(None) == ""


def test_polarity_is_learnt_beyond_the_seeds(spark):
    # made-up articles: one word keeps company with positive seeds, another with negative ones, a third with both
    good = [f"рост и прибыль {i} процветание сегодня" for i in range(60)]
    bad = [f"штраф и убыток {i} неприятность сегодня" for i in range(40)]
    texts = spark.createDataFrame([(t,) for t in [*good, *bad, *bad, None, ""]], "text string")
    polarity = sentiment.learn_polarity(texts)
    assert polarity["процветание"] > 0.4 and polarity["неприятность"] < -0.4 and "сегодня" not in polarity
    new = spark.createDataFrame([("Процветание!",), ("неприятность",), ("сегодня",)], "text string")
    classifier = lambda: sentiment.LexiconClassifier(polarity)
    found = [r["positivity"] for r in sentiment.score_sentiment(new, classifier_factory=classifier).collect()]
    assert found[0] > 0 > found[1] and found[2] == 0
    assert sentiment.learn_polarity(new) == sentiment.SEEDS


def test_net_promoter_changes(spark):
    rows = [(1, " A", 2023, 12, 10.0), (1, " A", 2023, 12, 10.0), (2, "A", 2024, 1, 3.0), (3, None, 2024, 1, 9.0), (4, "A", 2024, 3, 8.0)]
    found = survey.net_promoter_scores(spark.createDataFrame(rows, "row_id int, state string, year int, month int, nps double"))
    assert {tuple(r) for r in found.collect()} == {
        ("region", "A", 2023, 12, 1, 1, 0, 100.0, None), ("region", "A", 2024, 1, 1, 0, 1, -100.0, -200.0),
        ("region", "A", 2024, 3, 1, 0, 0, 0.0, None), ("country", None, 2023, 12, 1, 1, 0, 100.0, None),
        ("country", None, 2024, 1, 2, 1, 1, 0.0, -100.0), ("country", None, 2024, 3, 1, 0, 0, 0.0, None),
    }


def test_answers_with_macro_keep_every_distinct_answer(spark, sf001):
    found = macro.answers_with_macro(spark, sf001, codes=("USD",))
    answers = spark.read.parquet(f"{sf001}/responses.parquet")
    assert found.select(answers.columns).distinct().count() == answers.distinct().count()
    assert found.columns[-1] == "USD_avg_month_cbr" and "EUR_avg_month_cbr" not in found.columns
    month = macro.macro_month_table(spark, sf001).where("month = '2024-05-01'").first()
    sample = found.where("year = 2024 and month = 5").first()
    assert sample.USD_avg_month_cbr == month.USD_avg_month_cbr and sample.ruonia_avg_month_pct == month.ruonia_avg_month_pct
