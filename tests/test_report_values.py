"""Reports over several tables, and model jobs, checked against values worked out in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

import pandas as pd
import pytest

from driverlens.plans import economy, features, macro, modeling
from driverlens.sources.tables import SOURCE_PAYLOADS


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _pdf(folder: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


def _same(a: float | None, b: float | None) -> bool:
    return (pd.isna(a) and pd.isna(b)) or a == pytest.approx(b)


def test_outlook_of_regions_and_months(spark, small):
    answers = _pdf(small, "responses").dropna(subset=["nps"])
    scores = answers.groupby(["state", "year", "month"], dropna=False)["nps"].agg(["count", "mean"]).reset_index()
    scores = {(None if pd.isna(s) else s, y, m): (n, mean) for s, y, m, n, mean in scores.itertuples(index=False)}
    fx = _pdf(small, "fx_daily")
    usd = fx.groupby(pd.to_datetime(fx["data"]).dt.to_period("M"))["USD"].mean()
    nearest = {(r.year, r.month, r.param): r for r in economy.balances_asof_nearest(spark, small).collect()}
    labels = {param for _, _, param in nearest}
    found = [r for r in economy.region_month_outlook(spark, small).collect() if r.answers]
    assert {(r.state, r.year, r.month) for r in found} == {k for k in scores if k[0] is not None or (None, *k[1:]) in scores}
    assert len(found) == len(scores) * len(labels)
    for r in found:
        assert (r.answers, r.mean_nps) == (scores[r.state, r.year, r.month][0], pytest.approx(scores[r.state, r.year, r.month][1]))
        assert r.obs_date == nearest[r.year, r.month, r.param].obs_date
        assert _same(r.USD, usd.get(pd.Period(year=r.year, month=r.month, freq="M")))


def test_monthly_rates_from_pages(spark, tmp_path):
    # made-up statistics pages and index closes
    def page(source: str, head: str, rows: list[tuple[str, str]]) -> tuple:
        cells = "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in rows)
        body = f"<table><tr><th>Дата</th><th>{head}</th></tr>{cells}</table>"
        return (f"landing/stat_html/{source}/p.html", "stat_html", dt.datetime(2024, 3, 1), body)

    closes = {"history": {"columns": ["CLOSE", "TRADEDATE"], "data": [[10.5, "2024-01-30"], [11.5, "2024-01-31"], [None, "2024-02-01"]]}}
    rows = [
        page("ruonia", "Ставка RUONIA, %", [("09.01.2024", "15,5"), ("10.01.2024", "15,6"), ("10.01.2024", "15,6"), ("01.02.2024", "—"), ("x", "1")]),
        page("mosprime", "Ставка ON", [("30.01.2024", "1 016,12345"), ("2024-01-29", "3"), ("01.02.2024", "4")]),
        page("reserves", "Резервы, млрд", [("2024-01-05", "580,25"), ("12.01.2024", "581,123456")]),
        ("landing/index_json/start=0.json", "index_json", dt.datetime(2024, 3, 1), json.dumps(closes)),
    ]
    spark.createDataFrame(rows, SOURCE_PAYLOADS).write.parquet(str(tmp_path / "source_payloads.parquet"))
    january, february = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    assert [tuple(r) for r in macro.rate_monthly_mean(spark, str(tmp_path)).collect()] == [(january, 15.5667)]
    assert {tuple(r) for r in macro.rate_monthly_last(spark, str(tmp_path)).collect()} == {
        ("mosprime_month_last", january, 1016.1235),
        ("mosprime_month_last", february, 4.0),
        ("cb_reserves", january, 581.123456),
        ("imoex_month_close", january, 11.5),
    }


def test_feature_table_is_complete(spark, small):
    answers = spark.read.parquet(f"{small}/responses.parquet")
    found = features.feature_table_build(spark, small).toPandas()
    assert len(found) >= answers.count()
    assert set(found["row_id"]) == {r[0] for r in answers.select("row_id").distinct().collect()}
    assert not found.drop(columns="nps").isna().any(axis=None)
    flags = found[[c for c in found if c.startswith("state_")]].astype(int)
    unnamed = {r[0] for r in answers.where("state is null").select("row_id").collect()}
    assert (flags.sum(axis=1) == (~found["row_id"].isin(unnamed)).astype(int)).all()
    assert sum(c.startswith("bal_") for c in found) > 0


def test_forest_reports_agree_with_each_other(spark, small):
    table = features.model_table(spark, small).select("row_id", "nps").toPandas()
    split = modeling.train_test_split(spark, small).toPandas()
    assert sorted(split["row_id"]) == sorted(table["row_id"])
    assert (split["split"] == "test").sum() == math.ceil(0.2 * len(table))

    predicted = modeling.batch_score_responses(spark, small).toPandas()
    assert sorted(predicted["row_id"]) == sorted(table["row_id"])
    # repeated answers have equal features, and so one prediction
    rows = split.merge(table.drop_duplicates(), on="row_id").merge(predicted.drop_duplicates(), on="row_id")
    score = next(c for c in predicted if c != "row_id")
    for side in modeling.train_and_evaluate(spark, small).collect():
        part = rows[rows["split"] == side["split"]]
        error = part[score] - part["nps"]
        assert side.rows == len(part)
        assert side.mse == pytest.approx((error**2).mean()) and side.rmse == pytest.approx(math.sqrt((error**2).mean()))
        assert side.mae == pytest.approx(error.abs().mean())
        assert side.r2 == pytest.approx(1 - (error**2).mean() / part["nps"].var(ddof=0))

    sample = modeling.forest_test_sample(spark, small).collect()
    first = rows[rows["split"] == "test"].sort_values("row_id").head(10)
    assert [r.row_id for r in sample] == first["row_id"].tolist()
    assert [(r.y_true, r.y_pred) for r in sample] == [(y, pytest.approx(p)) for y, p in zip(first["nps"], first[score], strict=True)]
