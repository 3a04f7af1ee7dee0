"""Small hand-built cases for column functions and operators, odd rows included."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from driverlens.functions import dates, text
from driverlens.operators import asof, columns, enrich, weather
from driverlens.operators.split import exact_split
from driverlens.plans.survey import linear_trend, period_keys_of


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_parse_locale_number(spark):
    df = one_col(spark, ["1 234,5", "n/a", "12 345,25", "7 000", "—", None, "-3,5"])
    got = [r[0] for r in df.select(text.parse_locale_number("v")).collect()]
    assert got == [1234.5, None, 12345.25, 7000.0, None, None, -3.5]


def test_month_cells(spark):
    df = one_col(spark, ["14.02.2024", "2024-02-01", "03.2024", "2024-03", "junk", " 05.06.2023 ", "2024-02-01 г."])
    got = [r[0] for r in df.select(dates.parse_month_cell("v")).collect()]
    assert got == [dt.date(2024, 2, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1), dt.date(2024, 3, 1), None, dt.date(2023, 6, 1), None]


def test_article_dates(spark):
    df = one_col(spark, [
        "2024-02-14T10:00:00Z",
        "Thu, 06 Jul 2023 22:29:08 +0300",
        "Tech, 14 фев 2024, 14:39",
        "Регионы, 3 мая 2024, 09:05",
        "Регионы, 3 МАЙ 2024, 09:05",
        "14 фев, 14:39",
        "14.02.2024 14:39",
        "14.02.2024 ~",
        "free text",
        None,
    ])
    pub, approx = dates.parse_article_date(F.col("v"))
    got = df.select(F.unix_seconds(pub).alias("s"), approx.alias("a")).collect()
    def utc(*a):
        return int(dt.datetime(*a, tzinfo=dt.timezone.utc).timestamp())
    assert [r["s"] for r in got] == [
        utc(2024, 2, 14, 10, 0), utc(2023, 7, 6, 19, 29, 8), utc(2024, 2, 14, 11, 39), utc(2024, 5, 3, 6, 5),
        utc(2024, 5, 3, 6, 5), None, utc(2024, 2, 14, 11, 39), utc(2024, 2, 13, 21, 0), None, None,
    ]
    assert [r["a"] for r in got] == [False] * 7 + [True, False, False]


def test_month_of_instant_in_moscow(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 31, 22, 0),)], "t timestamp_ntz")
    inst = dates.ntz_as_instant("t", 0)
    got = df.select(dates.local_month(inst, 3), dates.format_instant(inst), dates.format_instant(inst, offset_hours=3)).first()
    assert tuple(got) == (dt.date(2024, 2, 1), "31.01.2024 22:00", "01.02.2024 01:00")


def test_build_text_and_label(spark):
    # Made-up article fields for the test.
    df = spark.createDataFrame(
        [("A", " ", "B"), (None, None, "  only body "), ("  T\n", "x", "y"), (None, " ", None)],
        "title string, text string, snippet string",
    )
    got = [r[0] for r in df.select(text.build_text("title", ["text", "snippet"])).collect()]
    assert got == ["A. B", "only body", "T. x", ""]
    labels = one_col(spark, ["  a/b\\c   d  ", "x" * 130]).select(text.sanitize_label("v")).collect()
    assert labels[0][0] == "a÷b÷c d" and len(labels[1][0]) == 120


def test_polarity(spark):
    df = spark.createDataFrame([({"POSITIVE": 0.7, "NEGATIVE": 0.2},), ({"neutral": 1.0},)], "s map<string,double>")
    assert [r[0] for r in df.select(text.polarity("s")).collect()] == [0.5, 0.0]


def test_asof_nearest_demo(spark):
    obs = spark.createDataFrame(
        [("A", dt.date(2019, 1, 1), 10.0), ("A", dt.date(2020, 2, 1), 20.0), ("A", dt.date(2025, 1, 1), 30.0),
         ("B", dt.date(2018, 6, 1), 100.0), ("B", dt.date(2020, 2, 15), 200.0)],
        "param string, obs_date date, value double",
    )
    targets = spark.createDataFrame([(dt.date(2020, 2, 1),), (dt.date(2018, 6, 1),), (dt.date(2025, 1, 1),)], "target date")
    got = {(r["target"], r["param"]): r["value"] for r in asof.asof_observations(targets, obs).collect()}
    assert got == {
        (dt.date(2020, 2, 1), "A"): 20.0, (dt.date(2020, 2, 1), "B"): 200.0,
        (dt.date(2018, 6, 1), "A"): 10.0, (dt.date(2018, 6, 1), "B"): 100.0,
        (dt.date(2025, 1, 1), "A"): 30.0, (dt.date(2025, 1, 1), "B"): 200.0,
    }


def test_asof_ties_nulls_and_backward(spark):
    obs = spark.createDataFrame(
        [("p", dt.date(2024, 1, 16), 1.0), ("p", dt.date(2024, 2, 15), None), ("p", dt.date(2024, 3, 20), 3.0)],
        "param string, obs_date date, value double",
    )
    targets = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 2, 1),), (dt.date(2024, 3, 1),), (dt.date(2023, 1, 1),)], "target date")
    near = {r["target"]: (r["obs_date"], r["value"]) for r in asof.asof_observations(targets, obs).collect()}
    # Feb 1 is 16 days after Jan 16 and 14 days before Feb 15: the later one is nearer, its null value kept.
    assert near[dt.date(2024, 2, 1)] == (dt.date(2024, 2, 15), None)
    assert near[dt.date(2024, 1, 1)] == (dt.date(2024, 1, 16), 1.0)
    # Mar 1: 15 days back (Feb 15) vs 19 forward.
    assert near[dt.date(2024, 3, 1)] == (dt.date(2024, 2, 15), None)
    back = {r["target"]: (r["obs_date"], r["value"]) for r in asof.asof_observations(targets, obs, direction="backward").collect()}
    assert back[dt.date(2023, 1, 1)] == (None, None)
    assert back[dt.date(2024, 2, 1)] == (dt.date(2024, 1, 16), 1.0)
    # Equal distance goes to the earlier date.
    tie = spark.createDataFrame([("q", dt.date(2024, 1, 22), 1.0), ("q", dt.date(2024, 2, 11), 2.0)], "param string, obs_date date, value double")
    t2 = spark.createDataFrame([(dt.date(2024, 2, 1),)], "target date")
    assert asof.asof_observations(t2, tie).first()["value"] == 1.0


def _daily(spark, rows):
    full = [(s, d, c) + tuple(m) for s, d, c, m in rows]
    return spark.createDataFrame(full, "state string, date date, weathercode int, " + ", ".join(f"{m} double" for m in weather.MEAN_NAMES))


def test_weather_window_mean_and_categories(spark):
    rows = []
    for day in range(1, 32):
        rows.append(("R", dt.date(2024, 1, day), 0, [None, None, 1.0] + [None] * 6))
    for day in range(1, 30):
        rows.append(("R", dt.date(2024, 2, day), 3, [None, None, 3.0] + [None] * 6))
    rows.append(rows[-1])  # an exact repeated row counts once
    s = weather.weather_monthly_summary(_daily(spark, rows)).collect()
    assert len(s) == 1
    r = s[0]
    assert (r["year"], r["month"]) == (2024, 2)
    assert r["precipitation_sum"] == pytest.approx(118 / 60)
    assert (r["days_clear"], r["days_cloudy"]) == (31, 29)
    codes = [0, 3, 45, 48, 95, None]
    rows = [("S", dt.date(2024, 3, i + 1), c, [1.0] * 9) for i, c in enumerate(codes)] + [("S", dt.date(2024, 4, 1), 0, [1.0] * 9)]
    r = [x for x in weather.weather_monthly_summary(_daily(spark, rows)).collect() if x["month"] == 4][0]
    assert (r["days_clear"], r["days_cloudy"], r["days_rain_drizzle"], r["days_snow"]) == (2, 1, 1, 1)


def test_expand_to_daily_keeps_each_answer(spark):
    rows = [("R", dt.date(2024, 2, d), 0, [float(d)] * 9) for d in range(1, 30)]
    answers = spark.createDataFrame([(1, 2024, 2, "R", 2.0), (2, 2024, 2, "R", 9.0), (3, 2024, 2, "R ", 5.0)], "row_id long, year int, month int, state string, nps double")
    out = weather.expand_to_daily(answers, _daily(spark, rows))
    got = out.groupBy("nps").count().collect()
    assert sorted(tuple(r) for r in got) == [(2.0, 29), (9.0, 29)]


def test_prices_by_region_passes(spark):
    prices = spark.createDataFrame(
        [(2024, 1, 8, 1, " Город  А ", 1.0, 1.0, 1.0, 1.0), (2024, 1, 9, 2, "Город  А", 2.0, 2.0, 2.0, 2.0),
         (2024, 1, 10, 3, "Край\nБ", 3.0, 3.0, 3.0, 3.0), (2024, 1, 11, 4, "Край\nБ", 4.0, 4.0, 4.0, 4.0)],
        "year int, month int, row_no int, code long, name string, cpi double, food double, non_food double, services double",
    )
    aliases = spark.createDataFrame([("Б", "Край\nБ", None), ("Б", "Край Б", 2025), ("Б", "Край\nБ", None)], "name string, alias string, year int")
    answers = spark.createDataFrame([(1, 2024, 1, "Город  А"), (2, 2024, 1, "Город А"), (3, 2024, 1, "Б"), (4, 2024, 2, "Б"), (5, 2024, 1, None)], "row_id long, year int, month int, state string")
    got = {r["row_id"]: r["cpi"] for r in enrich.prices_by_region(answers, aliases, prices).collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 3.0, 4: None, 5: None}


def test_incomplete_and_one_hot(spark):
    df = spark.createDataFrame([(1, 1, "b"), (2, None, None), (3, 5, "a")], "a int, b int, state string")
    kept, dropped = columns.drop_incomplete_columns(df.select("a", "b"))
    assert kept.columns == ["a"] and dropped == ["b"]
    enc = columns.one_hot(df.select("a", "state"), "state").orderBy("a").collect()
    assert [(r["state_a"], r["state_b"]) for r in enc] == [(False, True), (False, False), (True, False)]
    levels = columns.one_hot_levels(df, "state").orderBy("position").collect()
    assert [(r["level"], r["column_name"], r["position"], r["rows"]) for r in levels] == [("a", "state_a", 0, 1), ("b", "state_b", 1, 1)]


@pytest.mark.parametrize("buckets", [2, 4096])
def test_exact_medians(spark, buckets):
    rng = np.random.default_rng(1)
    table = {
        "odd": [3.0, -1.0, 2.0, None, None, None, None, None],
        "even": [1.0, 2.0, 2.5, 1e300, None, None, None, None],
        "copies": [5.0, 5.0, 5.0, 7.0, 7.0, 7.0, None, None],
        "far": [-1.7e308, 1.7e308, 1.0, 2.0, 3.0, -4.0, 0.1, 0.2],
        "none": [None] * 8,
        "many": rng.normal(size=8).tolist(),
    }
    rows = [tuple(r) for r in zip(*table.values(), strict=True)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in table)).repartition(3)
    expected = {c: None if c == "none" else float(np.median([x for x in v if x is not None])) for c, v in table.items()}
    assert columns.exact_medians(df, list(table), buckets) == pytest.approx(expected)


def test_blank_price_cells_are_missing(spark):
    cells = [("01(2024)", 7, "12", "A", "", " \u00a0", None, "101,5")]
    schema = "sheet string, row_no int, c0 string, c1 string, c2 string, c3 string, c4 string, c5 string"
    found = enrich.price_sheet_table(spark.createDataFrame(cells, schema)).first()
    assert (found.cpi, found.food, found.non_food, found.services) == (None, None, None, 101.5)


def test_months_without_the_chosen_currencies_have_a_row(spark):
    from driverlens.plans.macro import calendar_means

    rates = [(dt.date(2024, 1, 9), "USD", 90.0), (dt.date(2024, 1, 10), "USD", 92.0), (dt.date(2024, 2, 1), "JPY", 0.6)]
    found = calendar_means(spark.createDataFrame(rates, "day date, code string, rate double")).orderBy("month").collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 1, 1), 91.0, None, None), (dt.date(2024, 2, 1), None, None, None)]


def test_median_impute(spark):
    df = one_col(spark, [1.0, 2.0, None, 4.0, 10.0], "double")
    assert [r[0] for r in columns.impute_median(df, ["v"]).collect()] == [1.0, 2.0, 3.0, 4.0, 10.0]


def test_exact_split_sizes_and_stability(spark):
    # Repeated rows included: 11 rows, 3 of them copies of one row.
    rows = [(i, float(i % 4)) for i in range(8)] + [(99, 1.0)] * 3
    df = spark.createDataFrame(rows, "row_id long, nps double")
    a = exact_split(df, 239, 0.2)
    assert a.where("split = 'test'").count() == 3
    b = exact_split(df.repartition(5), 239, 0.2)
    key = lambda d: sorted(tuple(r) for r in d.select("row_id", "nps", "split").collect())
    assert key(a) == key(b)
    big = spark.range(71_500).withColumnRenamed("id", "row_id")
    assert exact_split(big, 239, 0.2).where("split = 'test'").count() == 14_300


def test_trend(spark):
    m = spark.createDataFrame(
        [("a", 2024, 1, 1.0), ("a", 2024, 2, 3.0), ("a", 2024, 3, 5.0), ("b", 2024, 1, 2.0), (None, 2024, 1, 4.0), (None, 2024, 5, 6.0)],
        "state string, year int, month int, mean_nps double",
    )
    got = {r["state"]: (r["months"], r["slope"], r["intercept"]) for r in linear_trend(m).collect()}
    assert got["a"] == (3, pytest.approx(2.0), pytest.approx(1.0))
    assert got["b"] == (1, None, None)
    assert got[None] == (2, pytest.approx(2.0), pytest.approx(4.0))


def test_period_keys(spark):
    ym = spark.createDataFrame([(2024, 1), (2024, 12)], "year int, month int")
    got = {r["month"]: r for r in period_keys_of(ym).collect()}
    assert (got[1]["prev_year"], got[1]["prev_month"], got[1]["key_dot"], got[1]["key_slash"], got[1]["key_iso"]) == (2023, 12, "1.2024", "1/2024", "2024-01")
    assert got[12]["last_day"] == dt.date(2024, 12, 31)


def test_exact_split_refinement_levels_agree(spark):
    # Many copies of a few rows; the cut is found in 4 steps or in 16.
    df = spark.range(5000).selectExpr("id % 1500 AS row_id", "CAST(id % 7 AS DOUBLE) AS nps")
    one = exact_split(df, 42, 0.2)
    many = exact_split(df, 42, 0.2, bucket_bits=4)
    key = lambda d: sorted(tuple(r) for r in d.select("row_id", "nps", "split").collect())
    assert key(one) == key(many)
    assert many.where("split = 'test'").count() == 1000


def test_exact_split_marks_rows_without_a_shuffle(spark, tmp_path):
    spark.range(1000).write.parquet(str(tmp_path / "rows"))
    split = exact_split(spark.read.parquet(str(tmp_path / "rows")), 7, 0.25)
    assert split.where("split = 'test'").count() == 250
    assert "Exchange" not in split._jdf.queryExecution().executedPlan().toString()
    assert exact_split(spark.range(0), 7).count() == 0
    # one row, many times: its copies fall on both sides
    copies = exact_split(spark.range(200_000).selectExpr("1 AS a", "CAST(NULL AS STRING) AS b"), 7, 0.25)
    assert {r["split"]: r["count"] for r in copies.groupBy("split").count().collect()} == {"test": 50_000, "train": 150_000}


def test_resolve_target(spark):
    df = spark.createDataFrame([("1", 2.0), ("x", 3.0), (None, 4.0)], "target string, other double")
    out, name = columns.resolve_target(df)
    assert name == "target" and [r["target"] for r in out.collect()] == [1.0]
    assert columns.resolve_target(df, "other")[1] == "other"
    with pytest.raises(ValueError):
        columns.resolve_target(df.drop("target"))


def test_table_file_round_trips(spark):
    import os
    import tempfile

    from driverlens.sources.io import infer_format, read_table_file, write_table_file

    # A made-up table with a quoted comma, a line break inside a field, Cyrillic text and a null.
    df = spark.createDataFrame([(1, "a, \"b\"", "строка\nдва"), (2, None, "x")], "id int, s string, t string")
    folder = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    for ext in ("parquet", "json", "csv"):
        uri = os.path.join(folder, f"table.{ext}")
        write_table_file(df, uri)
        back = read_table_file(spark, uri, schema=df.schema, multi_line=(ext != "parquet"))
        assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in df.collect()), ext
    assert infer_format("s3a://bucket/x/Data.CSV") == "csv"
    with pytest.raises(ValueError):
        infer_format("x.xlsx")


def test_drop_empty_columns_and_candidates(spark):
    df = spark.createDataFrame([(1, None, 2.0, True, "a"), (2, None, 2.0, False, "b")], "a int, b double, c double, d boolean, e string")
    assert columns.drop_empty_columns(df).columns == ["a", "c", "d", "e"]
    assert columns.numeric_candidates(df, ["a"]) == ["d"]
    with pytest.raises(ValueError):
        columns.numeric_candidates(df.select("c", "e"))
