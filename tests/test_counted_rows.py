"""Jobs on answers that share region and month work on counts, and find what the rows themselves would give."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from driverlens.operators.columns import exact_medians
from driverlens.plans import features, modeling, scores, survey


@pytest.fixture(scope="module")
def counted(spark):
    rng = np.random.default_rng(5)
    rows = [(float(a), float(a * a % 7) if a % 5 else None, float(rng.integers(0, 11)), int(rng.integers(1, 9))) for a in range(60)]
    return spark.createDataFrame(rows, "a double, b double, nps double, n long").cache()


def test_model_table_is_counted_whole(spark, data_root):
    folder = f"{data_root}/sf0.001"
    table, _ = modeling.counted_model_table(spark, folder)
    rows = modeling.stored_model_table(spark, folder)
    means = lambda n: [F.sum(n), *[F.sum(F.col(c) * n) for c in ("nps", "year", "key_rate", "USD", "temp_max_avg", "days_clear")]]
    assert tuple(table.agg(*means(F.col("answers"))).first()) == pytest.approx(tuple(rows.agg(*means(F.lit(1))).first()))


def test_correlations_read_the_answers_once(spark, data_root, monkeypatch):
    reads, read = [], features.read_table
    monkeypatch.setattr(modeling, "_CACHE", {})
    monkeypatch.setattr(features, "read_table", lambda s, d, table: reads.append(table) or read(s, d, table))
    assert modeling.pearson_with_target(spark, f"{data_root}/sf0.001").count()
    assert reads.count("responses") == 1


def test_regions_are_encoded_once_a_month(spark, data_root, tmp_path, monkeypatch):
    folder, seen, encode = f"{data_root}/sf0.001", [], features.one_hot
    monkeypatch.setattr(features, "one_hot", lambda df, *a, **k: seen.append(df.count()) or encode(df, *a, **k))
    built = features.feature_table_build(spark, folder, str(tmp_path))
    answers = spark.read.parquet(f"{folder}/responses.parquet")
    fan_out = spark.read.parquet(f"{folder}/key_rate.parquet").groupBy("period").count().agg(F.max("count")).first()[0]
    assert seen[0] <= answers.select("state", "year", "month").distinct().count() * fan_out
    assert built.count() == spark.read.parquet(f"{tmp_path}/feature_table_enriched").count() >= answers.count()


@pytest.mark.parametrize("report", [survey.net_promoter_report, scores.score_anomalies])
def test_both_levels_share_one_comparison_of_answers(spark, data_root, report):
    assert not [f for f in report(spark, f"{data_root}/sf0.001").inputFiles() if "responses.parquet" in f]
