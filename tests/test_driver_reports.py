"""The full driver report against pandas, and model jobs over inputs that change."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from driverlens.plans import modeling
from driverlens.plans.features import feature_table_build
from driverlens.session import leaves_only_results, materialize, output_path


def test_jobs_delete_their_work_tables(spark, tmp_path):
    @leaves_only_results
    def job(spark, fail):
        table = materialize(spark.range(3), "half")
        seen.append(table.inputFiles()[0])
        path = output_path(spark, "result")
        table.write.parquet(path)
        if fail:
            raise ValueError("stopped")
        return spark.read.parquet(path)

    seen = []
    kept = materialize(spark.range(5), "kept")
    assert job(spark, False).count() == 3
    with pytest.raises(ValueError, match="stopped"):
        job(spark, True)
    folders = [os.path.dirname(os.path.dirname(f.removeprefix("file://"))) for f in seen]
    assert len(folders) == 2 and not any(map(os.path.exists, folders))
    assert kept.count() == 5 and materialize(spark.range(4), "later").count() == 4


def test_model_jobs_notice_changed_inputs(spark, data_root, tmp_path):
    for name in modeling.INPUTS:
        spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    answers = spark.read.parquet(f"{data_root}/sf0.001/responses.parquet").where("nps is not null")
    before = modeling.stored_model_table(spark, str(tmp_path))
    assert modeling.stored_model_table(spark, str(tmp_path)) is before
    answers.where(F.col("year") == 2024).write.mode("overwrite").parquet(f"{tmp_path}/responses.parquet")
    after = modeling.pearson_with_target(spark, str(tmp_path)).where("feature = 'year'").first()
    # months with two key rates repeat their answers in the model table
    assert after["n"] == before.where("year = 2024").count() < before.count()
    assert after["pearson"] is None  # one year only: a constant column
