"""Model jobs: exact split, regression forest, batch scoring and feature correlations.

The model table is written once per session and state of the input files, and
read by every step, so the enrichment joins run once however many jobs follow.
Correlations read it with its rows counted, since its columns depend on score,
region and month only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driverlens.operators import forest as RF
from driverlens.operators import stats
from driverlens.operators import weather as W
from driverlens.operators.columns import exact_medians, impute_median, null_counts, numeric_candidates, numeric_columns
from driverlens.operators.split import exact_split
from driverlens.plans.features import (
    MODEL_COLUMNS,
    MODEL_FACTORS,
    counted_answers,
    factor_dimension,
    model_dimension,
    model_table,
    with_factors,
)
from driverlens.session import leaves_only_results, materialize, output_path
from driverlens.sources.tables import read_table, table_path

SPLIT_SEED = 239
TEST_FRACTION = 0.2
TARGET = "nps"
NOT_FEATURES = ["row_id", "year", "month", TARGET]
NOT_CANDIDATES = ["row_id", "month", TARGET, "answers"]

INPUTS = ["responses", "weather_daily", "fx_daily", "key_rate"]

_CACHE: dict = {}


def _key(spark: SparkSession, data_dir: str, what: str):
    """Names a stored result; changes when an input file is added, removed or rewritten."""
    # only names, sizes and times are read: the content column is not selected
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(data_dir, t) for t in INPUTS])
    state = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), *state, what)


def stored_model_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model table, written once per session and input folder."""
    k = _key(spark, data_dir, "model_table")
    if k not in _CACHE:
        _CACHE[k] = materialize(model_table(spark, data_dir), "model_table")
    return _CACHE[k]


def counted_model_table(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The model table without ids, equal rows counted in ``answers``, and its factors by region and month."""
    k = _key(spark, data_dir, "counted_model_table")
    if k not in _CACHE:
        counted = counted_answers(spark, data_dir)
        dim = model_dimension(spark, data_dir, counted)
        _CACHE[k] = materialize(with_factors(counted, dim, MODEL_FACTORS), "counted_model_table"), dim
    return _CACHE[k]


def split_model_table(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    k = _key(spark, data_dir, f"split-{seed}-{test_fraction}")
    if k not in _CACHE:
        _CACHE[k] = materialize(exact_split(stored_model_table(spark, data_dir), seed, test_fraction), "model_table_split")
    return _CACHE[k]


def train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED, test_fraction: float = TEST_FRACTION, out_dir: str | None = None) -> DataFrame:
    """Exact 80/20 seeded split of the model table; both sides written as tables; returns (row_id, split)."""
    split = split_model_table(spark, data_dir, seed, test_fraction)
    base = output_path(spark, "model_split", out_dir)
    split.where(F.col("split") == "train").select(*MODEL_COLUMNS).write.mode("overwrite").parquet(base + "/train")
    split.where(F.col("split") == "test").select(*MODEL_COLUMNS).write.mode("overwrite").parquet(base + "/test")
    return split.select("row_id", "split")


def forest_features(table: DataFrame) -> tuple[list[str], list[str]]:
    """Numeric columns except ids, wave and target; a column holding any null is dropped (and reported)."""
    candidates = numeric_columns(table, NOT_FEATURES)
    counts = null_counts(table.select(*candidates))
    dropped = [c for c in candidates if counts[c] > 0]
    return [c for c in candidates if c not in dropped], dropped


def trained_forest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """Fit (once per session and input) the 100-tree forest on the train side and save it, to ``out_dir`` if given."""
    k = _key(spark, data_dir, "forest")
    if k in _CACHE:
        if out_dir is None:
            return _CACHE[k]
        path = output_path(spark, "forest_model", out_dir)
        RF.save_forest(_CACHE[k]["model"], _CACHE[k]["features"], path)
        return _CACHE[k] | {"path": path}
    split = split_model_table(spark, data_dir)
    features, dropped = forest_features(stored_model_table(spark, data_dir))
    model = RF.fit_forest(split.where(F.col("split") == "train"), features, TARGET)
    path = output_path(spark, "forest_model", out_dir)
    RF.save_forest(model, features, path)
    _CACHE[k] = {"path": path, "features": features, "dropped": dropped, "model": model}
    return _CACHE[k]


def train_and_evaluate(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest on the train side, save and reload it, and report error metrics per side.

    Also writes the metrics, a ten-row sample of test truth and prediction,
    and the list of feature columns dropped for holding nulls.
    """
    info = trained_forest(spark, data_dir, out_dir)
    model, features = RF.load_forest(info["path"])
    split = split_model_table(spark, data_dir)
    scored = RF.score(model, split, features, keep=["row_id", "split", TARGET])
    metrics = RF.regression_metrics(scored, TARGET, "split", len(features))
    base = output_path(spark, "forest_evaluation", out_dir)
    metrics.write.mode("overwrite").parquet(base + "/metrics")
    scored.where(F.col("split") == "test").orderBy("row_id", "prediction").limit(10).select(
        F.col(TARGET).alias("y_true"), F.col("prediction").alias("y_pred")
    ).write.mode("overwrite").parquet(base + "/sample")
    spark.createDataFrame([(c,) for c in info["dropped"]], "column_name string").write.mode("overwrite").parquet(base + "/dropped")
    return spark.read.parquet(base + "/metrics")


@leaves_only_results
def full_forest_evaluation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the forest on every complete outside factor, save and reload it, and report error metrics per side.

    Answers carry only the number of their region and month through the split
    and are then counted, so the wide table of factors never has a row for
    each answer.  Also writes the names of factors dropped for holding nulls,
    and the importance of the others.
    """
    dim, names = factor_dimension(spark, data_dir, counted_answers(spark, data_dir))
    dim = materialize(dim.withColumn("place", F.xxhash64(*dim.columns)), "numbered_factors")
    counts = null_counts(dim.select(*names))
    features = [c for c in names if not counts[c]]
    answers = read_table(spark, data_dir, "responses").where(F.col(TARGET).isNotNull())
    placed = with_factors(answers.select("row_id", "state", "year", "month", TARGET), dim, ["place"])
    split = exact_split(materialize(placed, "placed_answers"), SPLIT_SEED, TEST_FRACTION)
    counted = split.groupBy("split", "place", TARGET).agg(F.count("*").alias("answers"))
    table = materialize(counted.join(dim.select("place", *features).distinct(), "place"), "counted_answers")

    base = output_path(spark, "full_forest_evaluation", out_dir)
    RF.save_forest(RF.fit_forest(table.where("split = 'train'"), features, TARGET, rows="answers"), features, base + "/model")
    model, features = RF.load_forest(base + "/model")
    scored = RF.score(model, table, features, keep=["split", TARGET, "answers"])
    RF.regression_metrics(scored, TARGET, "split", len(features), rows="answers").write.mode("overwrite").parquet(base + "/metrics")
    RF.importances(model, [names[c] for c in features], spark).write.mode("overwrite").parquet(base + "/importance")
    dropped = [(names[c],) for c in names if counts[c]]
    spark.createDataFrame(dropped, "column_name string").write.mode("overwrite").parquet(base + "/dropped")
    return spark.read.parquet(base + "/metrics")


def forest_test_sample(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Truth and prediction of the first test answers by row id, from the saved and reloaded forest."""
    info = trained_forest(spark, data_dir)
    model, features = RF.load_forest(info["path"])
    test = split_model_table(spark, data_dir).where(F.col("split") == "test")
    scored = RF.score(model, test, features, keep=["row_id", TARGET])
    return scored.orderBy("row_id", "prediction").limit(rows).select(
        "row_id", F.col(TARGET).alias("y_true"), F.col("prediction").alias("y_pred")
    )


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impurity importance of each feature of the fitted forest, ranked."""
    info = trained_forest(spark, data_dir)
    model, features = RF.load_forest(info["path"])
    return RF.importances(model, features, spark)


def batch_score_responses(spark: SparkSession, data_dir: str, model_path: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Score every model-table row with a saved forest (the session's trained one by default); written as a table."""
    path = model_path or trained_forest(spark, data_dir)["path"]
    model, features = RF.load_forest(path)
    scored = RF.score(model, stored_model_table(spark, data_dir), features, keep=["row_id"])
    return materialize(scored, "scored_responses", out_dir)


def weather_experiment(spark: SparkSession, data_dir: str, first_rows: int = 50_000) -> DataFrame:
    """The first answers by row_id with weather features only: a default forest's test RMSE and R²."""
    answers = read_table(spark, data_dir, "responses").orderBy("row_id").limit(first_rows).drop("start_date", "code")
    summary = W.weather_monthly_summary(read_table(spark, data_dir, "weather_daily"))
    table = W.weather_join(answers, summary)
    table = table.na.drop(subset=[TARGET] + W.FEATURES)
    table = materialize(table, "weather_experiment_input")
    split = exact_split(table, SPLIT_SEED, TEST_FRACTION)
    split = materialize(split, "weather_experiment_split")
    model = RF.fit_forest(split.where(F.col("split") == "train"), W.FEATURES, TARGET)
    scored = RF.score(model, split, W.FEATURES, keep=[TARGET, "split"])
    is_test = F.col("split") == "test"
    err = F.col("prediction") - F.col(TARGET)
    summary = scored.agg(
        F.count("*").alias("rows"),
        F.count_if(is_test).alias("test_rows"),
        F.avg(F.when(is_test, err * err)).alias("mse"),
        F.var_pop(F.when(is_test, F.col(TARGET))).alias("v"),
    )
    return summary.select(
        F.col("rows").cast("bigint"), F.col("test_rows").cast("bigint"), F.lit(len(W.FEATURES)).alias("features"),
        F.sqrt("mse").alias("rmse"), (1 - F.col("mse") / F.col("v")).alias("r2"),
    )


def pearson_with_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each numeric model-table column with nps, ranked by magnitude."""
    counted, _ = counted_model_table(spark, data_dir)
    return stats.pearson_with_target(counted, numeric_columns(counted, [TARGET, "answers"]), TARGET, weight="answers")


def screen(spark: SparkSession, data_dir: str) -> DataFrame:
    k = _key(spark, data_dir, "screen")
    if k not in _CACHE:
        counted, _ = counted_model_table(spark, data_dir)
        candidates = numeric_candidates(counted, NOT_CANDIDATES)
        _CACHE[k] = materialize(stats.spearman_screen(counted, candidates, TARGET, weight="answers"), "spearman_screen")
    return _CACHE[k]


def spearman_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of each numeric candidate with nps and its two-sided p-value."""
    return screen(spark, data_dir)


def strongest(screened: DataFrame, k: int) -> list[str]:
    """The ``k`` features with the largest rank correlation."""
    ordered = screened.orderBy(F.col("abs_spearman").desc(), F.col("feature")).limit(k)
    return [r["feature"] for r in ordered.collect()]


def spearman_matrix(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Pairwise rank correlations of the strongest candidates after exact median imputation."""
    top = strongest(screen(spark, data_dir), k)
    counted, _ = counted_model_table(spark, data_dir)
    imputed = impute_median(counted, top, exact_medians(counted, top, weight="answers"))
    return stats.spearman_matrix(imputed, top, weight="answers")
