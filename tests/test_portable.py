"""Tests for the forest as a Spark ML pipeline stage and for using its exports without the library."""

import subprocess
import sys

import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import functions as F

from regulars.catalogue import MODEL_INPUTS
from regulars.jobs.export import export_pipeline, get_latest_export_path
from regulars.learning.forest import fit_balanced
from regulars.learning.heap import TREE_MEMORY_SETTING
from regulars.learning.portable import BalancedForest, to_pipeline_model
from regulars.learning.recipe import ForestSize, Recipe
from regulars.operators.metrics import compute_binary_f1
from regulars.schema import LABEL_COL
from tests.compare import assert_same_rows
from tests.planted import CONSTANT_FEATURE, SIGNAL_FEATURES, make_synthetic_customers

SCORE_COLUMNS = ["customer_id", "return_probability", "int(prediction) AS prediction"]
PLAIN_SESSION_SCRIPT = """
import importlib.util, sys
from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

assert importlib.util.find_spec("regulars") is None
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
model, source, target = sys.argv[1:]
PipelineModel.load(model).transform(spark.read.parquet(source)).write.parquet(target)
"""


@pytest.fixture(scope="module")
def train(spark):
    return make_synthetic_customers(spark, 500, seed=1)


@pytest.fixture(scope="module")
def unseen(spark):
    return make_synthetic_customers(spark, 200, seed=2)


@pytest.fixture(scope="module")
def model(train):
    return fit_balanced(
        train, ForestSize(4, 5), Recipe("undersampling", seed=3, block_trees=3)
    )


def test_estimator_matches_training_job_model(model, train, unseen):
    estimator = BalancedForest(
        sampler="undersampling", seed=3, maxDepth=4, numTrees=5, blockTrees=3
    )
    unlabelled_df = unseen.select(
        F.lit("own").alias("features"), *MODEL_INPUTS[::-1], "customer_id"
    )
    scored_df = estimator.fit(train.select(train.columns[::-1])).transform(
        unlabelled_df
    )
    assert scored_df.columns == [
        *unlabelled_df.columns,
        "return_probability",
        "prediction",
    ]
    assert_same_rows(
        scored_df.selectExpr(*SCORE_COLUMNS),
        model.predict(unseen).selectExpr(*SCORE_COLUMNS),
    )


def test_estimator_runs_after_user_stage_and_resamples_only_during_fit(
    train, unseen, tmp_path
):
    user_stage = SQLTransformer(
        statement=f"""SELECT customer_id AS account, {LABEL_COL} = 1 AS came_back, {LABEL_COL}, {CONSTANT_FEATURE},
            {" + ".join(SIGNAL_FEATURES)} AS loyalty FROM __THIS__"""
    )
    forest = BalancedForest(
        keyCol="account", labelCol="came_back", inputCols=["loyalty"]
    )
    Pipeline(stages=[user_stage, forest.setParams(maxDepth=2)]).save(
        str(tmp_path / "unfitted")
    )
    pipeline = Pipeline.load(str(tmp_path / "unfitted"))
    scored_df = pipeline.fit(train).transform(unseen)
    assert scored_df.count() == scored_df.select("account").distinct().count() == 200
    assert compute_binary_f1(scored_df).first().f1 > 0.85

    # A constant feature allows no splits, so the forest predicts the positive rate after resampling.
    for sampler, positive_rate in {"none": 0.25, "oversampling": 0.5}.items():
        constant_model = pipeline.fit(
            train, {forest.sampler: sampler, forest.inputCols: [CONSTANT_FEATURE]}
        )
        assert constant_model.transform(
            unseen
        ).first().return_probability == pytest.approx(positive_rate, abs=0.05)


def test_estimator_works_with_spark_cross_validator(train):
    forest = BalancedForest(maxDepth=3, numTrees=3)
    grid = (
        ParamGridBuilder()
        .addGrid(forest.inputCols, [MODEL_INPUTS[20:24], SIGNAL_FEATURES])
        .build()
    )
    f1_evaluator = MulticlassClassificationEvaluator(
        labelCol=LABEL_COL, metricName="fMeasureByLabel", metricLabel=1
    )
    cv = CrossValidator(
        estimator=forest, estimatorParamMaps=grid, evaluator=f1_evaluator, numFolds=2
    )
    noise_f1, signal_f1 = cv.setSeed(1).setParallelism(2).fit(train).avgMetrics
    assert noise_f1 < 0.5 and signal_f1 > 0.8


def test_rejects_invalid_params_and_labels(train):
    with pytest.raises(TypeError, match="trees"):
        BalancedForest(trees=3)
    for invalid_params in (
        {"sampler": "over"},
        {"numTrees": 0},
        {"inputCols": ["absent"]},
    ):
        with pytest.raises(ValueError):
            BalancedForest(**invalid_params).fit(train)
    with pytest.raises(ValueError, match="label of 0 or 1"):
        BalancedForest().fit(train.withColumn(LABEL_COL, F.col(LABEL_COL) * 1.5))


def test_export_fails_when_forest_exceeds_memory_budget(model, configure):
    configure(TREE_MEMORY_SETTING, "0.001")
    with pytest.raises(MemoryError):
        to_pipeline_model(model)


def test_exported_pipeline_gives_same_scores_without_library(
    spark, model, unseen, workspace, tmp_path
):
    with pytest.raises(FileNotFoundError):
        get_latest_export_path(workspace, "m")
    path = export_pipeline(to_pipeline_model(model), workspace, "m")
    unseen.drop(LABEL_COL).write.parquet(str(tmp_path / "source"))
    command = [
        sys.executable,
        "-I",
        "-c",
        PLAIN_SESSION_SCRIPT,
        path,
        "source",
        "target",
    ]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
    scored_df = spark.createDataFrame(pq.read_table(tmp_path / "target"))
    assert_same_rows(
        scored_df.selectExpr(*SCORE_COLUMNS),
        model.predict(unseen).selectExpr(*SCORE_COLUMNS),
    )
