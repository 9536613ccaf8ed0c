"""Training, scoring, evaluation and interpretation of the return model.

The forests here are small enough for a quick run, except those of :func:`train_default_model`.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regulars.catalogue import MODEL_INPUTS
from regulars.jobs import calibration, promotion, serving
from regulars.jobs.export import export_pipeline
from regulars.jobs.feature_tables import backfill_snapshots
from regulars.jobs.growth import fit_and_save, grow_model, staged_chances
from regulars.jobs.training import train_model
from regulars.learning import baseline, dependence, experiments, search, segments
from regulars.learning.forest import fit_balanced, compute_sample_copies
from regulars.learning.portable import BalancedForest
from regulars.learning.recipe import Recipe, build_forest_grid
from regulars.operators.features import customer_features
from regulars.operators.labels import clean_labels
from regulars.plans.defaults import LOG_END, MODEL_NAME, SETTINGS, SNAPSHOT_CUTOFFS
from regulars.plans.features import materialize_training_table
from regulars.schema import CUSTOMER_COL, LABEL_COL
from regulars.session import run_in_parallel
from regulars.sources.holdouts import write_holdout
from regulars.sources.tables import label_rows, order_log, union_all
from regulars.sources.workspace import Workspace

_SPLIT_OR_NULL = "nullif(split, 'unlabelled') AS split"


def train_return_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sampler: str = "oversampling",
) -> DataFrame:
    """Tune, refit and save the model; return each labelled customer's split and test prediction."""
    training_run = train_model(
        order_log(spark, data_dir),
        label_rows(spark, data_dir),
        SETTINGS,
        Workspace.open(spark, out_dir),
        MODEL_NAME,
        recipe=Recipe(sampler),
        max_depths=(5, 10),
        tree_counts=(20,),
    )
    return training_run.outcomes()


def train_return_model_undersampled(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the training job with the majority class undersampled in every fit."""
    return train_return_model(spark, data_dir, out_dir, "undersampling")


def train_default_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the full grid search over deep forests of 300 to 500 trees; return candidate results."""
    orders = order_log(spark, data_dir)
    labels = label_rows(spark, data_dir)
    workspace = Workspace.open(spark, out_dir)
    return train_model(orders, labels, SETTINGS, workspace, MODEL_NAME).summary()


def grow_saved_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grow a saved depth-20 forest to 100, 200 and 300 trees; return probabilities at each size."""
    workspace = Workspace.open(spark, out_dir)
    tree_counts = (100, 200, 300)
    table = materialize_training_table(workspace, data_dir)
    # With several blocks per stage, the blocks train in parallel and interruptions lose less work.
    config = Recipe(block_trees=25)
    for n_trees in tree_counts:
        model = grow_model(
            table, workspace, MODEL_NAME, n_trees, max_depth=20, recipe=config
        )
    staged_predictions = staged_chances(
        table.customers, workspace, MODEL_NAME, tree_counts
    )
    return staged_predictions.join(table.customers, CUSTOMER_COL).selectExpr(
        "n_trees",
        CUSTOMER_COL,
        _SPLIT_OR_NULL,
        LABEL_COL,
        f"{model.forest.fit_rows}L AS fit_rows",
        "added_probability",
        "return_probability",
        "prediction",
    )


def export_portable_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and export a standalone model per sampler; return scores before and after reloading."""
    workspace = Workspace.open(spark, out_dir)
    table = materialize_training_table(workspace, data_dir)
    train = table.split("train")
    features = table.customers.select(CUSTOMER_COL, *MODEL_INPUTS)

    def run_export_round_trip(sampler: str) -> DataFrame:
        estimator = BalancedForest(sampler=sampler)
        fitted = estimator.fit(train)
        reloaded = PipelineModel.load(
            export_pipeline(fitted, workspace, f"{MODEL_NAME}_{sampler}")
        )
        fit_rows = (
            compute_sample_copies(train, estimator.recipe())[0]
            .agg(F.sum("copies"))
            .first()[0]
        )
        customer_metadata = table.customers.selectExpr(
            CUSTOMER_COL, _SPLIT_OR_NULL, LABEL_COL, f"{fit_rows}L AS fit_rows"
        )
        # Score with both models in a single pass over the features.
        fitted_scores = fitted.transform(features).selectExpr(
            *features.columns, "return_probability AS fitted_probability"
        )
        scores = reloaded.transform(fitted_scores).selectExpr(
            CUSTOMER_COL,
            "fitted_probability",
            "return_probability",
            "int(prediction) AS prediction",
        )
        return customer_metadata.join(scores, CUSTOMER_COL).select(
            F.lit(sampler).alias("sampler"), "*"
        )

    return union_all(
        run_in_parallel(spark, run_export_round_trip, ("oversampling", "undersampling"))
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare a champion model with a challenger fitted three months later; return both results."""
    orders = order_log(spark, data_dir)
    workspace = Workspace.open(spark, out_dir)
    champion_cutoff, challenger_cutoff, eval_cutoff = SNAPSHOT_CUTOFFS
    promotion.fit_as_of(orders, champion_cutoff, workspace).save(
        workspace.model(MODEL_NAME)
    )
    return promotion.retrain_and_promote(
        orders, challenger_cutoff, eval_cutoff, workspace, MODEL_NAME
    )


def calibrate_return_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Calibrate on the test split and return each customer's raw and calibrated probability."""
    workspace = Workspace.open(spark, out_dir)
    table = materialize_training_table(workspace, data_dir)
    fit_and_save(table, workspace, MODEL_NAME)
    calibration.calibrate(table.split("test"), workspace, MODEL_NAME)
    predictions = calibration.predict_calibrated_probabilities(
        table.customers, workspace, MODEL_NAME
    )
    probability_columns = "return_probability", "calibrated_probability"
    return predictions.selectExpr(
        CUSTOMER_COL, _SPLIT_OR_NULL, LABEL_COL, *probability_columns
    )


def partial_dependence(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute mean return probability with a feature fixed at its 5th, 25th, ... 95th percentile."""
    table = materialize_training_table(Workspace.open(spark, out_dir), data_dir)
    return dependence.partial_dependence(
        fit_balanced(table.split("train")), table.customers
    )


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save a model and its holdout, then build the classification report from those files alone."""
    workspace = Workspace.open(spark, out_dir)
    table = materialize_training_table(workspace, data_dir)
    fit_and_save(table, workspace, MODEL_NAME)
    write_holdout(table.split("test"), workspace.holdout("test"))
    return serving.evaluate_model(workspace, MODEL_NAME, "test").classification_report


def workspace_with_model(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> Workspace:
    """Fit and save a forest of the default size, and return its workspace."""
    workspace = Workspace.open(spark, out_dir)
    fit_and_save(materialize_training_table(workspace, data_dir), workspace, MODEL_NAME)
    return workspace


def score_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each customer's return probability with a saved model."""
    workspace = workspace_with_model(spark, data_dir, out_dir)
    return serving.score_customers(order_log(spark, data_dir), workspace, MODEL_NAME)


def prediction_reasons(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each customer's top three feature contributions, with magnitude and direction."""
    workspace = workspace_with_model(spark, data_dir, out_dir)
    return serving.explain_predictions(
        order_log(spark, data_dir), workspace, MODEL_NAME
    )


def grid_search_scores(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score four forest sizes on all 15 CV splits. A rerun with the same ``out_dir`` resumes."""
    workspace = Workspace.open(spark, out_dir)
    train = materialize_training_table(workspace, data_dir).split("train")
    candidates = build_forest_grid(max_depths=(5, 10), tree_counts=(10, 20))
    return search.mark_best(
        search.grid_search(train, candidates, workspace.folder("searches"))
    )


def feature_importances(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank all features by their importance in the forest and flag the top 20."""
    table = materialize_training_table(Workspace.open(spark, out_dir), data_dir)
    importances = fit_balanced(table.split("train")).importances(spark)
    return importances.withColumn(
        "is_top_20", F.col("importance_rank") <= serving.TOP_FEATURES
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute permutation importance on the holdout to cross-check the forest's own ranking."""
    table = materialize_training_table(Workspace.open(spark, out_dir), data_dir)
    model = fit_balanced(table.split("train"))
    return experiments.permutation_importance(model, table.split("test"))


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each labelled customer's probability with a model trained on the other folds."""
    table = materialize_training_table(Workspace.open(spark, out_dir), data_dir)
    return search.out_of_fold_predictions(table.labelled())


def sampler_comparison(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare oversampling, undersampling and no resampling on the same holdout."""
    table = materialize_training_table(Workspace.open(spark, out_dir), data_dir)
    return experiments.compare_samplers(table.split("train"), table.split("test"))


def learning_curve(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute train and holdout F1 for forests fitted on 10, 25, 50 and 100% of the train split."""
    table = materialize_training_table(Workspace.open(spark, out_dir), data_dir)
    return experiments.learning_curve(table.split("train"), table.split("test"))


def feature_elimination(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Measure the drop in F1 from keeping only the 38, 20 and 10 most important features."""
    table = materialize_training_table(Workspace.open(spark, out_dir), data_dir)
    return experiments.eliminate_features(table.split("train"), table.split("test"))


def out_of_time_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a model on the earliest snapshot and return its predictions for the latest."""
    train_cutoff = min(SNAPSHOT_CUTOFFS)
    test_cutoff = max(SNAPSHOT_CUTOFFS)
    snapshots = backfill_snapshots(
        order_log(spark, data_dir),
        [train_cutoff, test_cutoff],
        Workspace.open(spark, out_dir),
    )
    model = fit_balanced(snapshots.filter(F.col("cutoff") == train_cutoff))
    predictions = model.predict(snapshots.filter(F.col("cutoff") == test_cutoff))
    return predictions.select(
        CUSTOMER_COL, LABEL_COL, "return_probability", "prediction"
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a five-feature logistic regression baseline and return its coefficients."""
    features = customer_features(order_log(spark, data_dir), SETTINGS)
    labels = clean_labels(label_rows(spark, data_dir))
    return baseline.fit_logistic_baseline(features.join(labels, CUSTOMER_COL))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five behavioural segments by recency, frequency and spend."""
    return segments.segment_customers(order_log(spark, data_dir), LOG_END)
