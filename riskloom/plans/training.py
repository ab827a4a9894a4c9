"""Train individual models on the train matrix and run model comparison experiments.

`data_dir` contains either the raw tables or the feature matrices written by an earlier job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.scalar import array_literal
from riskloom.models.fitting import (
    Model,
    Settings,
    fit_models,
    fit_on,
    predict,
    score_models,
)
from riskloom.models.search import ModelFamily
from riskloom.models.training_set import TrainingSet
from riskloom.operators import metrics
from riskloom.operators.columns import with_column_names
from riskloom.plans import families
from riskloom.plans.history import BUREAU_FEATURES, PREVIOUS_FEATURES
from riskloom.plans.layout import APPLICANT_KEY, LABEL
from riskloom.plans.matrices import LabelledMatrices
from riskloom.runtime import checkpoint, small_arrow_batches
from riskloom.sources.tables import local_table

BASELINE = families.LOGISTIC_REGRESSION.first_choice()
CLASS_WEIGHT_OPTIONS = {
    "none": "none",
    "balanced": "balanced",
    "fixed": families.POSITIVE_CLASS_WEIGHT,
}
EXCLUDED_FEATURES = {
    "application": BUREAU_FEATURES + PREVIOUS_FEATURES,
    "with_bureau": PREVIOUS_FEATURES,
    "with_previous": BUREAU_FEATURES,
    "all": (),
}


def train(matrices: LabelledMatrices, *settings: Settings) -> list[Model]:
    return fit_on(matrices.train, APPLICANT_KEY, LABEL, *settings)


def labelled_scores(matrix: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return ``score`` and ``label`` per row and model ``position``, as the metrics expect."""
    return score_models(matrix, models).withColumnsRenamed(
        {"probability": "score", LABEL: "label"}
    )


def _fit_and_score(
    spark: SparkSession, data_dir: str, family: ModelFamily
) -> DataFrame:
    with LabelledMatrices.open(spark, data_dir) as matrices:
        (model,) = train(matrices, family.first_choice())
        with small_arrow_batches(spark):
            return checkpoint(predict(matrices.both, model))


def fit_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced, L2-regularized logistic regression and score both labelled splits."""
    return _fit_and_score(spark, data_dir, families.LOGISTIC_REGRESSION)


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a class-balanced random forest (100 trees, depth 5) and score both labelled splits."""
    return _fit_and_score(spark, data_dir, families.RANDOM_FOREST)


def fit_ada_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 50 rounds of AdaBoost on decision stumps and score both labelled splits."""
    return _fit_and_score(spark, data_dir, families.ADA_BOOST)


def fit_boost_depthwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 gradient-boosted trees of depth 3 and score both labelled splits."""
    return _fit_and_score(spark, data_dir, families.BOOST_DEPTHWISE)


def fit_boost_leafwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 gradient-boosted trees with at most 31 leaves each and score both labelled splits."""
    return _fit_and_score(spark, data_dir, families.BOOST_LEAFWISE)


def fit_boost_regularized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 100 gradient-boosted trees with leaf regularization and score both labelled splits."""
    return _fit_and_score(spark, data_dir, families.BOOST_REGULARIZED)


def ada_boost_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit AdaBoost and return each round's split, weighted error and estimator weight."""
    with LabelledMatrices.open(spark, data_dir) as matrices:
        (model,) = train(matrices, families.ADA_BOOST.first_choice())
    return local_table(
        spark,
        [
            (round_no, *astuple(stump))
            for round_no, stump in enumerate(model.stumps, start=1)
        ],
        "round_no int, feature_index int, threshold double, left_class bigint,"
        " right_class bigint, weighted_error double, alpha double",
    )


def logistic_coefficient_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic regression coefficients at each regularization strength.

    Index -1 is the intercept. Single-class training data has no optimum, so it yields no rows.
    """
    with (
        LabelledMatrices.open(spark, data_dir) as matrices,
        TrainingSet(matrices.train, APPLICANT_KEY, LABEL) as training_set,
    ):
        c_values = (
            families.LOGISTIC_REGRESSION.grid["c"]
            if all(training_set.class_counts())
            else ()
        )
        models = fit_models(
            training_set, [(replace(BASELINE, c=c), None) for c in c_values]
        )
    rows = [
        (c, index, coefficient, model.objective)
        for c, model in zip(c_values, models)
        for index, coefficient in enumerate(
            [model.intercept, *model.coefficients], start=-1
        )
    ]
    coefficients_df = local_table(
        spark, rows, "c double, feature_index int, coefficient double, objective double"
    )
    return coefficients_df.join(
        matrices.preprocessor.catalog(spark), "feature_index", "left"
    ).selectExpr(
        "c",
        "feature_index",
        "coalesce(feature_name, 'intercept') AS feature_name",
        "coefficient",
        "objective",
    )


def history_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the logistic model's ROC-AUC with and without each group of history features."""
    with LabelledMatrices.open(spark, data_dir) as matrices:
        spans = matrices.preprocessor.spans
        column_sets = []
        for excluded_features in EXCLUDED_FEATURES.values():
            excluded_names = {feature.name for feature in excluded_features}
            column_sets.append(
                [i for name in spans if name not in excluded_names for i in spans[name]]
            )
        models = train(
            matrices, *[replace(BASELINE, columns=columns) for columns in column_sets]
        )
        metrics_df = metrics.leaderboard(
            labelled_scores(matrices.both, models), len(models)
        )
    comparison_df = metrics_df.select(
        "position",
        array_literal(list(map(len, column_sets)), "int")[col("position")].alias(
            "feature_count"
        ),
        col("y_train_roc").alias("train_roc_auc"),
        col("y_test_roc").alias("valid_roc_auc"),
    )
    return with_column_names(comparison_df, list(EXCLUDED_FEATURES), "feature_set")


def class_weight_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validation confusion matrix, F1 and ROC-AUC across three class weightings."""
    with LabelledMatrices.open(spark, data_dir) as matrices:
        models = train(
            matrices,
            *[replace(BASELINE, class_weight=w) for w in CLASS_WEIGHT_OPTIONS.values()],
        )
        metrics_df = metrics.evaluate(
            labelled_scores(matrices.valid, models), ["position"]
        )
    comparison_df = metrics_df.selectExpr(
        "position",
        "tp + fp + fn + tn AS valid_rows",
        "tp",
        "fp",
        "fn",
        "tn",
        "f1",
        "roc_auc",
    )
    return with_column_names(comparison_df, list(CLASS_WEIGHT_OPTIONS), "weighting")


def trained_model_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the logistic model's ROC and precision-recall curves on both labelled splits."""
    with LabelledMatrices.open(spark, data_dir) as matrices:
        return metrics.roc_pr_curves(
            labelled_scores(matrices.both, train(matrices, BASELINE)), ["split"]
        )
