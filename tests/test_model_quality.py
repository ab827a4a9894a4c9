"""Every model family must exceed 0.7 validation AUC when trained on more than 20,000 rows."""

import os

from riskloom.plans import training
from riskloom.plans.families import FAMILIES
from riskloom.plans.matrices import LabelledMatrices, prepare_feature_matrices
from tests.helpers import pairwise_auc


def test_every_model_family_exceeds_minimum_validation_auc(spark, out_dir):
    prepare_feature_matrices(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), out_dir
    )
    with LabelledMatrices.open(spark, out_dir) as matrices:
        assert matrices.train.count() > 20_000
        models = training.train(
            matrices, *[family.first_choice() for family in FAMILIES]
        )
        scores = training.labelled_scores(matrices.valid, models).toPandas()
    for family, (_, family_scores) in zip(
        FAMILIES, scores.groupby("position"), strict=True
    ):
        assert pairwise_auc(family_scores.label, family_scores.score) > 0.7, family.name
