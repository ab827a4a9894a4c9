"""The six candidate classifier families, in order of precedence, and their hyperparameter grids.

The first value of each hyperparameter is the default when training without a search.
"""

from __future__ import annotations

from functools import partial

from riskloom.models.learners import AdaBoost, Boosting, Forest
from riskloom.models.linear import Logistic
from riskloom.models.search import ModelFamily

# Positive class weight for boosting: approximately the ratio of repaid loans to defaults.
POSITIVE_CLASS_WEIGHT = 11.39

LOGISTIC_REGRESSION = ModelFamily(
    "logistic_regression",
    Logistic,
    {
        "c": (0.01, 0.1, 1.0, 10.0),
        "class_weight": ("balanced", "none"),
        "max_iter": (500, 1000),
    },
)
RANDOM_FOREST = ModelFamily(
    "random_forest",
    Forest,
    {
        "trees": (100, 200),
        "max_depth": (5, 10, 15),
        "min_split_rows": (2, 5),
        "min_leaf_rows": (1, 2),
        "class_weight": ("balanced", "balanced_subsample"),
    },
)
ADA_BOOST = ModelFamily(
    "ada_boost",
    AdaBoost,
    {"rounds": (50, 100, 200), "learning_rate": (0.5, 0.1, 0.05, 0.01)},
)
BOOST_DEPTHWISE = ModelFamily(
    "boost_depthwise",
    partial(Boosting, positive_weight=POSITIVE_CLASS_WEIGHT, leaf_penalty=1.0),
    {
        "rounds": (100, 200),
        "learning_rate": (0.1, 0.05, 0.01),
        "max_depth": (3, 5, 7),
        "row_share": (1.0, 0.8, 0.7),
        "feature_share": (1.0, 0.8, 0.7),
        "min_leaf_curvature": (1.0, 3.0),
        "min_gain": (0.0, 0.1),
    },
)
BOOST_LEAFWISE = ModelFamily(
    "boost_leafwise",
    partial(Boosting, positive_weight=POSITIVE_CLASS_WEIGHT),
    {
        "rounds": (100, 200),
        "learning_rate": (0.1, 0.05, 0.01),
        "max_leaves": (31, 50, 100),
        "max_depth": (5, 10, None),
        "row_share": (1.0, 0.8, 0.7),
        "feature_share": (1.0, 0.8, 0.7),
        "min_leaf_rows": (20, 10),
    },
)
BOOST_REGULARIZED = ModelFamily(
    "boost_regularized",
    partial(Boosting, positive_weight=POSITIVE_CLASS_WEIGHT),
    {
        "rounds": (100, 200),
        "learning_rate": (0.05, 0.1, 0.01),
        "max_depth": (4, 6, 8),
        "leaf_penalty": (3.0, 1.0, 5.0),
    },
)

FAMILIES = (
    LOGISTIC_REGRESSION,
    RANDOM_FOREST,
    ADA_BOOST,
    BOOST_DEPTHWISE,
    BOOST_LEAFWISE,
    BOOST_REGULARIZED,
)
