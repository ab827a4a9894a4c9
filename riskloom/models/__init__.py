"""Classifiers over a feature matrix: training, search, scoring, storage and explanation."""
