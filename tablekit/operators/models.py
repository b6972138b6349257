"""Model estimators with the settings the jobs use. Each returns an unfitted
``pyspark.ml`` estimator so it can sit in a Pipeline, be cross-validated and saved."""

from __future__ import annotations

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression,
                                       MultilayerPerceptronClassifier, NaiveBayes, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor

SEED = 1


def fit_svm(max_iter: int = 100, reg: float = 1.0, **kw) -> LinearSVC:
    """Linear SVM without intercept or standardization."""
    return LinearSVC(maxIter=max_iter, regParam=reg, fitIntercept=False, standardization=False, **kw)


def fit_logistic(max_iter: int = 100, reg: float = 0.0, elastic_net: float = 0.0, threshold: float = 0.5,
                 intercept: bool = True, **kw) -> LogisticRegression:
    """Binary or multinomial logistic regression with probabilities."""
    return LogisticRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net, threshold=threshold,
                              fitIntercept=intercept, **kw)


def fit_tree(impurity: str = "gini", depth: int = 5, bins: int = 32, **kw) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(impurity=impurity, maxDepth=depth, maxBins=bins, seed=SEED, **kw)


def fit_forest(trees: int = 10, **kw) -> RandomForestClassifier:
    return RandomForestClassifier(numTrees=trees, seed=SEED, **kw)


def fit_gbt(max_iter: int = 10, **kw) -> GBTClassifier:
    return GBTClassifier(maxIter=max_iter, seed=SEED, **kw)


def fit_naive_bayes(smoothing: float = 1.0, **kw) -> NaiveBayes:
    return NaiveBayes(smoothing=smoothing, modelType="multinomial", **kw)


def fit_linear(max_iter: int = 10, reg: float = 0.3, elastic_net: float = 0.8, **kw) -> LinearRegression:
    return LinearRegression(maxIter=max_iter, regParam=reg, elasticNetParam=elastic_net, **kw)


def fit_gbt_regressor(max_iter: int = 30, **kw) -> GBTRegressor:
    return GBTRegressor(maxIter=max_iter, seed=SEED, **kw)


def fit_tree_regressor(depth: int = 5, bins: int = 32, **kw) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(maxDepth=depth, maxBins=bins, seed=SEED, **kw)


def fit_forest_regressor(trees: int = 20, depth: int = 5, **kw) -> RandomForestRegressor:
    return RandomForestRegressor(numTrees=trees, maxDepth=depth, seed=SEED, **kw)


def fit_kmeans(k: int = 2, seed: int = 1, **kw) -> KMeans:
    return KMeans(k=k, seed=seed, **kw)


def fit_mlp(layers, seed: int = 1, max_iter: int = 100, **kw) -> MultilayerPerceptronClassifier:
    return MultilayerPerceptronClassifier(layers=list(layers), seed=seed, maxIter=max_iter, **kw)
