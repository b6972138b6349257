"""Splits, metrics, tuning and model persistence.

Metrics are aggregates over prediction tables, so they scale with the data: accuracy
is an average, the ROC curve comes from per-score counts with distributed running
totals, and the ROC area is the Mann-Whitney sum over those counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.keys import split_bucket
from tablekit.operators.features import running_totals


def split(df: DataFrame, key: str, train_percent: int) -> tuple[DataFrame, DataFrame]:
    """Deterministic train/test split by a hash of ``key`` (independent of partitioning)."""
    b = split_bucket(key)
    return df.filter(b < train_percent), df.filter(b >= train_percent)


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and test error of a prediction table."""
    hit = F.when(F.col(label).cast("double") == F.col(prediction).cast("double"), 1.0).otherwise(0.0)
    return pred.agg(F.avg(hit).alias("accuracy"), (F.lit(1.0) - F.avg(hit)).alias("test_error"),
                    F.count(F.lit(1)).alias("n"))


def positive_score(col: str = "probability") -> Column:
    """Class-1 element of a probability or raw-prediction vector."""
    return vector_to_array(F.col(col))[1]


def score_counts(scores: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """Positives and negatives per distinct score."""
    return scores.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))


def roc_curve(scores: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, plus the (0, 0) start with a null threshold.

    Counts per score are accumulated from the highest score down with distributed
    running totals; only the two class totals reach the driver.
    """
    counts = score_counts(scores.filter(F.col(score).isNotNull()), score, label)
    totals = counts.agg(F.sum("pos"), F.sum("neg")).first()
    p, n = (totals[0] or 0), (totals[1] or 0)
    cum = running_totals(counts, [F.col("threshold").desc()], ["pos", "neg"])
    pts = cum.select("threshold", F.try_divide(F.col("neg_cum"), F.lit(n)).alias("fpr"), F.try_divide(F.col("pos_cum"), F.lit(p)).alias("tpr"))
    start = counts.sparkSession.createDataFrame([(None, 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(pts.select(F.col("threshold").cast("double"), "fpr", "tpr"))


def area_under_roc(scores: DataFrame, score: str = "score", label: str = "label", group: str | None = None) -> DataFrame:
    """Area under the ROC curve: the chance a random positive outscores a random negative,
    ties counting one half, with the class counts; one row per ``group`` when given.

    Several groups (for example models) share one global ordering by (group, score):
    running totals over it, minus the totals of the groups before, are the per-group
    running totals.
    """
    valid = scores.filter(F.col(score).isNotNull())
    if group is None:
        counts = score_counts(valid, score, label)
        cum = running_totals(counts, [F.col("threshold").desc()], ["pos"])
        keys = []
    else:
        counts = valid.groupBy(group, F.col(score).alias("threshold")).agg(
            F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
        cum = running_totals(counts, [F.col(group).asc(), F.col("threshold").desc()], ["pos"])
        per_group = counts.groupBy(group).agg(F.sum("pos").alias("_tk_gpos"))
        before = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_group.select(group, F.coalesce(F.sum("_tk_gpos").over(before), F.lit(0)).alias("_tk_goff"))
        cum = cum.join(offsets, group).withColumn("pos_cum", F.col("pos_cum") - F.col("_tk_goff"))
        keys = [group]
    # Negatives at a score beat none of the positives above it and tie with those at it.
    return cum.groupBy(*keys).agg(
        (F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2.0)) / (F.sum("pos") * F.sum("neg"))).alias("auc"),
        F.sum("pos").cast("long").alias("n_pos"), F.sum("neg").cast("long").alias("n_neg"))


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> dict:
    """RMSE, R squared and MAE (one aggregate; the label mean comes from the same pass)."""
    r = F.col(label) - F.col(prediction)
    a = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(r * r).alias("mse"), F.avg(F.abs(r)).alias("mae"),
                 F.var_pop(label).alias("var")).first()
    r2 = 1.0 - a["mse"] / a["var"] if a["var"] else None
    return {"n": a["n"], "rmse": a["mse"] ** 0.5 if a["mse"] is not None else None, "r2": r2, "mae": a["mae"]}


def training_history(model) -> list[tuple[int, float]]:
    """Objective per iteration of a linear model's training summary."""
    return list(enumerate(model.summary.objectiveHistory))


def describe_model(model, stage_type) -> tuple[object, str]:
    """Pick the first stage of ``stage_type`` from a fitted pipeline and its tree dump."""
    stage = next(s for s in model.stages if isinstance(s, stage_type))
    return stage, stage.toDebugString


def fit_with(estimator, train: DataFrame, *param_maps):
    """Fit with parameter maps applied in order (later maps override earlier ones and
    the estimator's setters); returns the model and the effective values."""
    merged = {}
    for m in param_maps:
        merged.update(m)
    model = estimator.fit(train, merged)
    effective = {p.name: model.getOrDefault(p) for p in model.params if model.isDefined(p)} if hasattr(model, "params") \
        else {}
    return model, effective


def grid(estimator, regs: Sequence[float], intercepts: Sequence[bool], mixes: Sequence[float]):
    return (ParamGridBuilder().addGrid(estimator.regParam, list(regs))
            .addGrid(estimator.fitIntercept, list(intercepts)).addGrid(estimator.elasticNetParam, list(mixes)).build())


def _accuracies(spark: SparkSession, trials: Sequence[tuple], estimator, label: str, parallelism: int) -> list[float]:
    """The accuracy of each trial ``(fitting rows, validation rows, parameters)``, several at a time.

    Every trial has its own copy of the caller's Spark properties. Threads that share one,
    as those of CrossValidator do, clear each other's query ids and then fail.
    """
    ev = MulticlassClassificationEvaluator(labelCol=label, metricName="accuracy")

    def run(trial: tuple) -> float:
        fit_rows, validate_rows, point = trial
        return ev.evaluate(estimator.fit(fit_rows, point).transform(validate_rows))

    jobs = [inheritable_thread_target(spark)(partial(run, trial)) for trial in trials]
    with ThreadPool(parallelism) as pool:
        return pool.map(lambda job: job(), jobs, chunksize=1)


def cross_validate(train: DataFrame, estimator, param_grid, key: str, folds: int = 3, label: str = "label",
                   parallelism: int = 4):
    """K-fold cross-validation by accuracy; the best point is refit on all rows.

    The folds come from a hash of ``key``, so they do not depend on partitioning. Feature
    preparation that does not depend on the label should be fitted once beforehand, so each
    fold only refits the model. Returns (model, best param map, mean accuracy).
    """
    fold = split_bucket(key) % folds
    trials = [(train.filter(fold != k), train.filter(fold == k), point) for point in param_grid for k in range(folds)]
    found = _accuracies(train.sparkSession, trials, estimator, label, parallelism)
    scores = [sum(found[i:i + folds]) / folds for i in range(0, len(found), folds)]
    best = max(range(len(param_grid)), key=lambda i: (scores[i], -i))
    return estimator.fit(train, param_grid[best]), param_grid[best], scores[best]


def holdout_tune(fit_rows: DataFrame, validate_rows: DataFrame, all_train: DataFrame, pipeline,
                 param_grid, label: str = "label", parallelism: int = 4):
    """Tune on one fixed train/validation split, then refit the best point on all
    training rows. Returns (model, best param map, validation accuracy)."""
    trials = [(fit_rows, validate_rows, point) for point in param_grid]
    scores = _accuracies(fit_rows.sparkSession, trials, pipeline, label, parallelism)
    best = max(range(len(param_grid)), key=lambda i: (scores[i], -i))
    return pipeline.fit(all_train, param_grid[best]), param_grid[best], scores[best]


def save_pipeline(p, path: str) -> None:
    """Save a fitted or unfitted pipeline, overwriting."""
    p.write().overwrite().save(path)


def load_pipeline(path: str, fitted: bool = True):
    return PipelineModel.load(path) if fitted else Pipeline.load(path)
