import numpy as np
import pytest
from pyspark.sql import functions as F

from tablekit.plans import bike, flowers, text
from tests.oracle import assert_same


def _acc_and_majority(df, truth, pred):
    rows = df.select(truth, pred).collect()
    acc = sum(r[0] == r[1] for r in rows) / len(rows)
    counts = {}
    for r in rows:
        counts[r[0]] = counts.get(r[0], 0) + 1
    return acc, max(counts.values()) / len(rows)


def test_flower_pca_variance_order(spark, tables):
    rows = flowers.flower_pca(spark, tables).collect()
    v = [np.var([r[f"pc{i}"] for r in rows]) for i in (1, 2, 3)]
    assert v[0] >= v[1] >= v[2]


def test_flower_unit_norm(spark, tables):
    assert_same(flowers.flower_unit_norm(spark, tables), tables, flowers.UNIT_NORM_SQL)


@pytest.mark.parametrize("query", [flowers.flower_species_classifier, flowers.flower_perceptron])
def test_flower_classifiers_beat_majority(spark, tables, query):
    acc, maj = _acc_and_majority(query(spark, tables), "species", "predicted_species")
    assert acc > maj


def test_forest_reload_identical(spark, tables):
    out = flowers.forest_save_reload(spark, tables)
    assert out.filter(F.col("prediction_before") != F.col("prediction_after")).count() == 0
    assert out.count() > 0


@pytest.mark.parametrize("query", [bike.bike_demand_regression, bike.bike_tree_regressor, bike.bike_forest_regressor])
def test_bike_regressors_beat_std(spark, tables, query):
    rows = query(spark, tables).collect()
    y = np.array([r["cnt"] for r in rows])
    p = np.array([r["prediction"] for r in rows])
    assert np.sqrt(np.mean((y - p) ** 2)) < np.std(y)


def test_word_vectors(spark, tables):
    rows = text.line_word_vectors(spark, tables).limit(200).collect()
    assert all(len(r["vector"]) == 3 and all(np.isfinite(r["vector"])) for r in rows)
