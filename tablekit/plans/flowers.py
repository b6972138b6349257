"""Flower measurements: PCA, unit-norm scaling, species forest and perceptron, and
pipeline save/reload."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import (IndexToString, Normalizer, PCA, StandardScaler, StringIndexer, VectorAssembler,
                                VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.keys import is_test
from tablekit.functions.text import ws_trim
from tablekit.operators.evaluate import load_pipeline, save_pipeline
from tablekit.operators.models import fit_forest, fit_mlp
from tablekit.session import fresh_dir, reliable_checkpoint
from tablekit.sources.tables import load

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def measured(spark: SparkSession, tables: str) -> DataFrame:
    """Flowers with all four measurements, species trimmed and lower-cased."""
    return (load(spark, tables, "flowers").na.drop(subset=MEASURES)
            .withColumn("species", F.lower(ws_trim(F.col("species")))))


def flower_pca(spark: SparkSession, tables: str) -> DataFrame:
    """Uncentred projections on the top three principal components, each component
    signed so its largest-magnitude element is positive."""
    data = VectorAssembler(inputCols=MEASURES, outputCol="features").transform(measured(spark, tables))
    model = PCA(k=3, inputCol="features", outputCol="pca").fit(data)
    pc = np.array(model.pc.toArray())
    for j in range(pc.shape[1]):
        if pc[np.argmax(np.abs(pc[:, j])), j] < 0:
            pc[:, j] = -pc[:, j]
    cols = [sum(F.col(m) * float(pc[i, j]) for i, m in enumerate(MEASURES)).alias(f"pc{j + 1}") for j in range(3)]
    return data.select("flower_id", *cols)


UNIT_NORM_SQL = """
SELECT flower_id, CASE WHEN n = 0 THEN v ELSE list_transform(v, lambda x: x / n) END AS features
FROM (SELECT flower_id, [sepal_length, sepal_width, petal_length, petal_width] AS v,
             sqrt(sepal_length ^ 2 + sepal_width ^ 2 + petal_length ^ 2 + petal_width ^ 2) AS n
      FROM flowers WHERE sepal_length IS NOT NULL AND sepal_width IS NOT NULL AND petal_length IS NOT NULL
        AND petal_width IS NOT NULL)
"""


def flower_unit_norm(spark: SparkSession, tables: str) -> DataFrame:
    """Each measurement vector scaled to unit Euclidean length (zero vectors kept)."""
    data = VectorAssembler(inputCols=MEASURES, outputCol="raw").transform(measured(spark, tables))
    out = Normalizer(inputCol="raw", outputCol="unit", p=2.0).transform(data)
    return out.select("flower_id", vector_to_array("unit").alias("features"))


def _species_pipeline(train: DataFrame, classifier, scale: bool = False) -> Pipeline:
    labels = StringIndexer(inputCol="species", outputCol="label", stringOrderType="frequencyDesc").fit(train)
    # Gradient-trained networks need comparable feature scales; trees use categories.
    prepare = (StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True) if scale
               else VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=4, handleInvalid="keep"))
    return Pipeline(stages=[
        labels,
        VectorAssembler(inputCols=MEASURES, outputCol="raw_features"),
        prepare,
        classifier,
        IndexToString(inputCol="prediction", outputCol="predicted_species", labels=labels.labels),
    ])


def _split(spark, tables):
    data = reliable_checkpoint(measured(spark, tables))
    return data.filter(~is_test("flower_id", 70)), data.filter(is_test("flower_id", 70))


def flower_species_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """A ten-tree random forest predicting species names for held-out flowers."""
    train, test = _split(spark, tables)
    model = _species_pipeline(train, fit_forest(10)).fit(train)
    return model.transform(test).select("flower_id", "species", "predicted_species")


def flower_perceptron(spark: SparkSession, tables: str) -> DataFrame:
    """A 4-5-3 multilayer perceptron (seed 1, 100 iterations) on standardized
    measurements, predicting species."""
    train, test = _split(spark, tables)
    model = _species_pipeline(train, fit_mlp([4, 5, 3], seed=1, max_iter=100), scale=True).fit(train)
    return model.transform(test).select("flower_id", "species", "predicted_species")


def forest_save_reload(spark: SparkSession, tables: str) -> DataFrame:
    """The species forest saved (fitted and unfitted stages, overwriting) and reloaded;
    predictions before and after reloading side by side."""
    train, test = _split(spark, tables)
    pipe = _species_pipeline(train, fit_forest(10))
    model = pipe.fit(train)
    unfitted_path, fitted_path = fresh_dir(spark, "forest_pipeline"), fresh_dir(spark, "forest_model")
    save_pipeline(pipe, unfitted_path)
    save_pipeline(model, fitted_path)
    save_pipeline(model, fitted_path)
    load_pipeline(unfitted_path, fitted=False)
    reloaded = load_pipeline(fitted_path)
    before = model.transform(test).select("flower_id", "species", F.col("predicted_species").alias("prediction_before"))
    after = reloaded.transform(test).select("flower_id", F.col("predicted_species").alias("prediction_after"))
    return before.join(after, "flower_id")
