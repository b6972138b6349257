"""Credit-card default: category maps, score ROC, model comparison, tuning and model
introspection."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import (DecisionTreeClassificationModel, DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler, VectorIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.keys import split_bucket
from tablekit.operators.evaluate import accuracy, area_under_roc, cross_validate, describe_model, grid, holdout_tune, roc_curve
from tablekit.operators.models import fit_logistic
from tablekit.session import fresh_dir, reliable_checkpoint
from tablekit.sources.files import from_rows
from tablekit.sources.tables import load

CREDIT_FEATURES = ["limit_bal", "sex", "education", "marriage", "age", "pay_0", "pay_2", "pay_3", "pay_4", "pay_5",
                   "pay_6", "bill_amt1", "bill_amt2", "bill_amt3", "bill_amt4", "bill_amt5", "bill_amt6", "pay_amt1",
                   "pay_amt2", "pay_amt3", "pay_amt4", "pay_amt5", "pay_amt6"]
LABEL = "default_payment_next_month"


def complete_accounts(spark: SparkSession, tables: str) -> DataFrame:
    """Accounts with all 23 features present and a double label."""
    return (load(spark, tables, "credit_accounts").na.drop(subset=CREDIT_FEATURES)
            .withColumn("label", F.col(LABEL).cast("double")))


def _assembler():
    return VectorAssembler(inputCols=CREDIT_FEATURES, outputCol="raw_features")


def _indexer(max_categories):
    return VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=max_categories,
                         handleInvalid="keep")


def credit_category_maps(spark: SparkSession, tables: str) -> DataFrame:
    """Categorical features under an eight-value limit and the index of each value
    (0.0 first when present, then ascending), as learned by a vector indexer."""
    data = _assembler().transform(complete_accounts(spark, tables))
    model = _indexer(8).fit(data)
    rows = [(CREDIT_FEATURES[f], int(f), float(v), int(i))
            for f, m in sorted(model.categoryMaps.items()) for v, i in sorted(m.items(), key=lambda kv: kv[1])]
    return spark.createDataFrame(rows, "feature string, position int, value double, category_index int")


def _pay_scores(spark, tables):
    return load(spark, tables, "credit_accounts").select(F.col("pay_0").cast("double").alias("score"),
                                                         F.col(LABEL).alias("label"))


def credit_score_roc(spark: SparkSession, tables: str) -> DataFrame:
    """ROC points of the repayment-status score against next-month default."""
    return roc_curve(_pay_scores(spark, tables))



SCORE_ROC_SQL = f"""
WITH c AS (SELECT CAST(pay_0 AS DOUBLE) AS s, count(*) FILTER (WHERE {LABEL} = 1) AS pos,
                  count(*) FILTER (WHERE {LABEL} <> 1) AS neg FROM credit_accounts WHERE pay_0 IS NOT NULL GROUP BY 1),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM c)
SELECT NULL::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT s, sum(neg) OVER (ORDER BY s DESC) / (SELECT n FROM t), sum(pos) OVER (ORDER BY s DESC) / (SELECT p FROM t) FROM c
"""

SCORE_AUC_SQL = f"""
WITH c AS (SELECT CAST(pay_0 AS DOUBLE) AS s, count(*) FILTER (WHERE {LABEL} = 1) AS pos,
                  count(*) FILTER (WHERE {LABEL} <> 1) AS neg FROM credit_accounts WHERE pay_0 IS NOT NULL GROUP BY 1),
r AS (SELECT *, sum(pos) OVER (ORDER BY s DESC) AS cum FROM c)
SELECT sum(neg * (cum - pos / 2.0)) / (sum(pos) * sum(neg)) AS auc, CAST(sum(pos) AS BIGINT) AS n_pos,
       CAST(sum(neg) AS BIGINT) AS n_neg FROM r
"""


def credit_score_auc(spark: SparkSession, tables: str) -> DataFrame:
    """Area under the ROC curve of the repayment-status score, with class counts."""
    return area_under_roc(_pay_scores(spark, tables))


def _split(df):
    b = split_bucket("account_id")
    return df.filter(b < 70), df.filter(b >= 70)


def credit_default_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic regression, decision tree, random forest and boosted trees with default
    settings, compared by held-out error (features with at most 8 training values are
    categorical)."""
    train, test = _split(reliable_checkpoint(complete_accounts(spark, tables)))
    prep = Pipeline(stages=[_assembler(), _indexer(8)]).fit(train)
    tr, te = prep.transform(train), prep.transform(test)
    models = {"logistic": LogisticRegression(), "tree": DecisionTreeClassifier(seed=1),
              "forest": RandomForestClassifier(seed=1), "gbt": GBTClassifier(seed=1)}
    rows = []
    for name, est in models.items():
        acc = accuracy(est.fit(tr).transform(te)).first()
        rows.append((name, acc["test_error"], acc["n"]))
    return spark.createDataFrame(rows, "model string, test_error double, n_test long")


TUNING_GRID = ((0.1, 0.01), (True, False), (0.0, 0.5, 1.0))


def credit_default_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """Logistic model tuned by 3-fold cross-validation over 12 grid points (folds by a
    hash of the account id), refit on all training rows and applied to held-out
    accounts. The chosen point and its mean fold accuracy are written beside."""
    train, test = _split(reliable_checkpoint(complete_accounts(spark, tables)))
    prep = Pipeline(stages=[_assembler(), _indexer(4)]).fit(train)
    features = reliable_checkpoint(prep.transform(train))
    lr = fit_logistic()
    model, best, score = cross_validate(features, lr, grid(lr, *TUNING_GRID), folds=3, key="account_id")
    point = {p.name: v for p, v in best.items()}
    spark.createDataFrame([(point["regParam"], point["fitIntercept"], point["elasticNetParam"], score)],
                          "reg_param double, fit_intercept boolean, elastic_net double, mean_fold_accuracy double") \
        .write.parquet(fresh_dir(spark, "credit_cv_choice"))
    pred = model.transform(prep.transform(test))
    return pred.select("account_id", F.col(LABEL).alias("label"), F.col("prediction").cast("int"))


def credit_holdout_tuning(spark: SparkSession, tables: str) -> DataFrame:
    """The same grid tuned on one fixed split of the training rows (hash < 53 fit, the
    rest of training validates), refit on all training rows; the chosen point is written
    beside."""
    data = reliable_checkpoint(complete_accounts(spark, tables))
    train, test = _split(data)
    b = split_bucket("account_id")
    prep = Pipeline(stages=[_assembler(), _indexer(4)]).fit(train)
    features = reliable_checkpoint(prep.transform(train))
    fit_rows, val_rows = features.filter(b < 53), features.filter(b >= 53)
    lr = fit_logistic()
    model, point, score = holdout_tune(fit_rows, val_rows, features, lr, grid(lr, *TUNING_GRID))
    p = {k.name: v for k, v in point.items()}
    spark.createDataFrame([(p["regParam"], p["fitIntercept"], p["elasticNetParam"], float(score))],
                          "reg_param double, fit_intercept boolean, elastic_net double, validation_accuracy double") \
        .write.parquet(fresh_dir(spark, "credit_holdout_choice"))
    return model.transform(prep.transform(test)).select("account_id", F.col(LABEL).alias("label"),
                                                        F.col("prediction").cast("int"))


def logistic_objective_history(spark: SparkSession, tables: str) -> DataFrame:
    """Regularized training loss per iteration of an elastic-net logistic model."""
    data = _assembler().transform(complete_accounts(spark, tables)).withColumnRenamed("raw_features", "features")
    model = fit_logistic(max_iter=10, reg=0.3, elastic_net=0.8).fit(data)
    hist = [(i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)]
    return spark.createDataFrame(hist, "iteration int, objective double")


def _tree_pipeline_model(spark, tables):
    train, _ = _split(complete_accounts(spark, tables))
    return Pipeline(stages=[_assembler(), _indexer(8), DecisionTreeClassifier(seed=1)]).fit(train)


def tree_model_report(spark: SparkSession, tables: str) -> DataFrame:
    """The decision-tree stage of a fitted credit model: one row per line of its learned
    splits, with the tree's depth and node count."""
    model = _tree_pipeline_model(spark, tables)
    stage, text = describe_model(model, DecisionTreeClassificationModel)
    lines = text.splitlines()
    rows = [(int(i), ln.strip(), len(ln) - len(ln.lstrip()), int(stage.depth), int(stage.numNodes))
            for i, ln in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no int, text string, indent int, depth int, num_nodes int")


def model_param_listing(spark: SparkSession, tables: str) -> DataFrame:
    """Every parameter of each stage of the fitted credit model: documentation, default
    and current value."""
    model = Pipeline(stages=[_assembler(), _indexer(8), fit_logistic(max_iter=10)]).fit(complete_accounts(spark, tables))
    rows = []
    for i, st in enumerate(model.stages):
        for p in st.params:
            default = str(st._defaultParamMap[p]) if st.hasDefault(p) else None
            value = str(st.getOrDefault(p)) if st.isDefined(p) else None
            rows.append((i, type(st).__name__, p.name, p.doc, default, value, st.isSet(p)))
    return spark.createDataFrame(rows, "stage int, stage_type string, param string, doc string, default string, "
                                       "value string, is_set boolean")


def _category_maps_sql():
    parts = [f"SELECT '{c}' AS feature, {i} AS position, CAST({c} AS DOUBLE) AS value FROM ok" for i, c in
             enumerate(CREDIT_FEATURES)]
    present = " AND ".join(f"{c} IS NOT NULL" for c in CREDIT_FEATURES)
    return f"""WITH ok AS (SELECT * FROM credit_accounts WHERE {present}),
v AS (SELECT DISTINCT * FROM ({" UNION ALL ".join(parts)})),
c AS (SELECT feature FROM v GROUP BY feature HAVING count(*) <= 8)
SELECT feature, CAST(position AS INTEGER) AS position, value,
       CAST(row_number() OVER (PARTITION BY feature ORDER BY value <> 0, value) - 1 AS INTEGER) AS category_index
FROM v WHERE feature IN (SELECT feature FROM c)
"""


CATEGORY_MAPS_SQL = _category_maps_sql()

#: What the codes of the account table mean; any other code is unknown.
CODE_NAMES = [
    ("sex", 1, "male"), ("sex", 2, "female"),
    ("education", 1, "graduate school"), ("education", 2, "university"), ("education", 3, "high school"), ("education", 4, "other"),
    ("marriage", 1, "married"), ("marriage", 2, "single"), ("marriage", 3, "other"),
]

DEFAULT_BY_GROUP_SQL = f"""
WITH n AS (SELECT CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE 'unknown' END AS sex,
    CASE education WHEN 1 THEN 'graduate school' WHEN 2 THEN 'university' WHEN 3 THEN 'high school' WHEN 4 THEN 'other'
         ELSE 'unknown' END AS education,
    CASE marriage WHEN 1 THEN 'married' WHEN 2 THEN 'single' WHEN 3 THEN 'other' ELSE 'unknown' END AS marriage,
    {LABEL} = 1 AS failed FROM credit_accounts)
SELECT sex, education, marriage, count(*) AS n_accounts, count(*) FILTER (WHERE failed) AS n_defaults,
       count(*) FILTER (WHERE failed) / count(*) AS default_rate FROM n GROUP BY ALL
"""


def credit_default_by_group(spark: SparkSession, tables: str) -> DataFrame:
    """Default rates per sex, education and marital status, by name. Codes are counted before they are looked up."""
    groups = ["sex", "education", "marriage"]
    counts = load(spark, tables, "credit_accounts").groupBy(*groups).agg(
        F.count(F.lit(1)).alias("accounts"), F.count_if(F.col(LABEL) == 1).alias("defaults"))
    names = from_rows(spark, CODE_NAMES, "field string, code int, name string")
    for g in groups:
        named = names.filter(F.col("field") == g).select(F.col("code").alias(g), F.col("name").alias(f"{g}_name"))
        counts = counts.join(named, g, "left")
    return (counts.groupBy(*[F.coalesce(f"{g}_name", F.lit("unknown")).alias(g) for g in groups])
            .agg(F.sum("accounts").alias("n_accounts"), F.sum("defaults").alias("n_defaults"))
            .withColumn("default_rate", F.col("n_defaults") / F.col("n_accounts")))
