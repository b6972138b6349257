"""Models trained once and used on people and accounts they have not seen."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.functions.text import ws_trim
from tablekit.operators.evaluate import load_pipeline, save_pipeline, split
from tablekit.operators.models import fit_logistic
from tablekit.plans.credit import CREDIT_FEATURES, LABEL
from tablekit.session import fresh_dir, reliable_checkpoint
from tablekit.sources.files import write_predictions
from tablekit.sources.tables import load
from tablekit.streaming.runner import read_stream, run_available


def usable_accounts(accounts: DataFrame) -> DataFrame:
    """Accounts, of a table or a stream, with all features."""
    return accounts.na.drop(subset=CREDIT_FEATURES)


def fit_default_model(accounts: DataFrame, path: str) -> None:
    """Train a logistic model of next month's default and save it at ``path`` in place of any earlier one."""
    rows = usable_accounts(accounts).withColumn("label", F.col(LABEL).cast("double")).filter("label is not null")
    stages = [VectorAssembler(inputCols=CREDIT_FEATURES, outputCol="features"), fit_logistic()]
    save_pipeline(Pipeline(stages=stages).fit(rows), path)


def default_probability(accounts: DataFrame, model) -> DataFrame:
    """``account_id, probability`` of default, for a table or a stream."""
    scored = model.transform(usable_accounts(accounts).select("account_id", *CREDIT_FEATURES))
    return scored.select("account_id", vector_to_array("probability")[1].alias("probability"))


def score_arrivals(spark: SparkSession, arrivals: str, schema, model_path: str, target: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Score the accounts in the files that have arrived since the last call, and return all scores so far.

    The checkpoint remembers which files are done, and the target lists only files of finished batches, so
    a stop at any point neither loses nor repeats an account. The model is loaded anew with each call.
    """
    stream = read_stream(spark, arrivals, schema, max_files_per_trigger)
    scores = default_probability(stream, load_pipeline(model_path))
    run_available(scores.writeStream.format("parquet").option("path", target), checkpoint)
    return spark.read.schema("account_id long, probability double").parquet(target)


def credit_stream_scoring(spark: SparkSession, tables: str) -> DataFrame:
    """Held-out accounts scored as they arrive, beside the scores that they get all at once."""
    accounts = load(spark, tables, "credit_accounts")
    train, rest = split(accounts, "account_id", 70)
    model, arrivals = fresh_dir(spark, "credit_model"), fresh_dir(spark, "credit_arrivals")
    fit_default_model(train, model)
    rest.write.parquet(arrivals)
    scores = score_arrivals(spark, arrivals, rest.schema, model, fresh_dir(spark, "credit_scores"), fresh_dir(spark, "credit_scores_ck"))
    at_once = default_probability(rest, load_pipeline(model)).withColumnRenamed("probability", "batch_probability")
    return scores.join(at_once, "account_id").select(
        "account_id", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"), "batch_probability")


NUMBERS = ["age", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
CATEGORIES = ["workclass", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]


def census_answers(people: DataFrame) -> DataFrame:
    """One row per person with a known income label: numbers as doubles, categories trimmed and null where unknown."""
    known = lambda c: F.when(~ws_trim(F.col(c)).isin("", "?", "unknown"), ws_trim(F.col(c))).alias(c)
    label = F.regexp_replace(ws_trim(F.col("label")), "\\.\\z", "").alias("label")
    return people.dropDuplicates(["person_id"]).select(
        "person_id", label, *[F.col(c).cast("double").alias(c) for c in NUMBERS], *[known(c) for c in CATEGORIES]).filter(
        F.col("label").isin("<=50K", ">50K"))


def income_model() -> Pipeline:
    """Logistic regression over numbers and categories.

    Missing numbers become the mean of the training rows. Each category of those rows gets an
    indicator, and one more stands for all that is unknown: missing values and those that the training rows lack.
    """
    index, shown = [f"{c}_index" for c in CATEGORIES], [f"{c}_is" for c in CATEGORIES]
    return Pipeline(stages=[
        Imputer(inputCols=NUMBERS, outputCols=[f"{c}_known" for c in NUMBERS], strategy="mean"),
        StringIndexer(inputCols=CATEGORIES, outputCols=index, handleInvalid="keep"),
        OneHotEncoder(inputCols=index, outputCols=shown, dropLast=False),
        VectorAssembler(inputCols=[f"{c}_known" for c in NUMBERS] + shown, outputCol="features"),
        fit_logistic(reg=0.001, labelCol="high")])


def census_income_classifier(spark: SparkSession, tables: str) -> DataFrame:
    """Who of the held-out people earns over 50K. Writes the predicted labels as CSV and reports the test error."""
    answers = reliable_checkpoint(census_answers(load(spark, tables, "census_people")))
    train, test = split(answers.withColumn("high", (F.col("label") == ">50K").cast("double")), "person_id", 70)
    high = vector_to_array("probability")[1]
    scored = reliable_checkpoint(income_model().fit(train).transform(test).select(
        "person_id", "label", high.alias("probability"), F.when(high > 0.5, ">50K").otherwise("<=50K").alias("predicted_label")))
    write_predictions(scored, "person_id", "predicted_label", fresh_dir(spark, "income_labels"))
    scored.agg(F.count("*").alias("n"), F.avg((F.col("label") != F.col("predicted_label")).cast("double")).alias("test_error")).write.parquet(
        fresh_dir(spark, "income_error"))
    return scored
