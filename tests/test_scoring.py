"""Laws of the scoring jobs: stream equals batch through restarts; unknown categories; better than the commoner label."""

from pyspark.sql import functions as F

from tablekit.operators.evaluate import load_pipeline, split
from tablekit.plans import scoring
from tablekit.sources.tables import load


def test_stream_scores_equal_batch_scores(spark, tables):
    rows = scoring.credit_stream_scoring(spark, tables).collect()
    rest = split(load(spark, tables, "credit_accounts"), "account_id", 70)[1]
    labels = {r.account_id: r.default_payment_next_month for r in scoring.usable_accounts(rest).collect()}
    assert sorted(r.account_id for r in rows) == sorted(labels)
    assert all(r.probability == r.batch_probability and r.prediction == (r.probability > 0.5) for r in rows)
    common = max(sum(labels.values()), len(labels) - sum(labels.values())) / len(labels)
    assert sum(r.prediction == labels[r.account_id] for r in rows) / len(rows) > common


def test_scoring_goes_on_after_a_stop(spark, tables, tmp_path):
    accounts = load(spark, tables, "credit_accounts")
    train, rest = split(accounts, "account_id", 70)
    model, arrivals, target, checkpoint = (str(tmp_path / n) for n in ("model", "arrivals", "scores", "checkpoint"))
    scoring.fit_default_model(train.limit(500), model)
    scoring.fit_default_model(train, model)  # takes the place of the first one
    part = F.pmod(F.xxhash64("account_id"), F.lit(3))
    seen = []
    for k in range(3):
        rest.filter(part == k).repartition(2).write.mode("append").parquet(arrivals)
        scores = scoring.score_arrivals(spark, arrivals, rest.schema, model, target, checkpoint, max_files_per_trigger=1)
        seen.append(scores.count())
    scores = scoring.score_arrivals(spark, arrivals, rest.schema, model, target, checkpoint)
    want = scoring.default_probability(rest, load_pipeline(model))
    assert seen[0] < seen[1] < seen[2] == scores.count() == want.count()
    assert sorted(map(tuple, scores.collect())) == sorted(map(tuple, want.collect()))


def test_income_beats_the_commoner_label(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        rows = scoring.census_income_classifier(spark, folder).collect()
        test = split(scoring.census_answers(load(spark, folder, "census_people")), "person_id", 70)[1]
        assert sorted(map(str, (r.person_id for r in rows))) == sorted(str(r.person_id) for r in test.collect())
        high = sum(r.label == ">50K" for r in rows)
        assert len(rows) < 1000 or sum(r.label == r.predicted_label for r in rows) > max(high, len(rows) - high)
        assert all(r.predicted_label == (">50K" if r.probability > 0.5 else "<=50K") for r in rows)


def test_unknown_categories_are_one(spark, tables):
    answers = scoring.census_answers(load(spark, tables, "census_people")).withColumn("high", (F.col("label") == ">50K").cast("double"))
    model = scoring.income_model().fit(answers)
    person = answers.filter("workclass is not null and occupation is not null").limit(1)
    columns = person.columns
    # Made-up answers that the training rows lack.
    variants = [person.withColumn("occupation", F.lit(v).cast("string")).select(*columns) for v in (None, "Astronaut", "Ärztin")]
    table = variants[0].union(variants[1]).union(variants[2])
    assert len({str(r.probability) for r in model.transform(table).collect()}) == 1
    raw = spark.createDataFrame([(i, v, " >50K.") for i, v in enumerate([None, "", " ?", " x "])], "person_id long, v string, label string")
    shaped = raw.select("person_id", "label", *[F.lit(None).cast("int").alias(c) for c in scoring.NUMBERS],
                        *[F.col("v").alias(c) for c in scoring.CATEGORIES])
    assert {r.workclass for r in scoring.census_answers(shaped).collect()} == {None, "x"}
