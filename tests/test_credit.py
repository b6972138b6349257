import pytest
from pyspark.sql import functions as F

from tablekit.plans import credit as C
from tests.oracle import assert_same


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_roc_and_auc_match_sql(spark, which, request):
    t = request.getfixturevalue(which)
    assert_same(C.credit_score_roc(spark, t), t, C.SCORE_ROC_SQL)
    assert_same(C.credit_score_auc(spark, t), t, C.SCORE_AUC_SQL)


@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_category_maps_match_sql(spark, which, request):
    t = request.getfixturevalue(which)
    assert_same(C.credit_category_maps(spark, t), t, C.CATEGORY_MAPS_SQL)


def test_category_maps_match_distinct_values(spark, tables):
    got = C.credit_category_maps(spark, tables).collect()
    data = C.complete_accounts(spark, tables)
    for f in {r["feature"] for r in got}:
        vals = sorted(r[0] for r in data.select(F.col(f).cast("double")).distinct().collect())
        assert len(vals) <= 8
        want = ([0.0] if 0.0 in vals else []) + [v for v in vals if v != 0.0]
        mine = [r["value"] for r in sorted((r for r in got if r["feature"] == f), key=lambda r: r["category_index"])]
        assert mine == want


def test_models_beat_majority(spark, tables):
    rows = C.credit_default_comparison(spark, tables).collect()
    test = C._split(C.complete_accounts(spark, tables))[1]
    minority = test.agg(F.least(F.avg("label"), 1 - F.avg("label"))).first()[0]
    assert {r["model"] for r in rows} == {"logistic", "tree", "forest", "gbt"}
    for r in rows:
        assert r["test_error"] <= minority


def test_tuning_outputs_cover_test_rows(spark, tables):
    out = C.credit_default_tuning(spark, tables)
    test = C._split(C.complete_accounts(spark, tables))[1]
    assert out.count() == test.count()
    hold = C.credit_holdout_tuning(spark, tables)
    assert hold.count() == test.count()


def test_introspection(spark, tables):
    hist = C.logistic_objective_history(spark, tables).orderBy("iteration").collect()
    assert hist[-1]["objective"] <= hist[0]["objective"] and len(hist) <= 11
    assert C.tree_model_report(spark, tables).count() > 1
    params = C.model_param_listing(spark, tables)
    assert params.filter(F.col("param") == "maxIter").filter(F.col("value") == "10").count() == 1
