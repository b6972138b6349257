"""Credit accounts through LIBSVM files."""

from tablekit.plans.credit import CREDIT_FEATURES, LABEL
from tablekit.plans.training_files import TRAINING_EXPORT_SQL, credit_training_export

from .oracle import assert_same


def test_export_of_the_tables(spark, tables, odd_tables):
    for folder in (tables, odd_tables):
        assert_same(credit_training_export(spark, folder), folder, TRAINING_EXPORT_SQL)


def test_odd_accounts(spark, tmp_path):
    # Made-up accounts: all zeros, extreme numbers, missing and non-finite ones, a repeated row.
    values = {1: [0.0] * 23, 2: [-0.0, 1e-320, 0.1 + 0.2, 1.7e308, -5.0] + [0.0] * 18, 3: [None] + [1.0] * 22,
              4: [1.0] * 22 + [float("nan")], 5: [float("-inf")] + [1.0] * 22}
    rows = [(i, *v, i % 2) for i, v in values.items()]
    schema = f"account_id long, {', '.join(f'{c} double' for c in CREDIT_FEATURES)}, {LABEL} int"
    spark.createDataFrame(rows + rows[1:2], schema).write.parquet(str(tmp_path / "credit_accounts.parquet"))
    found = sorted((r.label, r.features) for r in credit_training_export(spark, str(tmp_path)).collect())
    assert found == [(0.0, values[2]), (0.0, values[2]), (1.0, values[1])]
