"""End-to-end tests for the jobs and the CLI. The malformed exports are synthetic test data."""

import numpy as np
import pytest

from poolpulse.__main__ import main
from poolpulse.operators.labels import GapViolationError
from poolpulse.plans import activity, features, jobs, models
from poolpulse.plans.activity_sql import ACTIVITY
from poolpulse.plans.labels_sql import GAP_VIOLATIONS, LABELLED_USERS
from poolpulse.plans.models_sql import IN_MODEL
from poolpulse.plans.stages import PipelineStages
from poolpulse.sources.csv_exports import read_csv
from tests.helpers import assert_matches_sql, pairwise_auc, run_sql, write_tables
from tests.platforms import make_example_tables


@pytest.fixture
def exports(spark, tmp_path):
    main(
        [
            "export",
            write_tables(tmp_path / "tables", make_example_tables()),
            str(tmp_path / "exports"),
        ]
    )
    return tmp_path / "exports"


def test_written_labels_round_trip_with_source_columns(spark, messy_dir, tmp_path):
    stages = PipelineStages.read(spark, messy_dir)
    with pytest.raises(GapViolationError):
        jobs.write_labels(stages, str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())

    column_types = dict(jobs.write_labels(stages, str(tmp_path)).dtypes)
    column_types |= {
        "pay_note": "string",
        "lb_id": "bigint",
        "lb_updated_at": "timestamp_ntz",
    }
    written_df = read_csv(spark, f"{tmp_path}/labelled.csv", column_types).select(
        *column_types, "pool_title"
    )
    expected_sql = f"""
        SELECT l.*, pay_note, lb_id, lb_updated_at, nullif(title, '') AS pool_title
        FROM ({LABELLED_USERS}) l JOIN ({ACTIVITY}) USING (pay_id) JOIN pools ON id = l.pool_id
        QUALIFY row_number() OVER (PARTITION BY pay_id ORDER BY lb_created_at, lb_id) = 1"""
    assert_matches_sql(written_df, messy_dir, expected_sql)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/violations"), messy_dir, GAP_VIOLATIONS
    )


def test_malformed_timestamp_in_unused_row_fails_run(spark, exports, tmp_path):
    (exports / "pools.csv" / "late.csv").write_text(
        "id,category,title,created_at\n77,gift,,soon\n"
    )
    with pytest.raises(Exception, match="column created_at: soon"):
        main(["run", str(exports), str(tmp_path / "output")])
    assert not (tmp_path / "output").exists()


def test_end_to_end_scores_match_reported_metrics(spark, messy_dir):
    users = models.engagement_end_to_end(spark, messy_dir)
    columns = (
        "user_id, dtime_lb, dtime_pay, pool_users, com_pool_users, tot_spent, churn"
    )
    expected_sql = f"SELECT {columns}, {IN_MODEL} AS in_model FROM ({LABELLED_USERS})"
    assert_matches_sql(
        users.drop("is_test", "score", "prediction"), messy_dir, expected_sql
    )

    users = users.collect()
    test_users = [user for user in users if user.is_test]
    metrics = models.train_and_evaluate(spark, messy_dir).first()
    assert all(user[-3:] == (None, None, None) for user in users if not user.in_model)
    assert (metrics.n_rows, metrics.n_test) == (
        sum(user.in_model for user in users),
        len(test_users),
    )
    assert metrics.tn + metrics.tp == sum(
        user.churn == user.prediction for user in test_users
    )
    assert metrics.auc == pytest.approx(
        pairwise_auc([(user.churn, user.score) for user in test_users])
    )


def test_queries_can_be_listed_and_run_by_name(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "roc_auc: How well each run ranks" in capsys.readouterr().out
    main(["query", "observation_horizon", small_dir, "--output", f"{tmp_path}/extent"])
    assert spark.read.parquet(f"{tmp_path}/extent").count() == 1


def test_cli_options_are_forwarded_to_query(spark, messy_dir, capsys):
    with pytest.raises(GapViolationError):
        main(["query", "gap_violations", messy_dir, "--strict"])
    with pytest.raises(SystemExit):
        main(["query", "roc_auc", messy_dir, "--cohort-bound", "5"])
    assert "roc_auc takes no cohort_bound" in capsys.readouterr().err


def test_build_features_writes_violations_or_raises_in_strict_mode(
    spark, messy_dir, tmp_path
):
    with pytest.raises(GapViolationError, match="payment_gap"):
        features.build_features(spark, messy_dir, output_dir=str(tmp_path), strict=True)
    assert not list(tmp_path.iterdir())
    features.build_features(spark, messy_dir, output_dir=str(tmp_path))
    expected_sql = f"FROM ({GAP_VIOLATIONS}) WHERE rule_name = 'payment_gap'"
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/violations"), messy_dir, expected_sql
    )


def test_build_activity_filters_by_cohort_bound(spark, messy_dir):
    median_user_sql = f"SELECT quantile_disc(DISTINCT user_id, 0.5) FROM ({ACTIVITY})"
    ((bound,),) = run_sql(messy_dir, median_user_sql)[1]
    activity_df = activity.build_activity(spark, messy_dir, cohort_bound=bound)
    assert_matches_sql(
        activity_df, messy_dir, f"FROM ({ACTIVITY}) WHERE user_id < {bound}"
    )


def test_end_to_end_job_meets_holdout_auc_threshold(spark, medium_dir, tmp_path):
    users_df = models.engagement_end_to_end(spark, medium_dir, output_dir=str(tmp_path))
    auc = pairwise_auc(users_df.where("is_test").select("churn", "score").collect())
    roc_pdf = (
        spark.read.parquet(f"{tmp_path}/roc_curve").orderBy("fpr", "tpr").toPandas()
    )
    assert auc >= 0.72 and np.trapezoid(roc_pdf.tpr, roc_pdf.fpr) == pytest.approx(auc)
