"""Tests for features and labels against hand-computed values."""

from dataclasses import replace

import pytest

from poolpulse.operators.activity import filter_cohort
from poolpulse.operators.labels import (
    GapViolationError,
    Thresholds,
    require_no_violations,
)
from poolpulse.plans import activity_sql, labels_sql
from poolpulse.plans.stages import LABELLED_COLUMNS, PipelineStages
from poolpulse.sources.tables import COLUMN_TYPES, EXPORTED_TABLES
from tests.helpers import assert_matches_sql, assert_same_rows, make_df
from tests.platforms import make_example_tables


def build_stages(spark, tables, **options):
    *user_keyed_dfs, pools_df = (
        make_df(spark, table, tables[table]) for table in EXPORTED_TABLES
    )
    return PipelineStages(*filter_cohort(*user_keyed_dfs, 100), pools_df, **options)


def make_modified_example(table, ids, column, value):
    """Return the example tables with `column` set to `value` for the given row ids of `table`."""
    tables = make_example_tables()
    column_index = list(COLUMN_TYPES[table]).index(column)
    tables[table] = [
        (*row[:column_index], value, *row[column_index + 1 :]) if row[0] in ids else row
        for row in tables[table]
    ]
    return tables


def collect_user_ids(df):
    return sorted(row.user_id for row in df.select("user_id").collect())


@pytest.fixture(scope="module")
def example(spark):
    return build_stages(spark, make_example_tables())


def test_features_and_labels(example):
    labelled_df = replace(example, one_per_sign_in=False).labelled.select(
        *(
            "user_id",
            "dtime_lb",
            "dtime_pay",
            "pool_users",
            "com_pool_users",
            "tot_spent",
        ),
        *("max_tseries", "freq_churn", "churn", "pool_category"),
    )
    expected = [
        (1, 0.5, 0.5, 5, 1, 30, 2, 1, 1, "gift"),
        (2, 2, 2, 5, 1, 20, 0.2, 0, 0, "gift"),
        (3, 3, 0, 3, 0, 20, 2, 0.5, 1, "gift"),
        (4, 2, 0, 0, 0, 25, 0, 0, 0, "sport"),
        (5, 1, 0, 2, 0, 8, 0, 0, 0, "trip"),
        (7, 1, 1, 4, 0, 18, 4, 0.25, 0, None),
        (8, 1, 1, 1, 0, 10, 2, 0.5, 1, None),
    ]
    assert_same_rows(labelled_df.collect(), expected)


def test_each_stage_retains_expected_rows(example):
    assert example.featured.count() == 16
    assert collect_user_ids(example.labelled) == [1, 2, 3, 4, 7, 8]
    assert collect_user_ids(example.model_rows) == [1, 2, 3, 7, 8]
    require_no_violations(example.violations)


def make_tables_with_repeat_invitation():
    tables = make_example_tables()
    tables["invitations"].append((14, 1, 10, 1, 2))
    return tables


@pytest.mark.parametrize(
    ("tables", "user", "rule"),
    [
        (make_modified_example("payments", [8], "created_at", 6), 2, "payment_gap"),
        (make_tables_with_repeat_invitation(), 1, "payment_gap"),
        (make_modified_example("platform_users", [2], "created_at", 6), 2, "span"),
    ],
)
def test_users_with_violations_are_excluded_or_fail_strict_validation(
    spark, tables, user, rule
):
    stages = build_stages(spark, tables)
    assert stages.violations.collect() == [(user, rule, 0.0)]
    assert user not in collect_user_ids(stages.judged)
    with pytest.raises(GapViolationError, match=f"User {user} breaks rule '{rule}'"):
        require_no_violations(stages.violations)


def test_simultaneous_invitations_count_once(spark):
    stages = build_stages(
        spark, make_modified_example("invitations", [2], "created_at", 0)
    )
    user = stages.labelled.where("user_id = 1").first()
    assert (user.dtime_lb, user.dtime_pay, user.pool_users) == (4, 0, 3)


def test_frequency_is_null_when_total_spend_is_zero(spark):
    stages = build_stages(
        spark, make_modified_example("payments", [9, 10, 11], "amount", 0)
    )
    user = stages.kept.where("user_id = 3").first()
    assert (user.num_trans, user.freq_churn, user.churn) == (None, None, 0)


def test_span_of_exactly_one_month_is_labelled_unengaged(spark):
    stages = build_stages(
        spark, make_modified_example("platform_users", [3], "created_at", 30)
    )
    user = stages.judged.where("user_id = 3").first()
    assert (user.max_tseries, user.churn) == (1, 0)


def test_null_sign_ins_are_deduplicated_as_one_value(spark):
    stages = build_stages(
        spark, make_modified_example("platform_users", [7, 8], "last_sign_in_at", None)
    )
    assert collect_user_ids(stages.kept) == [1, 2, 3, 4, 7]


def test_thresholds_are_configurable(example):
    labelled_df = replace(
        example, thresholds=Thresholds(min_frequency=0.2, min_span=2.0)
    ).judged
    assert collect_user_ids(labelled_df.where("churn = 1")) == [7]


@pytest.mark.parametrize("bound", ["100", 99.5, True])
def test_cohort_bound_must_be_an_integer(example, bound):
    with pytest.raises(TypeError, match="integer"):
        filter_cohort(example.users, example.payments, example.invitations, bound)


@pytest.mark.parametrize("slice_rows", [4, 15])
def test_splitting_skewed_users_preserves_results(spark, messy_dir, slice_rows):
    stages = PipelineStages.read(spark, messy_dir, slice_rows=slice_rows)
    labelled_df = stages.labelled.select(*LABELLED_COLUMNS)
    assert_matches_sql(labelled_df, messy_dir, labels_sql.LABELLED_USERS)
    members_sql = f"SELECT user_id, pool_id FROM ({activity_sql.POOL_MEMBERSHIP})"
    assert_matches_sql(stages.members, messy_dir, members_sql)


def test_histories_avoid_payment_invitation_join_explosion(spark, example):
    n = 200_000
    timestamp_expr = "TIMESTAMP_NTZ '2020-01-02' + id * INTERVAL 1 MINUTE"
    events_df = spark.range(n).selectExpr(
        "id", "1L AS user_id", f"{timestamp_expr} AS created_at"
    )
    payments_df = events_df.selectExpr(
        "*",
        "10L AS receiver_id",
        "'Pool' AS receiver_type",
        "'paid' AS status",
        "1.00 AS amount",
    )
    invitations_df = events_df.selectExpr(
        "*", "10L AS pool_id", "created_at AS updated_at"
    )
    (user,) = replace(
        example, payments=payments_df, invitations=invitations_df
    ).histories.collect()
    assert user.n_rows == user.lifetime_spent == n * n
    assert (user.second_invited_at - user.first_invited_at).total_seconds() == 60
    assert user.first_pay_id == user.second_pay_id == 0
