"""Tests that the label history matches labels computed from month-end snapshots."""

from datetime import date

import pytest

from poolpulse.operators.history import build_label_periods
from poolpulse.plans import labels, labels_sql
from poolpulse.plans.stages import PipelineStages
from poolpulse.sources.tables import EXPORTED_TABLES, read_tables
from tests.helpers import assert_matches_sql, make_df, write_tables


@pytest.mark.parametrize("month_start", ["2022-03-01", "2023-08-01"])
def test_history_matches_point_in_time_labels(spark, messy_dir, month_start):
    users_df, payments_df, invitations_df, pools_df = read_tables(
        spark, messy_dir, EXPORTED_TABLES
    )
    as_of_filter = f"created_at < TIMESTAMP_NTZ '{month_start}'"
    snapshot = PipelineStages(
        users_df,
        payments_df.where(as_of_filter),
        invitations_df.where(as_of_filter),
        pools_df,
    )
    expected = {
        row.user_id: "violation"
        for row in snapshot.histories.where("n_rows > 0").collect()
    }
    expected |= {
        row.user_id: ("unengaged", "engaged")[row.churn]
        for row in snapshot.judged.collect()
    }

    active_periods_df = build_label_periods(
        users_df, payments_df, invitations_df, pools_df
    ).where(
        f"from_month < '{month_start}' AND (to_month < '{month_start}') IS NOT TRUE"
    )
    assert sorted(
        active_periods_df.select("user_id", "label_state").collect()
    ) == sorted(expected.items())
    assert len(set(expected.values())) == 3


def test_late_invitation_matches_earlier_payment_and_resolves_violation(spark):
    payments = [(1, 10, 40), (2, 20, 40), (3, 30, 5)]
    periods_df = build_label_periods(
        make_df(spark, "platform_users", [(1, -60)]),
        make_df(
            spark,
            "payments",
            [
                (pay_id, 1, pool_id, "Pool", "paid", 1, day)
                for pay_id, pool_id, day in payments
            ],
        ),
        make_df(spark, "invitations", [(1, 1, 10, 0), (2, 1, 20, 70), (3, 1, 30, 160)]),
        make_df(spark, "pools", [(10,), (20,), (30,)]),
    )
    assert sorted(periods_df.collect()) == [
        (1, date(2020, 2, 1), date(2020, 3, 1), "unengaged", 1, 0),
        (1, date(2020, 3, 1), date(2020, 6, 1), "violation", 2, 100 / 30),
        (1, date(2020, 6, 1), None, "engaged", 3, 65 / 30),
    ]


def test_each_run_overwrites_stored_history(spark, medium_dir, tmp_path):
    for data_dir in (medium_dir, write_tables(tmp_path / "empty", {})):
        labels.engagement_history(spark, data_dir, output_dir=str(tmp_path))
        stored_df = spark.read.parquet(f"{tmp_path}/engagement_history")
        assert_matches_sql(stored_df, data_dir, labels_sql.LABEL_PERIODS)
