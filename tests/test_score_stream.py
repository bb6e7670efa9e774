"""Check that stored scores after each micro-batch match a batch run on all payments so far."""

import pyarrow.parquet as pq
import pytest

from poolpulse.ml.forest import Forest
from poolpulse.plans import jobs, models_sql, streams_sql
from poolpulse.plans.stages import PipelineStages
from poolpulse.sources.tables import EXPORTED_TABLES, read_tables, get_table_schema
from poolpulse.streaming.job import read_file_stream
from poolpulse.streaming.scores import EngagementScoreStream
from tests import platforms
from tests.helpers import assert_matches_sql, make_df, write_file, write_tables


@pytest.fixture(scope="module")
def state_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("scores"))


@pytest.fixture(scope="module")
def model_path(spark, medium_dir, state_dir):
    return jobs.get_or_fit_model(PipelineStages.read(spark, medium_dir), state_dir)


def make_job(spark, data_dir, model_path, base_dir):
    users, _, invitations, pools = read_tables(spark, data_dir, EXPORTED_TABLES)
    (base_dir / "inbox").mkdir(exist_ok=True)
    payments = read_file_stream(
        spark, f"{base_dir}/inbox", get_table_schema("payments"), files_per_batch=1
    )
    return EngagementScoreStream(
        users, payments, invitations, pools, model_path, f"{base_dir}/job"
    )


def test_recovers_from_crash_before_checkpoint_commit(
    spark, messy_dir, model_path, tmp_path
):
    payments = platforms.make_dirty_tables()["payments"]
    for batch_id in (0, 1):
        job = make_job(spark, messy_dir, model_path, tmp_path)
        rows = payments[batch_id::2] + payments[: 40 * batch_id]
        write_file(tmp_path / "inbox" / f"{batch_id}.parquet", "payments", rows)
        result = job.catch_up()
        for commit_file in (tmp_path / "job" / "checkpoint" / "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()
    features = result.drop("score", "prediction")
    expected_sql = (
        f"SELECT * EXCLUDE (label) FROM ({streams_sql.MATRIX_OF_DISTINCT_PAYMENTS})"
    )
    assert_matches_sql(features, messy_dir, expected_sql)
    assert sorted(result.collect()) == sorted(
        Forest.load(model_path).score(features).collect()
    )


def test_payment_updates_inserts_and_deletes_other_users_scores(
    spark, model_path, tmp_path
):
    # Users 1 and 2 share a sign-in time. Only user 7 starts with two paid invitations.
    invitations = [
        (1, 10, 0, 1),
        (1, 30, 5, 90),
        (2, 20, 0, 1),
        (3, 20, 0, 1),
        (4, 10, 0, 1),
    ]
    invitations += [(5, 40, 0, 1), (7, 40, 0, 1), (7, 50, 1, 1)]
    tables = {
        "platform_users": [(user, 0, max(user, 2), 0, 0.0) for user in range(1, 8)],
        "invitations": [(n, *invitation) for n, invitation in enumerate(invitations)],
        "pools": [(pool, "gift") for pool in range(10, 60, 10)],
        "payments": [],
    }
    job = make_job(
        spark, write_tables(tmp_path / "static", tables), model_path, tmp_path
    )
    steps = [
        (
            [(2, 20, 9), (3, 20, 9), (4, 10, 9), (5, 40, 9), (7, 40, 9), (7, 50, 20)],
            {2, 3, 5, 7},
        ),
        ([(1, 10, 9)], {1, 2, 4}),
        ([(1, 30, 9)], {1, 2, 3, 4, 5}),
        ([(99, 10, 9)], set()),
    ]
    for batch_id, (payments, expected_rewritten_ids) in enumerate(steps):
        batch = [
            (user + pool, user, pool, "Pool", "paid", 1, day)
            for user, pool, day in payments
        ]
        job.apply(make_df(spark, "payments", batch), batch_id)
        tables["payments"] += batch
        assert_matches_sql(
            job.result().drop("score", "prediction"),
            write_tables(tmp_path / f"after-{batch_id}", tables),
            f"SELECT * EXCLUDE (label) FROM ({models_sql.MODEL_MATRIX})",
        )
        (output_dir,) = (tmp_path / "job" / "scores").glob(f"{batch_id:010d}-*/rows")
        assert (
            set(pq.read_table(output_dir)["user_id"].to_pylist())
            == expected_rewritten_ids
        )
