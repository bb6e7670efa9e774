"""Tests for streaming restart recovery, idempotent batch replay and late-arriving data."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from poolpulse.operators.activity import filter_dated_pool_payments
from poolpulse.plans import streams_sql
from poolpulse.sources.tables import read_tables, get_table_schema
from poolpulse.streaming import totals
from poolpulse.streaming.activity import ActivityStream
from poolpulse.streaming.bursts import PaymentBurstStream
from poolpulse.streaming.job import read_file_stream, replay_table
from tests.helpers import START_TIME, make_df, write_file

STREAMED_TABLES = ("payments", "invitations", "payment_updates", "scored_cases")
EXPECTED_SQL = {
    "activity": streams_sql.DISTINCT_ACTIVITY,
    "early_payments": streams_sql.EARLY_PAYMENTS,
    "labels": streams_sql.LABELS_OF_DISTINCT_PAYMENTS,
    "daily_totals": streams_sql.DAILY_POOL_TOTALS,
    "bursts": streams_sql.PAYMENT_BURSTS,
    "balances": streams_sql.POOL_BALANCES,
    "monitor": streams_sql.WEEKLY_MODEL_QUALITY,
}


def read_input_stream(spark, base_dir, table):
    (base_dir / table).mkdir(exist_ok=True)
    return read_file_stream(
        spark, str(base_dir / table), get_table_schema(table), files_per_batch=1
    )


def make_payments_df(spark, *rows):
    return make_df(
        spark,
        "payments",
        [(pay_id, 1, pool, "Pool", "paid", 1, day) for pay_id, pool, day in rows],
    )


def test_late_payment_merges_two_bursts(spark, tmp_path):
    job = PaymentBurstStream(
        read_input_stream(spark, tmp_path, "payments"), str(tmp_path / "job")
    )
    after_gap_ts = START_TIME + timedelta(days=21, microseconds=1)
    job.apply(
        filter_dated_pool_payments(
            make_payments_df(spark, (1, 10, 0), (2, 20, 14), (3, 10, after_gap_ts))
        ),
        0,
    )
    assert job.result().count() == 3
    job.apply(filter_dated_pool_payments(make_payments_df(spark, (4, 10, 7))), 1)
    assert sorted(job.result().collect()) == [
        (1, START_TIME, START_TIME + timedelta(14), 3, 2, 3),
        (1, after_gap_ts, after_gap_ts, 1, 1, 1),
    ]


def test_replay_uses_multiple_batches_and_preserves_session_config(
    spark, small_dir, tmp_path
):
    (cases,) = read_tables(spark, small_dir, ["scored_cases"])
    original_conf = spark.conf.getAll
    query = totals.model_monitor(replay_table(cases), str(tmp_path)).start(
        availableNow=True
    )
    query.awaitTermination()
    batch_sizes = [progress["numInputRows"] for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == cases.count()
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.getAll == original_conf


def test_hot_keys_in_later_batches_are_split_across_tasks(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        }
    )
    skewed_row_ids = range(10, 6010)
    batches = [
        {"payments": [(1, 2, 20, "Pool")], "invitations": [(1, 1, 10, 0, 0)]},
        {"payments": [(n, 1, 10, "Pool") for n in skewed_row_ids]},
        {"invitations": [(n, 2, 20, 0, 0) for n in skewed_row_ids]},
    ]
    streams = [
        read_input_stream(spark, tmp_path, table)
        for table in ("payments", "invitations")
    ]
    job = ActivityStream(
        make_df(spark, "platform_users", [(1,), (2,)]), *streams, str(tmp_path / "job")
    )
    for index, batch in enumerate(batches):
        for table, rows in batch.items():
            write_file(tmp_path / table / f"{index}.parquet", table, rows)
        result = job.catch_up()

    expected = [(1, n) for n in skewed_row_ids] + [(n, 1) for n in skewed_row_ids]
    assert sorted(result.select("pay_id", "lb_id").collect()) == expected
    for batch_id in (1, 2):
        # Each join task writes one file.
        files = (tmp_path / "job" / "activity").glob(
            f"{batch_id:010d}-*/rows/*.parquet"
        )
        assert max(pq.read_metadata(file).num_rows for file in files) < 0.4 * len(
            skewed_row_ids
        )
