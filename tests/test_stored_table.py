"""Tests for tables that are updated in place."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from poolpulse.operators import changes, summary
from poolpulse.plans.labels_sql import LABELLED_USERS
from poolpulse.plans.maintenance import label_refresh, payments_upsert
from poolpulse.plans.maintenance_sql import CURRENT_PAYMENTS, LABEL_CHANGES
from poolpulse.sources.tables import read_tables
from tests.helpers import assert_matches_sql

SCHEMA = "k bigint, v double"
REBUILT_LABELS_SQL = f"""WITH merged AS ({CURRENT_PAYMENTS})
              FROM (WITH payments AS (FROM merged) {LABELLED_USERS})"""


def test_upserts_are_order_independent_and_idempotent(spark, messy_dir, tmp_path):
    payments, updates = read_tables(spark, messy_dir, ["payments", "payment_updates"])
    store = changes.open_payment_store(spark, str(tmp_path))
    for predicate in ("change_id % 2 = 0", "change_id % 2 = 1", "true"):
        changes.seed_payments(store, payments)
        changes.upsert_payments(store, updates.where(predicate))
    assert_matches_sql(store.read(before=3), messy_dir, CURRENT_PAYMENTS)
    assert_matches_sql(store.read(), messy_dir, CURRENT_PAYMENTS)


@pytest.fixture
def written_paths(monkeypatch):
    """Record the paths passed to DataFrameWriter.parquet during the test."""
    paths = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path, *args, **kwargs):
        paths.append(path)
        original_parquet(writer, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return paths
