"""Incremental updates of stored tables from the payment change log.

Pass `store_dir` to persist the tables between runs. The first run populates them. Rerunning with
the same log is idempotent and completes any interrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolpulse.operators import changes
from poolpulse.plans.label_store import LabelStore
from poolpulse.scratch import create_scratch_folder
from poolpulse.sources.stored_table import StoredTable
from poolpulse.sources.tables import read_table, read_tables


def _open_seeded_payment_store(
    spark: SparkSession, data_dir: str, store_dir: str
) -> StoredTable:
    store = changes.open_payment_store(spark, f"{store_dir}/payments")
    changes.seed_payments(store, read_table(spark, data_dir, "payments"))
    return store


def payments_upsert(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the change log into the stored payments table and return the result.

    Keeps the latest row per id by `updated_at`, breaking ties by the highest `change_id`.
    `merge_action` indicates whether the row was kept, updated or inserted.
    """
    payments = _open_seeded_payment_store(
        spark, data_dir, store_dir or create_scratch_folder(spark, "store")
    )
    return changes.upsert_payments(
        payments, read_table(spark, data_dir, "payment_updates")
    )


def label_refresh(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Apply the change log and return the users whose label was added, removed or changed.

    Labels are initialised from the exported payments, then updated with every change committed
    since the last refresh. Only users with a changed payment are re-aggregated, and only changed
    rows are written to the stored table.
    """
    store_dir = store_dir or create_scratch_folder(spark, "store")
    users, invitations, pools, updates = read_tables(
        spark, data_dir, ["platform_users", "invitations", "pools", "payment_updates"]
    )
    payments = _open_seeded_payment_store(spark, data_dir, store_dir)
    label_store = LabelStore(store_dir, users, payments, invitations, pools)
    changes.upsert_payments(payments, updates)
    return label_store.refresh()
