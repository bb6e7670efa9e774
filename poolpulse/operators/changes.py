"""Apply the payment change log to stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.sieve import sift
from poolpulse.operators.skew import find_hot_keys, first_per_group
from poolpulse.scratch import CompressedScratchTable
from poolpulse.sources.stored_table import StoredTable
from poolpulse.sources.tables import get_table_schema

# Sort keys for a payment's versions, oldest first. Nulls sort first, so a null timestamp is the
# oldest, and the exported row (null change id) precedes changes with the same timestamp.
_VERSION_ORDER = ("updated_at", "change_id")


def open_payment_store(spark: SparkSession, path: str) -> StoredTable:
    """Open the table that stores each payment's current version, change id and merge action."""
    schema = f"{get_table_schema('payments')}, change_id bigint, merge_action string"
    return StoredTable(spark, path, schema, ["id"])


def seed_payments(store: StoredTable, payments: DataFrame) -> None:
    """Load an export into an empty store, one row per id. No-op if the store already has commits."""
    if store.next_version() == 0:
        metadata_columns = aliased_columns(
            change_id="CAST(NULL AS BIGINT)", merge_action="'kept'"
        )
        if duplicate_keys := find_hot_keys(payments, "id", 1):
            duplicate_rows, unique_rows = sift(
                payments, duplicate_keys.rows.select("id")
            )
            payments = unique_rows.unionByName(
                CompressedScratchTable(duplicate_rows.distinct()).rows
            )
        store.commit(0, payments.select("*", *metadata_columns), is_stored=True)


def get_latest_updates(
    store: StoredTable, updates: DataFrame, version: int
) -> DataFrame:
    """Return each payment's latest update, if it is newer than the row stored before `version`.

    `replaced` holds the stored row being overwritten, or null for a new payment.
    """
    latest_updates = first_per_group(
        updates, ["id"], [F.desc_nulls_last(column) for column in _VERSION_ORDER]
    )
    existing_rows = store.lookup(
        updates.select("id"), before=version, few=True
    ).selectExpr("id", "struct(*) AS replaced")
    is_newer = f"struct({', '.join(_VERSION_ORDER)}) > struct({', '.join(f'replaced.{c}' for c in _VERSION_ORDER)})"
    action = "IF(replaced.merge_action IN ('kept', 'updated'), 'updated', 'inserted')"
    return (
        latest_updates.join(existing_rows, "id", "left")
        .where(f"replaced IS NULL OR {is_newer}")
        .select("*", *aliased_columns(merge_action=action))
    )


def upsert_payments(store: StoredTable, updates: DataFrame) -> DataFrame:
    """Idempotently upsert updates into the store and return its resulting contents."""
    version = store.next_version()
    store.commit(version, get_latest_updates(store, updates, version))
    return store.read()


def find_affected_users(store: StoredTable, start_version: int) -> DataFrame:
    """Return the current and previous user ids of payments changed in or after `start_version`."""
    changed_keys = store.changed_keys(start_version)
    current_rows, previous_rows = (
        store.lookup(changed_keys, before, few=True) for before in (None, start_version)
    )
    return current_rows.unionByName(previous_rows).select("user_id").distinct()


def refresh_labels(
    store: StoredTable,
    recomputed_labels: DataFrame,
    version: int | None = None,
    user_ids: DataFrame | None = None,
) -> DataFrame:
    """Write only the differences between `recomputed_labels` and the stored labels for `user_ids`.

    All users are compared if `user_ids` is None. Changes are committed as the next version, or
    overwrite `version` if given. Returns the users who were added, removed or relabelled.
    """
    version = store.next_version() if version is None else version
    existing_rows = (
        store.read(version) if user_ids is None else store.lookup(user_ids, version)
    )
    store.sync(version, recomputed_labels, replaced=existing_rows)
    changed_keys = store.changed_keys(version)
    old_labels = store.lookup(changed_keys, version).selectExpr(
        "user_id", "churn AS old_churn"
    )
    new_labels = store.lookup(changed_keys).selectExpr("user_id", "churn AS new_churn")
    change_kind = """CASE WHEN old_churn IS NULL THEN 'added'
                   WHEN new_churn IS NULL THEN 'removed' ELSE 'relabelled' END"""
    return (
        old_labels.join(new_labels, "user_id", "full")
        .where("NOT old_churn <=> new_churn")
        .select(
            "user_id",
            *aliased_columns(change_kind=change_kind),
            "old_churn",
            "new_churn",
        )
    )
