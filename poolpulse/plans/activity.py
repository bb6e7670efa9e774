"""Queries that ingest the exports and build the activity table used by all features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poolpulse.operators import activity, features, network
from poolpulse.operators.ordered import with_skew_aware_row_numbers
from poolpulse.operators.skew import ensure_min_partitions
from poolpulse.plans import jobs
from poolpulse.scratch import materialize, create_scratch_folder
from poolpulse.session import run_concurrently
from poolpulse.sources import payment_lines
from poolpulse.sources.csv_exports import export_tables, read_exports, write_csv
from poolpulse.sources.tables import (
    ACTIVITY_TABLES,
    EXPORTED_TABLES,
    read_table,
    read_tables,
)


def build_activity(
    spark: SparkSession, data_dir: str, cohort_bound: int | None = None
) -> DataFrame:
    """Build the activity table, the shared input to all features, from CSV exports.

    The three tables are exported and read back by column name. Each row joins a valid pool payment
    to its payer and one matching invitation, so duplicate join keys cause fan-out.
    """
    export_dir = create_scratch_folder(spark, "exports")
    export_tables(spark, data_dir, ACTIVITY_TABLES, export_dir)
    exports = read_exports(spark, export_dir, ACTIVITY_TABLES)
    return activity.join_activity(*activity.filter_cohort(*exports, cohort_bound))


def load_payment_export(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Parse raw export lines into typed payments, tolerating malformed lines by default.

    Returns one row per valid line, with timestamps in UTC. Rejected lines go to a quarantine table,
    or fail the load if `strict` is set.
    """
    lines = read_table(spark, data_dir, "payment_lines")
    output_dir = output_dir or create_scratch_folder(spark, "payment-load")
    return payment_lines.load_lines(lines, output_dir, strict=strict)


def payment_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that fail validation so they can be fixed upstream.

    Each row has the raw text of one line and its first error: `quoting`, `field_count` or the name
    of the invalid field.
    """
    _, rejected = payment_lines.split_valid_and_rejected(
        read_table(spark, data_dir, "payment_lines")
    )
    return rejected


def infer_export_types(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Infer the column types of the CSV exports from their raw text.

    Returns one row per export and column with the inferred type, value counts by type, and numeric
    min and max. The exports are the four tables and the well-formed records in `payment_lines`.
    Each overwrites `<output_dir>/<export>` as a table with the inferred schema.
    """
    exports = dict(zip(EXPORTED_TABLES, read_tables(spark, data_dir, EXPORTED_TABLES)))
    exports["payment_lines"] = payment_lines.extract_raw_fields(
        read_table(spark, data_dir, "payment_lines")
    )
    export_dir = create_scratch_folder(spark, "exports")

    def write_export(name: str) -> None:
        write_csv(
            ensure_min_partitions(exports[name]),
            f"{export_dir}/{name}.csv",
            row_numbers=True,
        )

    run_concurrently(spark, write_export, exports)
    output_dir = output_dir or create_scratch_folder(spark, "typed")
    return jobs.load_with_inferred_schema(spark, export_dir, list(exports), output_dir)


def user_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid pool payments before the join with invitations.

    There is one row per payment record of a known user. `n_invitations` is the number of activity
    rows it will produce, so 0 means that the join drops it.
    """
    tables = read_tables(spark, data_dir, ACTIVITY_TABLES)
    return activity.payments_with_invitation_counts(*tables).select(
        "pay_id",
        "user_id",
        "pool_id",
        "pay_status",
        "pay_amount",
        "pay_created_at",
        "user_created_at",
        "n_invitations",
    )


def user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's activity rows chronologically, for tracing a customer's history.

    `payment_rank` orders by payment time and `invitation_rank` by invitation time. Both start at 1
    and have no ties. Null payment timestamps sort last.
    """
    tables = read_tables(spark, data_dir, ACTIVITY_TABLES)
    return activity.build_timeline(activity.join_activity(*tables))


def pool_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the edge list of the user-pool graph.

    Returns one row per pool and member, with the pool's member count. A member is a user who was
    invited to the pool and paid into it.
    """
    memberships = materialize(
        activity.build_memberships(*read_tables(spark, data_dir, ACTIVITY_TABLES))
    )
    return network.with_pool_size(memberships).select("pool_id", "user_id", "pool_size")


def observation_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity counts and the horizon (the end of the observation window).

    Returns a single row. Only invitations with a matching payment affect the horizon.
    """
    return activity.compute_activity_stats(
        *read_tables(spark, data_dir, ACTIVITY_TABLES)
    )


def distinct_invitations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate paid invitations by user and timestamp.

    Returns one row per user and timestamp, numbered from 1 for each user. When invitations share a
    timestamp, the one whose pool was paid first is kept.
    """
    paid_invitations = activity.get_paid_invitations(
        *read_tables(spark, data_dir, ACTIVITY_TABLES)
    )
    deduplicated = features.deduplicate_invitations(paid_invitations).drop(
        "lb_updated_at"
    )
    return with_skew_aware_row_numbers(
        deduplicated, "user_id", {"invitation_no": ["lb_created_at"]}
    ).select("user_id", "invitation_no", "lb_created_at", "pool_id", "lb_id")
