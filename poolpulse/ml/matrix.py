"""Build the feature matrix from labelled users and assign train/test splits and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.ordered import with_distributed_row_numbers
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import ScratchTable, materialize
from poolpulse.sources.tables import CATEGORIES

# The model's features in order, with their display names for reports.
_NUMERIC_DISPLAY_NAMES = {
    "dtime_lb": "Time between invitations",
    "dtime_pay": "Time between payments",
    "tot_spent": "Amount spent",
    "pool_users": "# of pool IDs",
    "overlap_ratio": "(Common / tot) pool IDs",
    "user_referrals_count": "User referrals count",
    "user_wallet": "User wallet",
}
INDICATORS = {f"pool_category_{category}": category for category in CATEGORIES}
DISPLAY_NAMES = _NUMERIC_DISPLAY_NAMES | {
    feature: f"Category: {category.title()}" for feature, category in INDICATORS.items()
}
NUMERIC_FEATURES = tuple(_NUMERIC_DISPLAY_NAMES)
FEATURES = tuple(DISPLAY_NAMES)

MODEL_ROW_FILTER = (
    "pool_users > 0 AND dtime_pay IS NOT NULL AND abs(user_wallet) < DOUBLE('infinity')"
)

# Forest training tasks read a bootstrap weight and node id per row and tree, which is over 1 kB
# per row for 100 trees.
PARTITION_ROWS = 100_000


def model_matrix(labelled_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `user_id`, `label` and `FEATURES` for users with pool contacts and complete features."""
    numeric_exprs = {feature: f"DOUBLE({feature})" for feature in NUMERIC_FEATURES}
    indicator_exprs = {
        name: f"INT(pool_category <=> '{category}')"
        for name, category in INDICATORS.items()
    }
    return labelled_df.where(MODEL_ROW_FILTER).select(
        "user_id",
        *aliased_columns(label="churn", **numeric_exprs, **indicator_exprs),
        *extra_cols,
    )


def compute_class_balance(labelled_df: DataFrame) -> DataFrame:
    """Count engaged and unengaged users among all labelled users and in the feature matrix."""
    unpivot_sql = """stack(4, 'labelled', 0, n - engaged, n,
                        'labelled', 1, engaged, n,
                        'model', 0, n_model - engaged_model, n_model,
                        'model', 1, engaged_model, n_model) AS (stage, churn, n_users, n_stage)"""
    counts = aliased_columns(
        n="count(*)",
        engaged="count_if(churn = 1)",
        n_model=f"count_if({MODEL_ROW_FILTER})",
        engaged_model=f"count_if(churn = 1 AND {MODEL_ROW_FILTER})",
    )
    return (
        labelled_df.agg(*counts)
        .selectExpr(unpivot_sql)
        .select(
            "stage",
            "churn",
            "n_users",
            *aliased_columns(class_share="try_divide(n_users, n_stage)"),
        )
    )


def one_hot_encode(labelled_df: DataFrame) -> DataFrame:
    """Return one indicator row per user and observed category, indexed in code point order."""
    users_df = materialize(labelled_df.select("user_id", "pool_category"))
    categories_df = users_df.selectExpr("pool_category AS category").dropna().distinct()
    numbered_df = with_distributed_row_numbers(categories_df, [], ["category"], "place")
    category_table = ScratchTable(
        numbered_df.select(
            *aliased_columns(category_index="INT(place - 1)"), "category"
        ),
        n="count(*)",
    )
    n = category_table.measures["n"]
    exploded_df = users_df.select(
        "*",
        *aliased_columns(category_index=f"explode(slice(sequence(0, {n}), 1, {n}))"),
    )
    return skew_join(exploded_df, category_table.rows, "category_index").select(
        "user_id",
        "category_index",
        "category",
        *aliased_columns(indicator="INT(pool_category <=> category)"),
    )


def with_train_test_split(
    df: DataFrame, test_fraction: float = 0.3, seed: int = 0
) -> DataFrame:
    """Add `is_test` from a hash of the user id, so the split is independent of storage and order."""
    uniform_hash_sql = f"shiftrightunsigned(xxhash64({seed}, user_id), 11) / {2**53}D"
    return df.select(
        "*", *aliased_columns(is_test=f"{uniform_hash_sql} < {test_fraction}D")
    )


def with_new_user_flag(df: DataFrame, horizon: Column, days: int = 90) -> DataFrame:
    """Add `is_new`, which flags users who signed up less than `days` before the horizon."""
    return df.withColumn(
        "is_new", F.col("date_in") > horizon - F.expr(f"INTERVAL {days:d} DAYS")
    )


def with_stratified_folds(df: DataFrame, n_folds: int = 5, seed: int = 0) -> DataFrame:
    """Add `fold` by ordering each label's training rows by hash and assigning them round-robin.

    The two labels are assigned in opposite fold order, so their remainders land in different folds.
    Only ids and labels are sorted and materialized; test rows get a null fold.
    """
    hash_order = [F.expr(f"xxhash64('fold', {seed}, user_id)"), "user_id"]
    train_df = df.where("NOT is_test").select("user_id", "label")
    numbered_df = with_distributed_row_numbers(train_df, ["label"], hash_order, "turn")
    fold_sql = f"INT(pmod(IF(label = 0, turn - 1, -turn), {n_folds}))"
    folds_df = numbered_df.select("user_id", *aliased_columns(fold=fold_sql))
    return df.join(folds_df, "user_id", "left").select(*df.columns, "fold")


def repartition_deterministically(df: DataFrame, n_rows: int) -> DataFrame:
    """Materialize the feature matrix with partitioning and row order that depend only on the data.

    MLlib seeds its sampling per partition and samples in row order, so this is required for
    reproducible results across clusters and input files. Small tables get up to eight partitions,
    and large ones get one per `PARTITION_ROWS`.
    """
    n_partitions = max(min(n_rows // 8_000 + 1, 8), -(-n_rows // PARTITION_ROWS))
    return materialize(
        df.repartition(n_partitions, "user_id").sortWithinPartitions("user_id")
    )
