"""Bounded-error estimates from mergeable sketches, for metrics too expensive to compute exactly."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.operators.activity import (
    filter_dated_pool_payments,
    filter_pool_payments,
)
from poolpulse.operators.skew import skew_join
from poolpulse.scratch import materialize

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def estimate_network_reach(members: DataFrame, precision: int = 13) -> DataFrame:
    """Estimate each user's distinct co-member count from one HyperLogLog sketch per pool.

    Reach is bounded by the largest pool's size and the sum of all sizes. If the bounds are within
    4%, as for most members of a very large pool, their midpoint is used and no sketch is shuffled.
    Otherwise the sketches are merged and corrected for the largest pool's known error, which would
    bias the estimates of all its members. The standard error is below 1.04 / sqrt(2 ** precision),
    or 1.15% by default.
    """
    pool_sketches = materialize(
        members.groupBy("pool_id")
        .agg(
            *aliased_columns(
                size="count(*)", sketch=f"hll_sketch_agg(user_id, {precision})"
            )
        )
        .select("*", *aliased_columns(correction="size / hll_sketch_estimate(sketch)"))
    )
    user_bounds = (
        skew_join(members, pool_sketches.drop("sketch"), "pool_id")
        .groupBy("user_id")
        .agg(
            *aliased_columns(
                n_pools="count(*)",
                at_least="max(size) - 1",
                at_most="sum(size - 1)",
                # The fractional term only breaks ties between pools of equal size.
                correction="max_by(correction, size + correction / 2)",
            )
        )
    )
    user_bounds = materialize(user_bounds)
    users_to_estimate = user_bounds.where("at_most > 1.04D * at_least").select(
        "user_id"
    )
    union_estimates = (
        skew_join(
            skew_join(members, users_to_estimate, "user_id", "semi"),
            pool_sketches,
            "pool_id",
        )
        .groupBy("user_id")
        .agg(*aliased_columns(estimate="hll_sketch_estimate(hll_union_agg(sketch))"))
    )
    estimated_reach = "coalesce(estimate * correction - 1, (at_least + at_most) / 2)"
    clamped_reach = (
        f"least(at_most, greatest(at_least, BIGINT(rint({estimated_reach}))))"
    )
    return user_bounds.join(union_estimates, "user_id", "left").select(
        "user_id", "n_pools", *aliased_columns(reach=clamped_reach)
    )


def estimate_active_payers(
    payments: DataFrame, window_days: int = 30, precision: int = 14
) -> DataFrame:
    """Compute rolling payment counts and estimated distinct payers per day with a pool payment.

    Payments are aggregated once per day, and only the aggregates are replicated to later days.
    """
    daily_sketches = (
        filter_dated_pool_payments(payments)
        .select(
            "pay_id", "user_id", *aliased_columns(day="CAST(pay_created_at AS DATE)")
        )
        .distinct()
        .groupBy("day")
        .agg(
            *aliased_columns(
                n="count(*)", payers=f"hll_sketch_agg(user_id, {precision})"
            )
        )
    )
    return (
        daily_sketches.select(
            "*", *aliased_columns(age=f"explode(sequence(0, {window_days - 1}))")
        )
        .groupBy(*aliased_columns(pay_date="date_add(day, age)"))
        .agg(
            *aliased_columns(
                n_payments="sum(n)",
                active_payers="hll_sketch_estimate(hll_union_agg(payers))",
                has_payment="min(age) = 0",
            )
        )
        .where("has_payment")
        .drop("has_payment")
    )


def estimate_feature_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate feature percentiles per label. Each is an observed value within 0.1% rank error."""
    probabilities = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantile_exprs = {
        name: f"percentile_approx({name}, array({probabilities}), 1000)"
        for name in features
    }
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return (
        df.groupBy("label")
        .agg(*aliased_columns(n_users="count(*)", **quantile_exprs))
        .unpivot(["label", "n_users"], list(features), "feature", "estimates")
        .selectExpr("*", f"explode({percentile_map}) AS (percentile, estimate)")
        .select("label", "feature", "percentile", "n_users", "estimate")
    )


def estimate_auc(
    cases: DataFrame, keys: Sequence[str], n_points: int = 500
) -> DataFrame:
    """Estimate each group's ROC AUC without sorting its cases.

    The AUC is computed over `n_points` evenly spaced quantiles of each class's scores. Quantiles
    adapt to the score distribution, so even for clustered scores the error stays below
    2 / n_points: half from the spacing and half from the quantile sketch.
    """
    probabilities = ", ".join(
        f"{(point + 0.5) / n_points}D" for point in range(n_points)
    )
    quantiles = f"percentile_approx(score, array({probabilities}), {4 * n_points})"
    points = (
        cases.groupBy(*keys, "outcome")
        .agg(*aliased_columns(n="count(*)", quantiles=quantiles))
        .select(*keys, "outcome", "n", *aliased_columns(score="explode(quantiles)"))
    )
    score_window = Window.partitionBy(*keys).orderBy("score")
    tie_window = score_window.rangeBetween(Window.currentRow, Window.currentRow)
    negatives = F.expr("sum(1 - outcome)")
    has_both_classes = "min(outcome) < max(outcome)"
    return (
        points.withColumn(
            "wins", negatives.over(score_window) - negatives.over(tie_window) / 2
        )
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                n_positive="max(outcome * n)",
                n_negative="max((1 - outcome) * n)",
                auc=f"IF({has_both_classes}, sum(outcome * wins) / {n_points**2}, NULL)",
            )
        )
    )


def find_heavy_hitter_pools(
    payments: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Find pools that receive at least `1 / share_denominator` of all pool payments.

    The counts are exact: partial aggregation emits one count per task and pool, so no sketch is
    needed.
    """
    pool_payments = filter_pool_payments(payments).where("pool_id IS NOT NULL")
    return (
        pool_payments.groupBy("pool_id")
        .agg(*aliased_columns(n_payments="count(*)"))
        .withColumn("n_total", pool_payments.agg(F.count("*")).scalar())
        .where(f"n_payments * {share_denominator} >= n_total")
    )
