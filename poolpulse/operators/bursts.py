"""Sessionize each user's payments into bursts, with at most a week between consecutive payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.functions.money import total
from poolpulse.operators.skew import skew_join

GAP_DAYS = 7
GAP_INTERVAL = f"INTERVAL {GAP_DAYS} DAYS"


def sessionize_payments(payments: DataFrame) -> DataFrame:
    """Return one row per user and session from deduplicated `filter_dated_pool_payments` output.

    Payments are grouped into time buckets as wide as the session gap, so a bucket never spans two
    sessions. The window then runs over about 52 buckets per user per year instead of every payment.
    """
    bucket_expr = f"floor(unix_date(CAST(pay_created_at AS DATE)) / {GAP_DAYS})"
    bucketed_payments = payments.select("*", *aliased_columns(cell=bucket_expr))
    buckets = bucketed_payments.groupBy("user_id", "cell").agg(
        *aliased_columns(
            first_at="min(pay_created_at)",
            reaches=f"max(pay_created_at) + {GAP_INTERVAL}",
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("cell")
    continues_session = F.col("first_at") <= F.lag("reaches").over(user_window)
    session_starts = buckets.withColumn(
        "start", F.when(continues_session, None).otherwise(F.col("first_at"))
    ).select("user_id", "cell", F.max("start").over(user_window).alias("started_at"))
    return (
        skew_join(bucketed_payments, session_starts, ["user_id", "cell"])
        .groupBy("user_id", "started_at")
        .agg(
            *aliased_columns(
                ended_at="max(pay_created_at)",
                n_payments="count(*)",
                n_pools="count(DISTINCT pool_id)",
                total_amount=total("pay_amount"),
            )
        )
    )
