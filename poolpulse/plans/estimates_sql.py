"""DuckDB reference SQL for the exact values that the queries in `estimates` approximate."""

from poolpulse.plans.activity_sql import (
    DATED_POOL_PAYMENTS,
    POOL_MEMBERSHIP,
    POOL_PAYMENTS,
)
from poolpulse.plans.evaluation_sql import VALID_CASES

NETWORK_REACH = f"""
WITH members AS ({POOL_MEMBERSHIP})
SELECT a.user_id, count(DISTINCT pool_id) AS n_pools, count(DISTINCT b.user_id) - 1 AS reach
FROM members a JOIN members b USING (pool_id) GROUP BY ALL
"""

ACTIVE_PAYERS = f"""
WITH paid AS (SELECT user_id, created_at::DATE AS paid_on FROM ({DATED_POOL_PAYMENTS}))
SELECT pay_date, count(*) AS n_payments, count(DISTINCT user_id) AS active_payers
FROM (SELECT DISTINCT paid_on AS pay_date FROM paid)
JOIN paid ON paid_on BETWEEN pay_date - 29 AND pay_date GROUP BY ALL
"""

MONTHLY_ROC_AUC = f"""
WITH cases AS (
    SELECT *, date_trunc('month', scored_at)::DATE AS score_month FROM ({VALID_CASES})
    WHERE scored_at IS NOT NULL
), ranked AS (
    SELECT *, sum(1 - outcome) OVER (PARTITION BY run_name, score_month ORDER BY score)
              - sum(1 - outcome) OVER (PARTITION BY run_name, score_month, score) / 2 AS wins
    FROM cases
)
SELECT run_name, score_month, sum(outcome)::BIGINT AS n_positive,
       sum(1 - outcome)::BIGINT AS n_negative,
       sum(outcome * wins) / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY run_name, score_month
"""

HEAVY_POOLS = f"""
SELECT receiver_id AS pool_id, count(*) AS n_payments, (sum(count(*)) OVER ())::BIGINT AS n_total
FROM ({POOL_PAYMENTS}) WHERE receiver_id IS NOT NULL GROUP BY receiver_id
QUALIFY 1000 * n_payments >= n_total
"""
