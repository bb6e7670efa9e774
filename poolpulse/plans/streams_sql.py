"""DuckDB SQL for the final results of the `streams` jobs once all input has been processed."""

from poolpulse.plans.activity_sql import ACTIVITY, DATED_POOL_PAYMENTS, POOL_PAYMENTS
from poolpulse.plans.features_sql import MICROS_PER_MONTH
from poolpulse.plans.labels_sql import ENGAGEMENT_LABEL
from poolpulse.plans.maintenance_sql import CURRENT_PAYMENTS
from poolpulse.plans.models_sql import MODEL_MATRIX

_TOTAL_AMOUNT = "coalesce(sum(amount), 0)::DECIMAL(28, 2)"

DISTINCT_ACTIVITY = f"""
SELECT DISTINCT pay_id, lb_id, user_id, pool_id, pay_amount, pay_created_at, lb_created_at
FROM ({ACTIVITY})
"""

EARLY_PAYMENTS = f"""
SELECT user_id, min(id) FILTER (place = 1) AS first_pay_id, min(created_at) AS first_at,
       min(id) FILTER (place = 2) AS second_pay_id, min(created_at) FILTER (place = 2) AS second_at,
       (epoch_us(second_at) - epoch_us(first_at)) / {MICROS_PER_MONTH} AS gap_months, {_TOTAL_AMOUNT} AS early_spent
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS place
      FROM ({DATED_POOL_PAYMENTS}))
WHERE place <= 2 GROUP BY user_id
"""

LABELS_OF_DISTINCT_PAYMENTS = f"""
WITH delivered AS (SELECT DISTINCT * FROM payments)
SELECT * FROM (WITH payments AS (FROM delivered) {ENGAGEMENT_LABEL})
"""

MATRIX_OF_DISTINCT_PAYMENTS = f"""
WITH delivered AS (SELECT DISTINCT * FROM payments)
SELECT * FROM (WITH payments AS (FROM delivered) {MODEL_MATRIX})
"""

DAILY_POOL_TOTALS = f"""
SELECT pool_id, created_at::DATE AS pay_date, count(*) AS n_payments,
       count(DISTINCT user_id) AS n_payers, {_TOTAL_AMOUNT} AS total_amount
FROM ({DATED_POOL_PAYMENTS}) GROUP BY ALL
"""

PAYMENT_BURSTS = f"""
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY user_id ORDER BY created_at)
                           + INTERVAL 168 HOURS AS is_start
    FROM ({DATED_POOL_PAYMENTS})
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS n_payments,
       count(DISTINCT pool_id) AS n_pools, {_TOTAL_AMOUNT} AS total_amount
FROM (SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY user_id ORDER BY created_at) AS burst
      FROM marked)
GROUP BY user_id, burst
"""

POOL_BALANCES = f"""
WITH merged AS ({CURRENT_PAYMENTS})
SELECT receiver_id AS pool_id, count(*) AS n_payments, {_TOTAL_AMOUNT} AS balance
FROM (WITH payments AS (FROM merged) {POOL_PAYMENTS}) WHERE receiver_id IS NOT NULL GROUP BY ALL
"""

WEEKLY_MODEL_QUALITY = """
SELECT run_name, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS n_scored,
       avg(score) AS mean_score, count(*) FILTER (is_known) AS n_known,
       avg(((score > 0.5)::INT = outcome)::INT) FILTER (is_known) AS accuracy,
       avg((score - outcome) ** 2) FILTER (is_known) AS brier
FROM (SELECT DISTINCT *, outcome IN (0, 1) AS is_known FROM scored_cases)
WHERE scored_at IS NOT NULL AND score BETWEEN 0 AND 1 GROUP BY ALL
"""
