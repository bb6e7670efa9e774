"""DuckDB reference SQL for the queries in `audits`."""

from poolpulse.plans.activity_sql import ACTIVITY, DATED_POOL_PAYMENTS, POOL_PAYMENTS
from poolpulse.plans.features_sql import DATED_ACTIVITY, KNOWN_POOL_ACTIVITY
from poolpulse.plans.labels_sql import GAP_VIOLATIONS, LABELLED_USERS
from poolpulse.plans.models_sql import IN_MODEL
from poolpulse.sources.tables import CATEGORIES

_IS_DUPLICATE = "row_number() OVER (PARTITION BY id) > 1"
_UNKNOWN_USER = "user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM platform_users)"
_CHECKS = {
    "platform_users": {
        "no_sign_in": "last_sign_in_at IS NULL",
        "shared_sign_in": "count(last_sign_in_at) OVER (PARTITION BY last_sign_in_at) > 1",
    },
    "pools": {
        "unexpected_category": f"category IS NULL OR category NOT IN {CATEGORIES}"
    },
    "invitations": {
        "repeated_row": _IS_DUPLICATE,
        "missing_key": "user_id IS NULL OR pool_id IS NULL",
        "unknown_user": _UNKNOWN_USER,
        "unknown_pool": "pool_id IS NOT NULL AND pool_id NOT IN (SELECT id FROM pools)",
    },
    "payments": {
        "repeated_row": _IS_DUPLICATE,
        "unknown_user": _UNKNOWN_USER,
        "unknown_pool": """receiver_type = 'Pool'
            AND NOT EXISTS (FROM pools p WHERE p.id = receiver_id)""",
        "no_amount": "amount IS NULL",
        "undated": "created_at IS NULL",
        "before_sign_up": """created_at
            < (SELECT u.created_at FROM platform_users u WHERE u.id = user_id)""",
    },
}

SOURCE_QUALITY = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{check}' AS check_name, count(*) AS n_rows,
               count(*) FILTER (fails) AS n_failing
        FROM (SELECT {failure_condition} AS fails FROM {table})"""
    for table, checks in _CHECKS.items()
    for check, failure_condition in checks.items()
)

PAYMENT_ATTRITION = f"""
WITH judged AS (
    SELECT *, CASE
        WHEN receiver_type IS DISTINCT FROM 'Pool' THEN 'not_pool'
        WHEN status = 'failed' THEN 'failed'
        WHEN {_UNKNOWN_USER} THEN 'unknown_user'
        WHEN NOT EXISTS (FROM invitations i WHERE i.user_id = p.user_id AND i.pool_id = receiver_id)
            THEN 'uninvited'
        WHEN receiver_id NOT IN (SELECT id FROM pools) THEN 'unknown_pool'
        WHEN created_at IS NULL THEN 'undated'
        ELSE 'kept' END AS fate
    FROM payments p
)
SELECT fate, count(id) AS n_rows, count(DISTINCT user_id) AS n_users,
       coalesce(sum(amount), 0)::DECIMAL(28, 2) AS total_amount
FROM unnest(['not_pool', 'failed', 'unknown_user', 'uninvited', 'unknown_pool', 'undated', 'kept'])
     fates(fate)
LEFT JOIN judged USING (fate) GROUP BY fate
"""

USER_ATTRITION = f"""
SELECT id AS user_id, CASE
    WHEN id NOT IN (SELECT user_id FROM ({POOL_PAYMENTS})) THEN 'no_pool_payment'
    WHEN id NOT IN (SELECT user_id FROM ({ACTIVITY})) THEN 'never_invited'
    WHEN id NOT IN (SELECT user_id FROM ({DATED_ACTIVITY})) THEN 'no_featured_row'
    WHEN id IN (SELECT user_id FROM ({GAP_VIOLATIONS})) THEN 'violation'
    WHEN churn IS NULL THEN 'shared_sign_in'
    WHEN pool_users = 0 THEN 'alone'
    WHEN NOT ({IN_MODEL}) THEN 'missing_feature'
    ELSE 'modelled' END AS fate
FROM platform_users LEFT JOIN ({LABELLED_USERS}) l ON l.user_id = id
"""

SPEND_INFLATION = f"""
SELECT user_id, count(*) AS n_rows, count(DISTINCT pay_id) AS n_payments,
       coalesce(sum(pay_amount), 0)::DECIMAL(28, 2) AS counted_spent,
       coalesce(sum(pay_amount) FILTER (copy_no = 1), 0)::DECIMAL(28, 2) AS true_spent,
       (counted_spent - true_spent)::DECIMAL(28, 2) AS excess_spent
FROM (SELECT *, row_number() OVER (PARTITION BY pay_id) AS copy_no FROM ({KNOWN_POOL_ACTIVITY}))
GROUP BY user_id HAVING n_rows > n_payments
"""

DOUBLE_CLICK_PAYMENTS = f"""
SELECT user_id, pool_id, created_at AS pay_created_at, amount AS pay_amount,
       min(id) AS first_pay_id, count(*) AS n_payments,
       coalesce(sum(amount) - amount, 0)::DECIMAL(28, 2) AS excess_amount
FROM ({DATED_POOL_PAYMENTS}) GROUP BY user_id, pool_id, created_at, amount HAVING count(*) > 1
"""
