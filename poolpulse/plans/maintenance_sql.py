"""DuckDB SQL equivalents of the queries in `maintenance`."""

from poolpulse.plans.labels_sql import LABELLED_USERS

CURRENT_PAYMENTS = """
SELECT *, CASE WHEN id NOT IN (SELECT id FROM payments) THEN 'inserted'
               WHEN change_id IS NULL THEN 'kept' ELSE 'updated' END AS merge_action
FROM (FROM payments UNION ALL BY NAME FROM payment_updates)
QUALIFY row_number() OVER (PARTITION BY id
                           ORDER BY updated_at DESC NULLS LAST, change_id DESC NULLS LAST) = 1
"""

LABEL_CHANGES = f"""
WITH exported AS (SELECT DISTINCT * FROM payments), merged AS ({CURRENT_PAYMENTS})
SELECT user_id,
       CASE WHEN a.churn IS NULL THEN 'added' WHEN b.churn IS NULL THEN 'removed'
            ELSE 'relabelled' END AS change_kind,
       a.churn AS old_churn, b.churn AS new_churn
FROM (WITH payments AS (FROM exported) {LABELLED_USERS}) a
FULL JOIN (WITH payments AS (FROM merged) {LABELLED_USERS}) b USING (user_id)
WHERE a.churn IS DISTINCT FROM b.churn
"""
