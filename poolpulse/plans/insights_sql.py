"""DuckDB SQL equivalents of the queries in `insights`."""

from poolpulse.plans.activity_sql import ACTIVITY, POOL_PAYMENTS
from poolpulse.plans.features_sql import (
    DATED_ACTIVITY,
    INVITATION_GAP_MICROS,
    MICROS_PER_MONTH,
)
from poolpulse.plans.labels_sql import LABELLED_USERS, VALID_HISTORIES

_ENGAGEMENT_AGGREGATES = (
    "count(*) AS n_users, sum(churn)::BIGINT AS n_engaged, avg(churn) AS engaged_rate"
)

ENGAGEMENT_BY_REACH = f"""
SELECT CASE WHEN pool_users = 0 THEN 0 ELSE 2 ** floor(log2(pool_users)) END::BIGINT AS reach_band,
       com_pool_users > 0 AS has_common, {_ENGAGEMENT_AGGREGATES}
FROM ({LABELLED_USERS}) GROUP BY ALL
"""

ENGAGEMENT_BY_GAP = f"""
WITH gaps AS (
    UNPIVOT (SELECT churn, dtime_lb, dtime_pay FROM ({LABELLED_USERS}))
    ON dtime_lb, dtime_pay INTO NAME feature VALUE gap
)
SELECT feature, decile, min(gap) AS min_months, max(gap) AS max_months, {_ENGAGEMENT_AGGREGATES}
FROM (SELECT *, (1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY gap) - 1)
                     // count(*) OVER (PARTITION BY feature))::INT AS decile FROM gaps)
GROUP BY ALL
"""

ENGAGEMENT_BY_SIGNUP_AND_CATEGORY = f"""
SELECT CASE grouping(signup_month, pool_category)
           WHEN 0 THEN 'month_category' WHEN 1 THEN 'month' WHEN 2 THEN 'category' ELSE 'total'
       END AS grain,
       signup_month, pool_category, {_ENGAGEMENT_AGGREGATES}, sum(tot_spent)::DECIMAL(28, 2) AS early_spent
FROM (SELECT *, date_trunc('month', date_in)::DATE AS signup_month FROM ({LABELLED_USERS}))
GROUP BY CUBE (signup_month, pool_category) HAVING count(*) > 0
"""

THRESHOLD_SENSITIVITY = f"""
SELECT eighths / 8 AS min_frequency, halves / 2 AS min_span, count(churn) AS n_users,
       count(*) FILTER (passes) AS n_engaged, count(*) FILTER (passes AND churn = 0) AS n_gained,
       count(*) FILTER (passes IS NOT TRUE AND churn = 1) AS n_lost
FROM (
    SELECT *, 8 * repeats::HUGEINT * {MICROS_PER_MONTH} > eighths * span
              AND 2 * span > halves * {MICROS_PER_MONTH} AS passes
    FROM (VALUES (1), (2), (4), (8)) f(eighths) CROSS JOIN (VALUES (1), (2), (6), (12)) s(halves)
    LEFT JOIN (FROM ({LABELLED_USERS}) JOIN ({VALID_HISTORIES}) USING (user_id)) ON true
) GROUP BY ALL
"""

MONTHLY_RETENTION = f"""
SELECT *, n_active / cohort_size AS retention
FROM (SELECT date_trunc('month', user_created_at)::DATE AS signup_month,
             ((epoch_us(pay_created_at) - epoch_us(user_created_at)) // {MICROS_PER_MONTH})::INT AS age_month,
             count(DISTINCT user_id) AS n_active
      FROM ({DATED_ACTIVITY}) WHERE pay_created_at >= user_created_at GROUP BY ALL)
JOIN (SELECT date_trunc('month', created_at)::DATE AS signup_month, count(*) AS cohort_size
      FROM platform_users GROUP BY ALL) USING (signup_month)
"""

SECOND_INVITATION_SURVIVAL = f"""
WITH waits AS (
    SELECT greatest(micros, 0) // 86400000000 AS wait_days,
           count(*) FILTER (n_invitations > 1) AS n_events,
           count(*) FILTER (n_invitations = 1) AS n_censored
    FROM ({INVITATION_GAP_MICROS}) GROUP BY ALL
)
SELECT wait_days, n_at_risk, n_events, n_censored,
       product(1 - n_events / n_at_risk) OVER (ORDER BY wait_days) AS survival
FROM (SELECT *, (sum(n_events + n_censored) OVER (ORDER BY wait_days DESC))::BIGINT AS n_at_risk
      FROM waits)
"""

INVITATION_CONVERSION = f"""
WITH invitees AS (
    SELECT user_id, pool_id, min(created_at) AS invited_at FROM invitations
    WHERE user_id IN (SELECT id FROM platform_users) GROUP BY ALL
), payers AS (
    SELECT user_id, receiver_id AS pool_id, true AS has_paid, min(created_at) AS paid_at
    FROM ({POOL_PAYMENTS}) GROUP BY user_id, receiver_id
)
SELECT category, date_trunc('month', invited_at)::DATE AS invite_month, count(*) AS n_invited,
       count(has_paid) AS n_paid, count(has_paid) / count(*) AS conversion_rate,
       median((epoch_us(paid_at) - epoch_us(invited_at)) / 3600000000) AS median_hours
FROM invitees JOIN pools ON id = pool_id LEFT JOIN payers USING (user_id, pool_id) GROUP BY ALL
"""

POOL_SUMMARY = f"""
WITH paid AS (
    SELECT DISTINCT pool_id, user_id, pay_id, pay_amount, pay_created_at FROM ({ACTIVITY})
), top AS (
    SELECT pool_id, user_id AS top_user_id FROM paid GROUP BY pool_id, user_id
    QUALIFY row_number() OVER (PARTITION BY pool_id
                               ORDER BY coalesce(sum(pay_amount), 0) DESC, user_id) = 1
)
SELECT p.id AS pool_id, p.category,
       (SELECT count(DISTINCT i.user_id) FROM invitations i WHERE i.pool_id = p.id) AS n_invited,
       count(DISTINCT user_id) AS n_members, count(pay_id) AS n_payments,
       coalesce(sum(pay_amount), 0)::DECIMAL(28, 2) AS collected,
       min(pay_created_at) AS first_paid_at, max(pay_created_at) AS last_paid_at, top_user_id
FROM pools p LEFT JOIN paid ON paid.pool_id = p.id LEFT JOIN top ON top.pool_id = p.id
GROUP BY p.id, p.category, top_user_id
"""
