"""DuckDB SQL equivalents of the queries in `labels`."""

from poolpulse.plans.activity_sql import ACTIVITY
from poolpulse.plans.features_sql import (
    ACTIVE_SPAN,
    ACTIVE_SPAN_MICROS,
    EARLY_SPEND,
    FEATURED_ROWS,
    INVITATION_GAP,
    LIFETIME_SPEND,
    MICROS_PER_MONTH,
    PAYMENT_GAP,
)

GAP_VIOLATIONS = f"""
SELECT user_id, 'payment_gap' AS rule_name, dtime_pay AS gap_months
FROM ({PAYMENT_GAP}) JOIN ({INVITATION_GAP}) USING (user_id)
WHERE n_invitations > 1 AND dtime_pay <= 0
UNION ALL
SELECT user_id, 'span', max_tseries FROM ({ACTIVE_SPAN}) WHERE n_rows > 1 AND max_tseries <= 0
"""

VALID_HISTORIES = f"""
SELECT user_id, n_rows, span, num_trans - 2 AS repeats
FROM ({ACTIVE_SPAN_MICROS}) JOIN ({LIFETIME_SPEND}) USING (user_id)
WHERE user_id NOT IN (SELECT user_id FROM ({GAP_VIOLATIONS}))
"""

ENGAGEMENT_LABEL = f"""
SELECT user_id, span / {MICROS_PER_MONTH} AS max_tseries,
       CASE WHEN n_rows = 1 THEN 0 ELSE repeats / (span / {MICROS_PER_MONTH}) END AS freq_churn,
       CASE WHEN 4 * repeats::HUGEINT * {MICROS_PER_MONTH} > span AND span > {MICROS_PER_MONTH} THEN 1 ELSE 0 END AS churn
FROM ({VALID_HISTORIES})
"""

SIGN_IN_GROUPS = f"""
SELECT user_id, last_sign_in_at, count(*) OVER same AS group_size,
       min(user_id) OVER same AS kept_user_id, user_id = min(user_id) OVER same AS is_kept
FROM ({VALID_HISTORIES}) JOIN platform_users ON id = user_id
WINDOW same AS (PARTITION BY last_sign_in_at)
"""

LABELLED_USERS = f"""
SELECT user_id, pay_id, pool_id, pool_category, date_in, date_out,
       delta_tr_in::DOUBLE * 1000 AS time_ns, u.referrals_count AS user_referrals_count,
       u.wallet AS user_wallet, dtime_lb, dtime_pay, pool_users, com_pool_users,
       early.tot_spent, early.mean_spent, early.num_trans, max_tseries, freq_churn, churn
FROM (SELECT * FROM ({FEATURED_ROWS})
      QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_tr, pay_id) = 1)
JOIN ({EARLY_SPEND}) early USING (user_id)
JOIN ({ENGAGEMENT_LABEL}) USING (user_id)
JOIN platform_users u ON u.id = user_id
QUALIFY row_number() OVER (PARTITION BY date_out ORDER BY user_id) = 1
"""

COHORT_LABELS = f"""
WITH cohort AS (
    SELECT * FROM platform_users
    WHERE id <= (SELECT max(id) FROM platform_users WHERE created_at < '2023-01-01')
)
SELECT user_id, pool_category, dtime_lb, dtime_pay, pool_users, com_pool_users, tot_spent,
       max_tseries, freq_churn, churn
FROM (WITH platform_users AS (FROM cohort) {LABELLED_USERS})
"""

LABEL_PERIODS = f"""
WITH dated AS (
    SELECT *, pool_id IN (SELECT id FROM pools) AS known,
           date_trunc('month', greatest(pay_created_at, lb_created_at))::DATE AS since
    FROM ({ACTIVITY}) WHERE pay_created_at IS NOT NULL
), month_ends AS (
    SELECT user_id, from_month, count(*) FILTER (known) AS n_rows,
           count(DISTINCT lb_created_at) AS n_invitations,
           list(epoch_us(pay_created_at) ORDER BY pay_created_at) AS times,
           max(epoch_us(pay_created_at) - epoch_us(user_created_at)) FILTER (known) AS age,
           CASE WHEN sum(pay_amount) FILTER (known) != 0
                THEN count(pay_amount) FILTER (known) - 2 END AS repeats
    FROM (SELECT DISTINCT user_id, since AS from_month FROM dated) JOIN dated USING (user_id)
    WHERE since <= from_month GROUP BY user_id, from_month
), states AS (
    SELECT *, CASE WHEN n_invitations = 1 THEN 0 ELSE times[2] - times[1] END AS gap,
           CASE WHEN n_rows = 1 THEN 0 ELSE age - gap END AS span,
           CASE WHEN n_invitations > 1 AND gap <= 0 OR n_rows > 1 AND span <= 0 THEN 'violation'
                WHEN 4 * repeats::HUGEINT * {MICROS_PER_MONTH} > span AND span > {MICROS_PER_MONTH} THEN 'engaged'
                ELSE 'unengaged' END AS label_state
    FROM month_ends WHERE n_rows > 0
), changes AS (
    SELECT * FROM states
    QUALIFY lag(label_state) OVER (PARTITION BY user_id ORDER BY from_month)
            IS DISTINCT FROM label_state
)
SELECT user_id, from_month,
       lead(from_month) OVER (PARTITION BY user_id ORDER BY from_month) AS to_month,
       label_state, n_rows, span / {MICROS_PER_MONTH} AS max_tseries
FROM changes
"""
