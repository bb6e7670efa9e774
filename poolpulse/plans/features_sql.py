"""DuckDB reference SQL for the queries in `features`."""

from poolpulse.plans.activity_sql import (
    ACTIVITY,
    DISTINCT_INVITATIONS,
    OBSERVATION_HORIZON,
    POOL_MEMBERSHIP,
)

MICROS_PER_MONTH = "2592000000000"

KNOWN_POOL_ACTIVITY = (
    f"SELECT * FROM ({ACTIVITY}) WHERE pool_id IN (SELECT id FROM pools)"
)
DATED_ACTIVITY = (
    f"SELECT * FROM ({KNOWN_POOL_ACTIVITY}) WHERE pay_created_at IS NOT NULL"
)

_SPEND_AGGREGATES = """
coalesce(sum(pay_amount), 0)::DECIMAL(28, 2) AS tot_spent, avg(pay_amount) AS mean_spent,
CASE WHEN sum(pay_amount) != 0 THEN count(pay_amount) END AS num_trans
"""

INVITATION_GAP_MICROS = f"""
SELECT *, epoch_us(coalesce(second_at, (SELECT horizon FROM ({OBSERVATION_HORIZON}))))
          - epoch_us(first_at) AS micros
FROM (SELECT user_id, count(*) AS n_invitations, min(lb_created_at) AS first_at,
             min(lb_created_at) FILTER (invitation_no = 2) AS second_at
      FROM ({DISTINCT_INVITATIONS}) GROUP BY user_id)
"""

INVITATION_GAP = f"""
SELECT * EXCLUDE (micros), micros / {MICROS_PER_MONTH} AS dtime_lb FROM ({INVITATION_GAP_MICROS})
"""

PAYMENT_GAP_MICROS = f"""
SELECT user_id, times[1] AS first_at, times[2] AS second_at,
       CASE WHEN n_invitations = 1 THEN 0 ELSE epoch_us(times[2]) - epoch_us(times[1]) END AS micros
FROM (SELECT user_id, count(DISTINCT lb_created_at) AS n_invitations,
             list(pay_created_at ORDER BY pay_created_at NULLS LAST) AS times
      FROM ({ACTIVITY}) GROUP BY user_id)
"""

PAYMENT_GAP = f"""
SELECT * EXCLUDE (micros), micros / {MICROS_PER_MONTH} AS dtime_pay FROM ({PAYMENT_GAP_MICROS})
"""

POOL_REACH = f"""
WITH sizes AS (SELECT DISTINCT pool_id, pool_size FROM ({POOL_MEMBERSHIP}))
SELECT e.*, a.pool_size - 1 + coalesce(b.pool_size - 1, 0) AS pool_users
FROM (SELECT user_id, min(pool_id) FILTER (invitation_no = 1) AS first_pool,
             min(pool_id) FILTER (invitation_no = 2) AS second_pool
      FROM ({DISTINCT_INVITATIONS}) GROUP BY user_id) e
JOIN sizes a ON a.pool_id = first_pool
LEFT JOIN sizes b ON b.pool_id = second_pool
"""

COMMON_POOL_MEMBERS = f"""
WITH members AS ({POOL_MEMBERSHIP})
SELECT r.user_id, count(b.user_id) AS com_pool_users,
       count(b.user_id) / nullif(r.pool_users, 0) AS overlap_ratio
FROM ({POOL_REACH}) r
LEFT JOIN members a ON a.pool_id = r.first_pool AND a.user_id != r.user_id
LEFT JOIN members b ON b.pool_id = r.second_pool AND b.user_id = a.user_id
GROUP BY r.user_id, r.pool_users
"""

LIFETIME_SPEND = (
    f"SELECT user_id, {_SPEND_AGGREGATES} FROM ({KNOWN_POOL_ACTIVITY}) GROUP BY user_id"
)

EARLY_SPEND = f"""
SELECT user_id, min(pay_id) FILTER (place = 1) AS first_pay_id,
       min(pay_id) FILTER (place = 2) AS second_pay_id, {_SPEND_AGGREGATES}
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pay_created_at, pay_id) AS place
      FROM ({DATED_ACTIVITY}))
WHERE place <= 2 GROUP BY user_id
"""

ACTIVE_SPAN_MICROS = f"""
SELECT user_id, n_rows, age, CASE WHEN n_rows = 1 THEN 0 ELSE age - gap.micros END AS span
FROM (SELECT user_id, count(*) AS n_rows,
             max(epoch_us(pay_created_at) - epoch_us(user_created_at)) AS age
      FROM ({DATED_ACTIVITY}) GROUP BY user_id)
JOIN ({PAYMENT_GAP_MICROS}) gap USING (user_id)
"""

ACTIVE_SPAN = f"""
SELECT user_id, n_rows, age / {MICROS_PER_MONTH} AS max_age, span / {MICROS_PER_MONTH} AS max_tseries
FROM ({ACTIVE_SPAN_MICROS})
"""

FEATURED_ROWS = f"""
SELECT user_id, pool_id, pay_id, lb_id, pay_amount, nullif(p.category, '') AS pool_category,
       nullif(p.title, '') AS pool_title, dtime_lb, dtime_pay, pool_users, com_pool_users,
       tot_spent, mean_spent, num_trans, pay_created_at AS date_tr, user_created_at AS date_in,
       user_last_sign_in_at AS date_out,
       epoch_us(pay_created_at) - epoch_us(user_created_at) AS delta_tr_in
FROM ({DATED_ACTIVITY}) a
JOIN pools p ON p.id = a.pool_id
JOIN ({INVITATION_GAP}) USING (user_id)
JOIN ({PAYMENT_GAP}) USING (user_id)
JOIN ({POOL_REACH}) USING (user_id)
JOIN ({COMMON_POOL_MEMBERS}) USING (user_id)
JOIN ({LIFETIME_SPEND}) USING (user_id)
"""
