"""DuckDB reference SQL for the queries in `activity`."""

POOL_PAYMENTS = """
SELECT * FROM payments WHERE receiver_type = 'Pool' AND status IS DISTINCT FROM 'failed'
"""

DATED_POOL_PAYMENTS = f"""
SELECT DISTINCT id, user_id, receiver_id AS pool_id, amount, created_at
FROM ({POOL_PAYMENTS}) WHERE receiver_id IS NOT NULL AND created_at IS NOT NULL
"""

ACTIVITY = f"""
SELECT u.id AS user_id, i.pool_id, u.created_at AS user_created_at,
       u.last_sign_in_at AS user_last_sign_in_at, u.referrals_count AS user_referrals_count,
       u.wallet AS user_wallet, p.id AS pay_id, p.receiver_type AS pay_receiver_type,
       nullif(p.status, '') AS pay_status, p.amount AS pay_amount, p.created_at AS pay_created_at,
       p.updated_at AS pay_updated_at, nullif(p.note, '') AS pay_note, i.id AS lb_id,
       i.created_at AS lb_created_at, i.updated_at AS lb_updated_at
FROM ({POOL_PAYMENTS}) p
JOIN platform_users u ON u.id = p.user_id
JOIN invitations i ON i.user_id = p.user_id AND i.pool_id = p.receiver_id
"""

USER_PAYMENTS = f"""
SELECT p.id AS pay_id, p.user_id, p.receiver_id AS pool_id, p.status AS pay_status,
       p.amount AS pay_amount, p.created_at AS pay_created_at, u.created_at AS user_created_at,
       (SELECT count(*) FROM invitations i
        WHERE i.user_id = p.user_id AND i.pool_id = p.receiver_id) AS n_invitations
FROM ({POOL_PAYMENTS}) p JOIN platform_users u ON u.id = p.user_id
"""

USER_TIMELINE = f"""
SELECT user_id, payment_rank,
       row_number() OVER (PARTITION BY user_id ORDER BY lb_created_at, pay_created_at NULLS LAST,
                          pay_id, lb_id, payment_rank) AS invitation_rank,
       pool_id, pay_id, lb_id, pay_created_at, lb_created_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY pay_created_at NULLS LAST,
                                   pay_id, lb_created_at, lb_id) AS payment_rank
      FROM ({ACTIVITY}))
"""

POOL_MEMBERSHIP = f"""
SELECT pool_id, user_id, count(*) OVER (PARTITION BY pool_id) AS pool_size
FROM (SELECT DISTINCT pool_id, user_id FROM ({ACTIVITY}))
"""

OBSERVATION_HORIZON = f"""
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT pool_id) AS n_pools,
       max(lb_updated_at) AS horizon
FROM ({ACTIVITY})
"""

DISTINCT_INVITATIONS = f"""
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY lb_created_at) AS invitation_no,
       lb_created_at, pool_id, lb_id
FROM (SELECT * FROM ({ACTIVITY})
      QUALIFY row_number() OVER (PARTITION BY user_id, lb_created_at
                                 ORDER BY pay_created_at NULLS LAST, pay_id, lb_id) = 1)
"""
