"""DuckDB SQL equivalents of the non-iterative `network` queries."""

from poolpulse.plans.activity_sql import ACTIVITY, POOL_MEMBERSHIP
from poolpulse.plans.features_sql import PAYMENT_GAP, POOL_REACH
from poolpulse.plans.labels_sql import ENGAGEMENT_LABEL

EARLY_POOL_COMPANIONS = f"""
WITH met AS (
    SELECT DISTINCT e.user_id, nullif(m.user_id, e.user_id) AS companion
    FROM (SELECT user_id, unnest([first_pool, second_pool]) AS pool_id FROM ({POOL_REACH})) e
    JOIN ({POOL_MEMBERSHIP}) m USING (pool_id)
)
SELECT met.user_id, count(companion) AS n_companions, count(churn) AS n_judged,
       count(*) FILTER (churn = 1) AS n_engaged, avg(churn) AS engaged_share
FROM met LEFT JOIN ({ENGAGEMENT_LABEL}) l ON l.user_id = companion GROUP BY ALL
"""

POINT_IN_TIME_REACH = f"""
WITH joined AS (
    SELECT pool_id, user_id AS other, min(pay_created_at) AS joined_at
    FROM ({ACTIVITY}) GROUP BY ALL
), asked AS (
    SELECT user_id, coalesce(second_at, first_at) AS as_of,
           unnest([first_pool, second_pool]) AS pool_id
    FROM ({PAYMENT_GAP}) JOIN ({POOL_REACH}) USING (user_id) WHERE first_at IS NOT NULL
), met AS (
    SELECT user_id, as_of, other, count(other) AS n_pools
    FROM asked a
    LEFT JOIN joined j ON j.pool_id = a.pool_id AND other != user_id AND joined_at <= as_of
    GROUP BY ALL
)
SELECT user_id, as_of, sum(n_pools)::BIGINT AS pool_users_then,
       count(*) FILTER (n_pools = 2) AS com_pool_users_then
FROM met GROUP BY ALL
"""

POOL_OVERLAP_PAIRS = f"""
WITH members AS ({POOL_MEMBERSHIP})
SELECT a.pool_id AS pool_a, b.pool_id AS pool_b, count(*) AS n_common, a.pool_size AS size_a,
       b.pool_size AS size_b, count(*) / (a.pool_size + b.pool_size - count(*)) AS jaccard
FROM members a JOIN members b ON a.user_id = b.user_id AND a.pool_id < b.pool_id
GROUP BY a.pool_id, b.pool_id, a.pool_size, b.pool_size HAVING count(*) >= 3
"""

EARLY_POOL_PAGES = f"""
WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY pool_id ORDER BY user_id) + 999) // 1000 AS page
    FROM ({POOL_MEMBERSHIP}) JOIN ({POOL_REACH}) USING (user_id)
)
SELECT pool_id, page::INT AS page_no, pool_size, list_sort(list(user_id)) AS member_ids,
       list_sort(coalesce(list(user_id) FILTER (first_pool = pool_id), [])) AS first_pool_of,
       list_sort(coalesce(list(user_id) FILTER (second_pool = pool_id), [])) AS second_pool_of
FROM paged WHERE pool_id IN (SELECT unnest([first_pool, second_pool]) FROM paged) GROUP BY ALL
"""
