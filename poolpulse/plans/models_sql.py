"""DuckDB SQL equivalents of the `models` queries that have exact results."""

from poolpulse.plans.activity_sql import OBSERVATION_HORIZON
from poolpulse.plans.labels_sql import LABELLED_USERS
from poolpulse.sources.tables import CATEGORIES

IN_MODEL = "pool_users > 0 AND dtime_pay IS NOT NULL AND isfinite(user_wallet)"

_INDICATORS = ", ".join(
    f"(pool_category IS NOT DISTINCT FROM '{category}')::INT AS pool_category_{category}"
    for category in CATEGORIES
)

MODEL_MATRIX = f"""
SELECT user_id, churn AS label, dtime_lb, dtime_pay, tot_spent::DOUBLE AS tot_spent,
       pool_users::DOUBLE AS pool_users, com_pool_users / pool_users AS overlap_ratio,
       user_referrals_count::DOUBLE AS user_referrals_count, user_wallet, {_INDICATORS}
FROM ({LABELLED_USERS}) WHERE {IN_MODEL}
"""

MODEL_CELLS = f"""
UNPIVOT (SELECT user_id, COLUMNS(* EXCLUDE (user_id))::DOUBLE FROM ({MODEL_MATRIX}))
ON COLUMNS(* EXCLUDE (user_id)) INTO NAME feature VALUE raw_value
"""

CLASS_BALANCE = f"""
WITH labelled AS ({LABELLED_USERS}),
staged AS (SELECT 'labelled' AS stage, churn, user_id FROM labelled
           UNION ALL SELECT 'model', churn, user_id FROM labelled WHERE {IN_MODEL})
SELECT stage, churn, count(user_id) AS n_users,
       count(user_id) / nullif(sum(count(user_id)) OVER (PARTITION BY stage), 0) AS class_share
FROM (VALUES ('labelled', 0), ('labelled', 1), ('model', 0), ('model', 1)) cells(stage, churn)
LEFT JOIN staged USING (stage, churn) GROUP BY stage, churn
"""

CATEGORY_INDICATORS = f"""
WITH labelled AS ({LABELLED_USERS}),
found AS (SELECT DISTINCT pool_category AS category FROM labelled WHERE pool_category IS NOT NULL)
SELECT user_id, category_index, category,
       (pool_category IS NOT DISTINCT FROM category)::INT AS indicator
FROM labelled,
     (SELECT category, (row_number() OVER (ORDER BY category) - 1)::INT AS category_index
      FROM found)
"""

Z_SCORES = f"""
SELECT user_id, feature, raw_value,
       CASE WHEN min(raw_value) OVER one = max(raw_value) OVER one THEN 0
            ELSE (raw_value - avg(raw_value) OVER one) / stddev_pop(raw_value) OVER one
       END AS z_score
FROM ({MODEL_CELLS}) WHERE feature != 'label' WINDOW one AS (PARTITION BY feature)
"""

FEATURE_CORRELATION = f"""
WITH cells AS ({MODEL_CELLS})
SELECT a.feature AS variable_a, b.feature AS variable_b,
       CASE WHEN min(a.raw_value) < max(a.raw_value) AND min(b.raw_value) < max(b.raw_value)
            THEN corr(a.raw_value, b.raw_value) END AS correlation
FROM cells a JOIN cells b USING (user_id) GROUP BY ALL
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    SELECT feature, raw_value,
           created_at > (SELECT horizon FROM ({OBSERVATION_HORIZON})) - INTERVAL 90 DAYS AS is_new
    FROM ({MODEL_CELLS}) JOIN platform_users ON id = user_id WHERE feature != 'label'
), gaps AS (
    SELECT *, sum(is_new::INT) OVER up_to / nullif(sum(is_new::INT) OVER one, 0)
              - sum(1 - is_new::INT) OVER up_to / nullif(sum(1 - is_new::INT) OVER one, 0) AS gap
    FROM cells
    WINDOW one AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY raw_value)
)
SELECT feature, count(*) FILTER (NOT is_new) AS n_established, count(*) FILTER (is_new) AS n_new,
       avg(raw_value) FILTER (NOT is_new) AS mean_established,
       avg(raw_value) FILTER (is_new) AS mean_new, max(abs(gap)) AS ks_distance
FROM gaps GROUP BY feature
"""
