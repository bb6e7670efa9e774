"""DuckDB reference SQL for the exact queries in `evaluation`."""

VALID_CASES = """
SELECT DISTINCT *, (score > 0.5)::INT AS prediction
FROM scored_cases WHERE outcome IN (0, 1) AND score BETWEEN 0 AND 1
"""

CONFUSION_MATRIX = f"""
WITH cases AS ({VALID_CASES}),
cells AS (FROM (SELECT DISTINCT run_name FROM cases),
               (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) classes(outcome, prediction))
SELECT run_name, outcome, prediction, count(case_id) AS n_cases,
       count(case_id) / nullif(sum(count(case_id)) OVER (PARTITION BY run_name, outcome), 0) AS rate
FROM cells LEFT JOIN cases USING (run_name, outcome, prediction)
GROUP BY run_name, outcome, prediction
"""

WEIGHTED_PRF = f"""
WITH per_class AS (
    SELECT run_name, count(*) FILTER (outcome = k) AS actual,
           count(*) FILTER (prediction = k) AS predicted,
           count(*) FILTER (outcome = k AND prediction = k) AS hits
    FROM ({VALID_CASES}), (VALUES (0), (1)) classes(k) GROUP BY run_name, k
), ratios AS (
    SELECT *, coalesce(hits / nullif(predicted, 0), 0) AS p,
           coalesce(hits / nullif(actual, 0), 0) AS r
    FROM per_class
)
SELECT run_name, sum(actual)::BIGINT AS n_cases, sum(hits) / sum(actual) AS accuracy,
       sum(actual * p) / sum(actual) AS weighted_precision,
       sum(actual * r) / sum(actual) AS weighted_recall,
       sum(actual * coalesce(2 * p * r / nullif(p + r, 0), 0)) / sum(actual) AS weighted_f1
FROM ratios GROUP BY run_name
"""

ROC_CURVE = f"""
WITH cases AS ({VALID_CASES}),
points AS (
    SELECT run_name, dense_rank() OVER above AS point_no, score AS threshold,
           (sum(outcome) OVER above)::BIGINT AS tp, (sum(1 - outcome) OVER above)::BIGINT AS fp
    FROM cases WINDOW above AS (PARTITION BY run_name ORDER BY score DESC)
    UNION SELECT run_name, 0, NULL, 0, 0 FROM cases
)
SELECT *, tp / nullif(max(tp) OVER run, 0) AS tpr, fp / nullif(max(fp) OVER run, 0) AS fpr
FROM points WINDOW run AS (PARTITION BY run_name)
"""

ROC_AUC = f"""
SELECT run_name, max(tp) AS n_positive, max(fp) AS n_negative, sum(trapezoid) AS auc
FROM (SELECT *, (fpr - lag(fpr) OVER curve) * (tpr + lag(tpr) OVER curve) / 2 AS trapezoid
      FROM ({ROC_CURVE}) WINDOW curve AS (PARTITION BY run_name ORDER BY point_no))
GROUP BY run_name
"""

BEST_THRESHOLD = f"""
SELECT run_name, threshold, tp, fp, fn, 2 * tp / (2 * tp + fp + fn) AS f1
FROM (SELECT *, max(tp) OVER (PARTITION BY run_name) - tp AS fn FROM ({ROC_CURVE}))
WHERE point_no > 0
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY f1 DESC, threshold DESC) = 1
"""

SCORE_GAINS = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY score DESC, case_id) AS r,
           count(*) OVER (PARTITION BY run_name) AS n
    FROM ({VALID_CASES})
), deciles AS (
    SELECT run_name, (1 + 10 * (r - 1) // n)::INT AS decile, count(*) AS n_cases,
           sum(outcome)::BIGINT AS n_positive, avg(score) AS mean_score
    FROM ranked GROUP BY ALL
)
SELECT *, sum(n_positive) OVER (run ORDER BY decile) / nullif(sum(n_positive) OVER run, 0)
              AS cumulative_gain,
       n_positive / n_cases / nullif(sum(n_positive) OVER run / sum(n_cases) OVER run, 0) AS lift
FROM deciles WINDOW run AS (PARTITION BY run_name)
"""
