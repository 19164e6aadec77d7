"""DuckDB reference queries for exact model evaluation on ``score_log``."""

_PREDICTIONS = """
predictions AS (
    SELECT DISTINCT * FROM score_log WHERE label IS NOT NULL AND score IS NOT NULL
)"""

MODEL_METRICS = f"""
WITH {_PREDICTIONS},
ranked AS (
    SELECT *, least(greatest(score, 1e-7), 1 - 1e-7) AS clipped,
           sum(1 - label) OVER (PARTITION BY model ORDER BY score)
               - sum(1 - label) OVER (PARTITION BY model, score) / 2 AS beaten,
           avg(label) OVER (PARTITION BY model ORDER BY score DESC) AS precision_from_here
    FROM predictions
)
SELECT model, count(*) AS n, avg(-ln(if(label = 1, clipped, 1 - clipped))) AS log_loss,
       avg(((score > 0.5) = (label = 1))::INTEGER) AS accuracy,
       avg(beaten) FILTER (label = 1) / nullif(sum(1 - label), 0) AS roc_auc,
       avg(precision_from_here) FILTER (label = 1) AS pr_auc
FROM ranked GROUP BY model
"""

THRESHOLD_CURVES = f"""
WITH {_PREDICTIONS},
decisions AS (
    SELECT model, label, k::INTEGER AS threshold_no, k = 0 OR score > k::DOUBLE / 199 AS accepted
    FROM predictions, range(200) AS thresholds(k)
)
SELECT model, threshold_no,
       count(*) FILTER (accepted AND label = 1) AS tp, count(*) FILTER (accepted AND label = 0) AS fp,
       count(*) FILTER (NOT accepted AND label = 1) AS fn, count(*) FILTER (NOT accepted AND label = 0) AS tn,
       tp / greatest(tp + fp, 1) AS "precision", tp / greatest(tp + fn, 1) AS recall,
       fp / greatest(fp + tn, 1) AS false_positive_rate
FROM decisions GROUP BY model, threshold_no
"""

PREDICTION_REPORT = f"""
WITH {_PREDICTIONS},
scaled AS (
    SELECT *, score::VARCHAR::DECIMAL(30, 25) * 10000 AS exact, floor(exact)::INTEGER AS whole,
           whole + (exact - whole > 0.5 OR (exact - whole = 0.5 AND whole % 2 = 1))::INTEGER AS points
    FROM predictions
)
SELECT score_id, model, printf('%d.%02d%%', points // 100, points % 100) AS percent_text,
       if(label = 1, 'Good Rating', 'Bad Rating') AS label_text
FROM scaled
"""
