-- Per-class precision, recall, f1 and support, accuracy, macro and weighted means per run and model.
WITH cm AS (
  SELECT run_id, model_name,
         count(*) FILTER (WHERE churn = 1 AND probability > 0.5) AS tp,
         count(*) FILTER (WHERE churn = 0 AND probability > 0.5) AS fp,
         count(*) FILTER (WHERE churn = 0 AND probability <= 0.5) AS tn,
         count(*) FILTER (WHERE churn = 1 AND probability <= 0.5) AS fn
  FROM model_scores GROUP BY ALL
), r AS (
  SELECT *, tp + fp + tn + fn AS n, tp + fn AS s1, tn + fp AS s0,
         CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn::DOUBLE / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn::DOUBLE / (tn + fp) ELSE 0 END AS r0
  FROM cm
), f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0
  FROM r
)
SELECT run_id, model_name, '0' AS entry, p0 AS precision, r0 AS recall, f1_0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT run_id, model_name, '1', p1, r1, f1_1, s1::BIGINT FROM f
UNION ALL SELECT run_id, model_name, 'accuracy', NULL, NULL, (tp + tn)::DOUBLE / n, n::BIGINT FROM f
UNION ALL SELECT run_id, model_name, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n::BIGINT FROM f
UNION ALL SELECT run_id, model_name, 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f1_0 * s0 + f1_1 * s1) / n, n::BIGINT FROM f
