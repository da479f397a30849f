-- Confusion counts, precision and recall at thresholds k/20, k = 1..19 (flagged when p >= t).
WITH g AS (SELECT range AS k, range / 20.0 AS t FROM range(1, 20)),
c AS (
  SELECT run_id, model_name, t AS threshold,
         count(*) FILTER (WHERE churn = 1 AND probability >= t) AS tp,
         count(*) FILTER (WHERE churn <> 1 AND probability >= t) AS fp,
         count(*) FILTER (WHERE churn <> 1 AND probability < t) AS tn,
         count(*) FILTER (WHERE churn = 1 AND probability < t) AS fn
  FROM model_scores, g GROUP BY run_id, model_name, t
)
SELECT run_id, model_name, threshold::DOUBLE AS threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall
FROM c
