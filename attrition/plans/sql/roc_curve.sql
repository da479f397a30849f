-- ROC points per distinct score, plus the origin row per group.
WITH c AS (
  SELECT run_id, model_name, probability AS threshold,
         count(*) FILTER (WHERE churn = 1) AS pos, count(*) FILTER (WHERE churn <> 1) AS neg
  FROM model_scores GROUP BY ALL
), t AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER g AS p_all, sum(neg) OVER g AS n_all
  FROM c
  WINDOW w AS (PARTITION BY run_id, model_name ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY run_id, model_name)
)
SELECT run_id, model_name, threshold,
       CASE WHEN n_all > 0 THEN fp::DOUBLE / n_all END AS fpr,
       CASE WHEN p_all > 0 THEN tp::DOUBLE / p_all END AS tpr
FROM t
UNION ALL
SELECT DISTINCT run_id, model_name, NULL::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM model_scores
