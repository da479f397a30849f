-- Precision-recall points per distinct score, plus the end row, with the no-skill baseline.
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
), totals AS (
  SELECT run_id, model_name, count(*) FILTER (WHERE churn = 1) AS p_all, count(*) AS n_rows
  FROM model_scores GROUP BY ALL
)
SELECT run_id, model_name, threshold,
       tp::DOUBLE / (tp + fp) AS precision,
       CASE WHEN p_all > 0 THEN tp::DOUBLE / p_all END AS recall,
       p_all::DOUBLE / (p_all + n_all) AS baseline
FROM t
UNION ALL
SELECT run_id, model_name, NULL::DOUBLE, 1.0::DOUBLE,
       CASE WHEN p_all > 0 THEN 0.0 END::DOUBLE, p_all::DOUBLE / n_rows
FROM totals
