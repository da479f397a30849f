-- Held-out metric set per run and model, rounded half away from zero to 4 decimals.
WITH c AS (
  SELECT run_id, model_name, probability AS v,
         count(*) FILTER (WHERE churn = 1) AS pos, count(*) FILTER (WHERE churn <> 1) AS neg
  FROM model_scores GROUP BY ALL
), t AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
  FROM c
  WINDOW w AS (PARTITION BY run_id, model_name ORDER BY v DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
), rank_m AS (
  SELECT run_id, model_name, sum(pos) AS p_all, sum(neg) AS n_all,
         sum(neg * ((tp - pos) + pos / 2.0)) AS auc_num,
         sum(pos * tp::DOUBLE / (tp + fp)) AS ap_num
  FROM t GROUP BY ALL
), cm AS (
  SELECT run_id, model_name,
         count(*) FILTER (WHERE churn = 1 AND probability > 0.5) AS tp,
         count(*) FILTER (WHERE churn = 0 AND probability > 0.5) AS fp,
         count(*) FILTER (WHERE churn = 0 AND probability <= 0.5) AS tn,
         count(*) FILTER (WHERE churn = 1 AND probability <= 0.5) AS fn
  FROM model_scores GROUP BY ALL
), m AS (
  SELECT cm.run_id, cm.model_name,
         (tp + tn)::DOUBLE / (tp + fp + tn + fn) AS accuracy,
         CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS prec,
         CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS rec,
         CASE WHEN p_all > 0 AND n_all > 0 THEN auc_num / (p_all * n_all) END AS roc_auc,
         CASE WHEN p_all > 0 THEN ap_num / p_all END AS avg_precision
  FROM cm JOIN rank_m USING (run_id, model_name)
)
SELECT run_id, model_name,
       sign(accuracy) * floor(abs(accuracy) * 10000 + 0.5) / 10000 AS accuracy,
       sign(prec) * floor(abs(prec) * 10000 + 0.5) / 10000 AS precision,
       sign(rec) * floor(abs(rec) * 10000 + 0.5) / 10000 AS recall,
       sign(f1) * floor(abs(f1) * 10000 + 0.5) / 10000 AS f1,
       sign(roc_auc) * floor(abs(roc_auc) * 10000 + 0.5) / 10000 AS roc_auc,
       sign(avg_precision) * floor(abs(avg_precision) * 10000 + 0.5) / 10000 AS avg_precision
FROM (SELECT *, CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END AS f1 FROM m)
