-- Confusion counts per run and model at the default cut (probability > 0.5).
SELECT run_id, model_name,
       count(*) FILTER (WHERE churn = 0 AND probability <= 0.5)::BIGINT AS tn,
       count(*) FILTER (WHERE churn = 0 AND probability > 0.5)::BIGINT AS fp,
       count(*) FILTER (WHERE churn = 1 AND probability <= 0.5)::BIGINT AS fn,
       count(*) FILTER (WHERE churn = 1 AND probability > 0.5)::BIGINT AS tp
FROM model_scores
GROUP BY run_id, model_name
