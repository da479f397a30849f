-- One row per run: the winner's test size and metrics and the run's model count.
WITH metrics AS ({{evaluation_report}}),
sizes AS (SELECT run_id, model_name, count(*) AS n FROM model_scores GROUP BY ALL),
ranked AS (
  SELECT m.*, s.n, row_number() OVER (PARTITION BY m.run_id ORDER BY roc_auc DESC NULLS LAST,
         CASE m.model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
                           WHEN 'xgboost' THEN 2 WHEN 'gradient_boosting' THEN 2 ELSE 4 END, m.model_name) AS rk
  FROM metrics m JOIN sizes s USING (run_id, model_name)
)
SELECT r.run_id, r.n::BIGINT AS n_test, c.n_models::INTEGER AS n_models, r.model_name AS best_model,
       r.accuracy AS best_accuracy, r.precision AS best_precision, r.recall AS best_recall, r.f1 AS best_f1, r.roc_auc AS best_roc_auc
FROM ranked r JOIN (SELECT run_id, count(DISTINCT model_name) AS n_models FROM model_scores GROUP BY run_id) c USING (run_id)
WHERE r.rk = 1
