-- Models ranked within each run by rounded roc_auc, ties by catalogue order, null last.
WITH metrics AS ({{evaluation_report}})
SELECT run_id, model_name, roc_auc, f1,
       row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC NULLS LAST,
         CASE model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
                         WHEN 'xgboost' THEN 2 WHEN 'gradient_boosting' THEN 2 ELSE 4 END, model_name)::INTEGER AS rank,
       row_number() OVER (PARTITION BY run_id ORDER BY roc_auc DESC NULLS LAST,
         CASE model_name WHEN 'logistic_regression' THEN 0 WHEN 'random_forest' THEN 1
                         WHEN 'xgboost' THEN 2 WHEN 'gradient_boosting' THEN 2 ELSE 4 END, model_name) = 1 AS is_best
FROM metrics
