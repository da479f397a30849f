-- Pass or fail per run and model: roc_auc >= 0.75 (checked first, null fails) and recall >= 0.60.
WITH metrics AS ({{evaluation_report}})
SELECT run_id, model_name, roc_auc, recall,
       NOT (roc_auc IS NULL OR roc_auc < 0.75 OR recall < 0.60) AS passed,
       CASE WHEN roc_auc IS NULL OR roc_auc < 0.75 THEN 'roc_auc' WHEN recall < 0.60 THEN 'recall' END AS reason
FROM metrics
