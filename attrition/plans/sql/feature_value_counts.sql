-- Rows per value of each discrete derived feature and churn class.
WITH f AS ({{build_feature_table}})
SELECT feature, value, churn, count(*)::BIGINT AS count FROM (
  SELECT 'tenure_group' AS feature, tenure_group AS value, churn FROM f
  UNION ALL SELECT 'service_count', service_count::VARCHAR, churn FROM f
  UNION ALL SELECT 'contract_risk_score', contract_risk_score::VARCHAR, churn FROM f
  UNION ALL SELECT 'is_digital_only', is_digital_only::VARCHAR, churn FROM f)
GROUP BY ALL
