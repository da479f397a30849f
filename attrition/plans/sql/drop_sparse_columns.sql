-- Null share per column (NaN counts as null); dropped when strictly above 0.5.
SELECT column_name, null_share, null_share > 0.5 AS dropped FROM (
  SELECT 'customerID' AS column_name, (count(*) FILTER (WHERE "customerID" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'gender' AS column_name, (count(*) FILTER (WHERE "gender" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'SeniorCitizen' AS column_name, (count(*) FILTER (WHERE "SeniorCitizen" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'Partner' AS column_name, (count(*) FILTER (WHERE "Partner" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'Dependents' AS column_name, (count(*) FILTER (WHERE "Dependents" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'tenure' AS column_name, (count(*) FILTER (WHERE "tenure" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'PhoneService' AS column_name, (count(*) FILTER (WHERE "PhoneService" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'MultipleLines' AS column_name, (count(*) FILTER (WHERE "MultipleLines" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'InternetService' AS column_name, (count(*) FILTER (WHERE "InternetService" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'OnlineSecurity' AS column_name, (count(*) FILTER (WHERE "OnlineSecurity" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'OnlineBackup' AS column_name, (count(*) FILTER (WHERE "OnlineBackup" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'DeviceProtection' AS column_name, (count(*) FILTER (WHERE "DeviceProtection" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'TechSupport' AS column_name, (count(*) FILTER (WHERE "TechSupport" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'StreamingTV' AS column_name, (count(*) FILTER (WHERE "StreamingTV" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'StreamingMovies' AS column_name, (count(*) FILTER (WHERE "StreamingMovies" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'Contract' AS column_name, (count(*) FILTER (WHERE "Contract" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'PaperlessBilling' AS column_name, (count(*) FILTER (WHERE "PaperlessBilling" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'PaymentMethod' AS column_name, (count(*) FILTER (WHERE "PaymentMethod" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'MonthlyCharges' AS column_name, (count(*) FILTER (WHERE "MonthlyCharges" IS NULL OR isnan("MonthlyCharges")))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'TotalCharges' AS column_name, (count(*) FILTER (WHERE "TotalCharges" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'Churn' AS column_name, (count(*) FILTER (WHERE "Churn" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot
  UNION ALL SELECT 'Notes' AS column_name, (count(*) FILTER (WHERE "Notes" IS NULL))::DOUBLE / count(*) AS null_share FROM customer_snapshot)
