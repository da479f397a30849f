-- Rows, columns, null cells (NaN included), churn rate from lower-cased unstripped 'yes', column names.
SELECT count(*)::BIGINT AS n_rows, 22::BIGINT AS n_cols,
  (count(*) FILTER (WHERE "customerID" IS NULL) + count(*) FILTER (WHERE gender IS NULL)
 + count(*) FILTER (WHERE "SeniorCitizen" IS NULL) + count(*) FILTER (WHERE "Partner" IS NULL)
 + count(*) FILTER (WHERE "Dependents" IS NULL) + count(*) FILTER (WHERE tenure IS NULL)
 + count(*) FILTER (WHERE "PhoneService" IS NULL) + count(*) FILTER (WHERE "MultipleLines" IS NULL)
 + count(*) FILTER (WHERE "InternetService" IS NULL) + count(*) FILTER (WHERE "OnlineSecurity" IS NULL)
 + count(*) FILTER (WHERE "OnlineBackup" IS NULL) + count(*) FILTER (WHERE "DeviceProtection" IS NULL)
 + count(*) FILTER (WHERE "TechSupport" IS NULL) + count(*) FILTER (WHERE "StreamingTV" IS NULL)
 + count(*) FILTER (WHERE "StreamingMovies" IS NULL) + count(*) FILTER (WHERE "Contract" IS NULL)
 + count(*) FILTER (WHERE "PaperlessBilling" IS NULL) + count(*) FILTER (WHERE "PaymentMethod" IS NULL)
 + count(*) FILTER (WHERE "MonthlyCharges" IS NULL OR isnan("MonthlyCharges")) + count(*) FILTER (WHERE "TotalCharges" IS NULL)
 + count(*) FILTER (WHERE "Churn" IS NULL) + count(*) FILTER (WHERE "Notes" IS NULL))::BIGINT AS n_missing,
  floor(100.0 * avg(CASE WHEN lower("Churn") = 'yes' THEN 1.0 ELSE 0.0 END) * 100 + 0.5) / 100 AS churn_rate_pct,
  ['customerID', 'gender', 'SeniorCitizen', 'Partner', 'Dependents', 'tenure', 'PhoneService', 'MultipleLines',
   'InternetService', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV',
   'StreamingMovies', 'Contract', 'PaperlessBilling', 'PaymentMethod', 'MonthlyCharges', 'TotalCharges', 'Churn', 'Notes'] AS source_columns
FROM customer_snapshot
