-- Per column: type, non-null count, null count (NaN included) and null percentage.
WITH t AS (SELECT count(*) AS n FROM customer_snapshot),
u AS (
  UNPIVOT (SELECT
    count(*) FILTER (WHERE "customerID" IS NULL) AS "customerID", count(*) FILTER (WHERE gender IS NULL) AS gender,
    count(*) FILTER (WHERE "SeniorCitizen" IS NULL) AS "SeniorCitizen", count(*) FILTER (WHERE "Partner" IS NULL) AS "Partner",
    count(*) FILTER (WHERE "Dependents" IS NULL) AS "Dependents", count(*) FILTER (WHERE tenure IS NULL) AS tenure,
    count(*) FILTER (WHERE "PhoneService" IS NULL) AS "PhoneService", count(*) FILTER (WHERE "MultipleLines" IS NULL) AS "MultipleLines",
    count(*) FILTER (WHERE "InternetService" IS NULL) AS "InternetService", count(*) FILTER (WHERE "OnlineSecurity" IS NULL) AS "OnlineSecurity",
    count(*) FILTER (WHERE "OnlineBackup" IS NULL) AS "OnlineBackup", count(*) FILTER (WHERE "DeviceProtection" IS NULL) AS "DeviceProtection",
    count(*) FILTER (WHERE "TechSupport" IS NULL) AS "TechSupport", count(*) FILTER (WHERE "StreamingTV" IS NULL) AS "StreamingTV",
    count(*) FILTER (WHERE "StreamingMovies" IS NULL) AS "StreamingMovies", count(*) FILTER (WHERE "Contract" IS NULL) AS "Contract",
    count(*) FILTER (WHERE "PaperlessBilling" IS NULL) AS "PaperlessBilling", count(*) FILTER (WHERE "PaymentMethod" IS NULL) AS "PaymentMethod",
    count(*) FILTER (WHERE "MonthlyCharges" IS NULL OR isnan("MonthlyCharges")) AS "MonthlyCharges",
    count(*) FILTER (WHERE "TotalCharges" IS NULL) AS "TotalCharges", count(*) FILTER (WHERE "Churn" IS NULL) AS "Churn",
    count(*) FILTER (WHERE "Notes" IS NULL) AS "Notes"
  FROM customer_snapshot) ON COLUMNS(*) INTO NAME column_name VALUE null_count
)
SELECT column_name,
       CASE WHEN column_name IN ('SeniorCitizen', 'tenure') THEN 'int' WHEN column_name = 'MonthlyCharges' THEN 'double' ELSE 'string' END AS data_type,
       (n - null_count)::BIGINT AS non_null, null_count::BIGINT AS null_count,
       floor(100.0 * null_count / n * 100 + 0.5) / 100 AS null_pct
FROM u, t
