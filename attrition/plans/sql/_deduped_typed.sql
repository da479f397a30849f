SELECT "customerID", gender, "SeniorCitizen", "Partner", "Dependents", tenure, "PhoneService", "MultipleLines", "InternetService",
       "OnlineSecurity", "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV", "StreamingMovies", "Contract",
       "PaperlessBilling", "PaymentMethod",
       CASE WHEN NOT isnan("MonthlyCharges") THEN "MonthlyCharges" END AS "MonthlyCharges",
       CASE WHEN regexp_full_match(regexp_replace("TotalCharges", '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_replace("TotalCharges", '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS "TotalCharges",
       CASE lower(regexp_replace("Churn", '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE error('cannot encode label ' || coalesce("Churn", 'NULL')) END::INTEGER AS "Churn",
       "Notes"
FROM (SELECT DISTINCT * FROM customer_snapshot)
