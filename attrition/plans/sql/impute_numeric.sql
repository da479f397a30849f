-- Null count and interpolated median per numeric column over the distinct rows.
WITH t AS ({{_deduped_typed}})
SELECT 'seniorcitizen' AS column_name, (count(*) FILTER (WHERE "SeniorCitizen" IS NULL))::BIGINT AS null_count, quantile_cont("SeniorCitizen", 0.5)::DOUBLE AS fill_value FROM t
UNION ALL
SELECT 'tenure' AS column_name, (count(*) FILTER (WHERE "tenure" IS NULL))::BIGINT AS null_count, quantile_cont("tenure", 0.5)::DOUBLE AS fill_value FROM t
UNION ALL
SELECT 'monthlycharges' AS column_name, (count(*) FILTER (WHERE "MonthlyCharges" IS NULL))::BIGINT AS null_count, quantile_cont("MonthlyCharges", 0.5)::DOUBLE AS fill_value FROM t
UNION ALL
SELECT 'totalcharges' AS column_name, (count(*) FILTER (WHERE "TotalCharges" IS NULL))::BIGINT AS null_count, quantile_cont("TotalCharges", 0.5)::DOUBLE AS fill_value FROM t
