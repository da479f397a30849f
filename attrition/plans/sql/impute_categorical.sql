-- Null count and most frequent value (ties to the smallest) per text column kept after cleaning, except churn and totalcharges.
WITH t AS ({{_deduped_typed}})
SELECT 'customerid' AS column_name, (SELECT count(*) FROM t WHERE "customerID" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "customerID" AS v, count(*) AS n FROM t WHERE "customerID" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'gender' AS column_name, (SELECT count(*) FROM t WHERE "gender" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "gender" AS v, count(*) AS n FROM t WHERE "gender" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'partner' AS column_name, (SELECT count(*) FROM t WHERE "Partner" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "Partner" AS v, count(*) AS n FROM t WHERE "Partner" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'dependents' AS column_name, (SELECT count(*) FROM t WHERE "Dependents" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "Dependents" AS v, count(*) AS n FROM t WHERE "Dependents" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'phoneservice' AS column_name, (SELECT count(*) FROM t WHERE "PhoneService" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "PhoneService" AS v, count(*) AS n FROM t WHERE "PhoneService" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'multiplelines' AS column_name, (SELECT count(*) FROM t WHERE "MultipleLines" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "MultipleLines" AS v, count(*) AS n FROM t WHERE "MultipleLines" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'internetservice' AS column_name, (SELECT count(*) FROM t WHERE "InternetService" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "InternetService" AS v, count(*) AS n FROM t WHERE "InternetService" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'onlinesecurity' AS column_name, (SELECT count(*) FROM t WHERE "OnlineSecurity" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "OnlineSecurity" AS v, count(*) AS n FROM t WHERE "OnlineSecurity" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'onlinebackup' AS column_name, (SELECT count(*) FROM t WHERE "OnlineBackup" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "OnlineBackup" AS v, count(*) AS n FROM t WHERE "OnlineBackup" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'deviceprotection' AS column_name, (SELECT count(*) FROM t WHERE "DeviceProtection" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "DeviceProtection" AS v, count(*) AS n FROM t WHERE "DeviceProtection" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'techsupport' AS column_name, (SELECT count(*) FROM t WHERE "TechSupport" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "TechSupport" AS v, count(*) AS n FROM t WHERE "TechSupport" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'streamingtv' AS column_name, (SELECT count(*) FROM t WHERE "StreamingTV" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "StreamingTV" AS v, count(*) AS n FROM t WHERE "StreamingTV" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'streamingmovies' AS column_name, (SELECT count(*) FROM t WHERE "StreamingMovies" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "StreamingMovies" AS v, count(*) AS n FROM t WHERE "StreamingMovies" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'contract' AS column_name, (SELECT count(*) FROM t WHERE "Contract" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "Contract" AS v, count(*) AS n FROM t WHERE "Contract" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'paperlessbilling' AS column_name, (SELECT count(*) FROM t WHERE "PaperlessBilling" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "PaperlessBilling" AS v, count(*) AS n FROM t WHERE "PaperlessBilling" IS NOT NULL GROUP BY 1)) AS fill_value
UNION ALL
SELECT 'paymentmethod' AS column_name, (SELECT count(*) FROM t WHERE "PaymentMethod" IS NULL)::BIGINT AS null_count, (SELECT arg_min(v, (-n, v)) FROM (SELECT "PaymentMethod" AS v, count(*) AS n FROM t WHERE "PaymentMethod" IS NOT NULL GROUP BY 1)) AS fill_value
