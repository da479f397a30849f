-- Clean modelling table: distinct rows, numeric charges, 0/1 label, sparse Notes dropped, medians and modes filled, id dropped.
WITH t AS ({{_deduped_typed}})
SELECT coalesce("gender", (SELECT arg_min(v, (-n, v)) FROM (SELECT "gender" AS v, count(*) AS n FROM t WHERE "gender" IS NOT NULL GROUP BY 1))) AS gender,
       coalesce("SeniorCitizen"::DOUBLE, (SELECT quantile_cont("SeniorCitizen", 0.5) FROM t))::INTEGER AS seniorcitizen,
       coalesce("Partner", (SELECT arg_min(v, (-n, v)) FROM (SELECT "Partner" AS v, count(*) AS n FROM t WHERE "Partner" IS NOT NULL GROUP BY 1))) AS partner,
       coalesce("Dependents", (SELECT arg_min(v, (-n, v)) FROM (SELECT "Dependents" AS v, count(*) AS n FROM t WHERE "Dependents" IS NOT NULL GROUP BY 1))) AS dependents,
       coalesce("tenure"::DOUBLE, (SELECT quantile_cont("tenure", 0.5) FROM t)) AS tenure,
       coalesce("PhoneService", (SELECT arg_min(v, (-n, v)) FROM (SELECT "PhoneService" AS v, count(*) AS n FROM t WHERE "PhoneService" IS NOT NULL GROUP BY 1))) AS phoneservice,
       coalesce("MultipleLines", (SELECT arg_min(v, (-n, v)) FROM (SELECT "MultipleLines" AS v, count(*) AS n FROM t WHERE "MultipleLines" IS NOT NULL GROUP BY 1))) AS multiplelines,
       coalesce("InternetService", (SELECT arg_min(v, (-n, v)) FROM (SELECT "InternetService" AS v, count(*) AS n FROM t WHERE "InternetService" IS NOT NULL GROUP BY 1))) AS internetservice,
       coalesce("OnlineSecurity", (SELECT arg_min(v, (-n, v)) FROM (SELECT "OnlineSecurity" AS v, count(*) AS n FROM t WHERE "OnlineSecurity" IS NOT NULL GROUP BY 1))) AS onlinesecurity,
       coalesce("OnlineBackup", (SELECT arg_min(v, (-n, v)) FROM (SELECT "OnlineBackup" AS v, count(*) AS n FROM t WHERE "OnlineBackup" IS NOT NULL GROUP BY 1))) AS onlinebackup,
       coalesce("DeviceProtection", (SELECT arg_min(v, (-n, v)) FROM (SELECT "DeviceProtection" AS v, count(*) AS n FROM t WHERE "DeviceProtection" IS NOT NULL GROUP BY 1))) AS deviceprotection,
       coalesce("TechSupport", (SELECT arg_min(v, (-n, v)) FROM (SELECT "TechSupport" AS v, count(*) AS n FROM t WHERE "TechSupport" IS NOT NULL GROUP BY 1))) AS techsupport,
       coalesce("StreamingTV", (SELECT arg_min(v, (-n, v)) FROM (SELECT "StreamingTV" AS v, count(*) AS n FROM t WHERE "StreamingTV" IS NOT NULL GROUP BY 1))) AS streamingtv,
       coalesce("StreamingMovies", (SELECT arg_min(v, (-n, v)) FROM (SELECT "StreamingMovies" AS v, count(*) AS n FROM t WHERE "StreamingMovies" IS NOT NULL GROUP BY 1))) AS streamingmovies,
       coalesce("Contract", (SELECT arg_min(v, (-n, v)) FROM (SELECT "Contract" AS v, count(*) AS n FROM t WHERE "Contract" IS NOT NULL GROUP BY 1))) AS contract,
       coalesce("PaperlessBilling", (SELECT arg_min(v, (-n, v)) FROM (SELECT "PaperlessBilling" AS v, count(*) AS n FROM t WHERE "PaperlessBilling" IS NOT NULL GROUP BY 1))) AS paperlessbilling,
       coalesce("PaymentMethod", (SELECT arg_min(v, (-n, v)) FROM (SELECT "PaymentMethod" AS v, count(*) AS n FROM t WHERE "PaymentMethod" IS NOT NULL GROUP BY 1))) AS paymentmethod,
       coalesce("MonthlyCharges"::DOUBLE, (SELECT quantile_cont("MonthlyCharges", 0.5) FROM t)) AS monthlycharges,
       coalesce("TotalCharges"::DOUBLE, (SELECT quantile_cont("TotalCharges", 0.5) FROM t)) AS totalcharges,
       "Churn" AS churn
FROM t
