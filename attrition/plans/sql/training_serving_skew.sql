-- Per scoring field: how far apart its values lie in the distinct training rows and in valid served events.
WITH t AS ({{_deduped_typed}}),
s AS (SELECT * FROM ({{_event_checks}}) WHERE valid),
numbers AS (
  SELECT field, value, 0 AS side FROM (UNPIVOT (SELECT "SeniorCitizen"::DOUBLE AS seniorcitizen, "tenure"::DOUBLE AS tenure, "MonthlyCharges"::DOUBLE AS monthlycharges, "TotalCharges"::DOUBLE AS totalcharges FROM t) ON COLUMNS(*) INTO NAME field VALUE value)
  UNION ALL
  SELECT field, value, 1 FROM (UNPIVOT (SELECT t_seniorcitizen::DOUBLE AS seniorcitizen, t_tenure::DOUBLE AS tenure, t_monthlycharges::DOUBLE AS monthlycharges, t_totalcharges::DOUBLE AS totalcharges FROM s) ON COLUMNS(*) INTO NAME field VALUE value)
),
texts AS (
  SELECT field, value, 0 AS side FROM (UNPIVOT (SELECT "gender" AS gender, "Partner" AS partner, "Dependents" AS dependents, "PhoneService" AS phoneservice, "MultipleLines" AS multiplelines, "InternetService" AS internetservice, "OnlineSecurity" AS onlinesecurity, "OnlineBackup" AS onlinebackup, "DeviceProtection" AS deviceprotection, "TechSupport" AS techsupport, "StreamingTV" AS streamingtv, "StreamingMovies" AS streamingmovies, "Contract" AS contract, "PaperlessBilling" AS paperlessbilling, "PaymentMethod" AS paymentmethod FROM t) ON COLUMNS(*) INTO NAME field VALUE value)
  UNION ALL
  SELECT field, value, 1 FROM (UNPIVOT (SELECT t_gender AS gender, t_partner AS partner, t_dependents AS dependents, t_phoneservice AS phoneservice, t_multiplelines AS multiplelines, t_internetservice AS internetservice, t_onlinesecurity AS onlinesecurity, t_onlinebackup AS onlinebackup, t_deviceprotection AS deviceprotection, t_techsupport AS techsupport, t_streamingtv AS streamingtv, t_streamingmovies AS streamingmovies, t_contract AS contract, t_paperlessbilling AS paperlessbilling, t_paymentmethod AS paymentmethod FROM s) ON COLUMNS(*) INTO NAME field VALUE value)
),
number_counts AS (SELECT field, value, count(*) FILTER (side = 0) AS a, count(*) FILTER (side = 1) AS b FROM numbers GROUP BY field, value),
text_counts AS (
  SELECT field, lower(regexp_replace(value, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS value, count(*) FILTER (side = 0) AS a, count(*) FILTER (side = 1) AS b
  FROM texts GROUP BY ALL
),
shares AS (
  SELECT field, sum(a) OVER f AS na, sum(b) OVER f AS nb, sum(a) OVER up / nullif(sum(a) OVER f, 0) AS pa, sum(b) OVER up / nullif(sum(b) OVER f, 0) AS pb
  FROM number_counts WINDOW f AS (PARTITION BY field), up AS (PARTITION BY field ORDER BY value)
),
found AS (
  SELECT field, na, nb, max(abs(pa - pb)) AS distance FROM shares GROUP BY ALL
  UNION ALL
  SELECT field, sum(a), sum(b), CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN sum(abs(a / ta - b / tb)) / 2 END
  FROM (SELECT *, nullif(sum(a) OVER (PARTITION BY field), 0) AS ta, nullif(sum(b) OVER (PARTITION BY field), 0) AS tb FROM text_counts) GROUP BY field
)
SELECT field, coalesce(na, 0)::BIGINT AS training_values, coalesce(nb, 0)::BIGINT AS served_values, distance
FROM (SELECT unnest(['gender', 'seniorcitizen', 'partner', 'dependents', 'tenure', 'phoneservice', 'multiplelines', 'internetservice', 'onlinesecurity', 'onlinebackup', 'deviceprotection', 'techsupport', 'streamingtv', 'streamingmovies', 'contract', 'paperlessbilling', 'paymentmethod', 'monthlycharges', 'totalcharges']) AS field) LEFT JOIN found USING (field)
