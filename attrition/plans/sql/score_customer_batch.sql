-- Every customer row (names lower-cased) with the fixed linear model's probability, decision and label.
WITH r0 AS (SELECT row_number() OVER () AS _row, "customerID" AS customerid, "gender" AS gender, "SeniorCitizen" AS seniorcitizen, "Partner" AS partner, "Dependents" AS dependents, "tenure" AS tenure, "PhoneService" AS phoneservice, "MultipleLines" AS multiplelines, "InternetService" AS internetservice, "OnlineSecurity" AS onlinesecurity, "OnlineBackup" AS onlinebackup, "DeviceProtection" AS deviceprotection, "TechSupport" AS techsupport, "StreamingTV" AS streamingtv, "StreamingMovies" AS streamingmovies, "Contract" AS contract, "PaperlessBilling" AS paperlessbilling, "PaymentMethod" AS paymentmethod, "MonthlyCharges" AS monthlycharges, "TotalCharges" AS totalcharges, "Churn" AS churn, "Notes" AS notes FROM customer_snapshot),
w AS (SELECT lower(trim(feature)) AS feature, level, sum(weight) AS weight FROM score_weights GROUP BY ALL),
x AS (
  SELECT r.*, CASE WHEN regexp_full_match(regexp_replace(r.totalcharges, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(r.totalcharges, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS _tc,
         (SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'intercept')
         + (SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'seniorcitizen' AND level IS NULL) * r.seniorcitizen + (SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'tenure' AND level IS NULL) * r.tenure
         + (SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'monthlycharges' AND level IS NULL) * r.monthlycharges + (SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'totalcharges' AND level IS NULL) * (CASE WHEN regexp_full_match(regexp_replace(r.totalcharges, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(r.totalcharges, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END)
         + coalesce((SELECT sum(weight) FROM w WHERE feature = 'gender' AND level = lower(regexp_replace(r.gender, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'partner' AND level = lower(regexp_replace(r.partner, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'dependents' AND level = lower(regexp_replace(r.dependents, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'phoneservice' AND level = lower(regexp_replace(r.phoneservice, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'multiplelines' AND level = lower(regexp_replace(r.multiplelines, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'internetservice' AND level = lower(regexp_replace(r.internetservice, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'onlinesecurity' AND level = lower(regexp_replace(r.onlinesecurity, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'onlinebackup' AND level = lower(regexp_replace(r.onlinebackup, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'deviceprotection' AND level = lower(regexp_replace(r.deviceprotection, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'techsupport' AND level = lower(regexp_replace(r.techsupport, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'streamingtv' AND level = lower(regexp_replace(r.streamingtv, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'streamingmovies' AND level = lower(regexp_replace(r.streamingmovies, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'contract' AND level = lower(regexp_replace(r.contract, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'paperlessbilling' AND level = lower(regexp_replace(r.paperlessbilling, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) + coalesce((SELECT sum(weight) FROM w WHERE feature = 'paymentmethod' AND level = lower(regexp_replace(r.paymentmethod, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))), 0) AS lo
  FROM r0 r
),
s AS (
  SELECT *, CASE WHEN seniorcitizen IS NOT NULL AND tenure IS NOT NULL AND monthlycharges IS NOT NULL AND NOT isnan(monthlycharges)
                  AND _tc IS NOT NULL THEN 1.0 / (1.0 + exp(-lo)) END AS p
  FROM x
)
SELECT customerid, gender, seniorcitizen, partner, dependents, tenure, phoneservice, multiplelines, internetservice, onlinesecurity, onlinebackup, deviceprotection, techsupport, streamingtv, streamingmovies, contract, paperlessbilling, paymentmethod, monthlycharges, totalcharges, churn, notes,
       floor(p * 10000 + 0.5) / 10000 AS churn_probability,
       (p >= 0.5)::INTEGER AS churn_prediction,
       CASE WHEN p >= 0.5 THEN 'Churn' WHEN p IS NOT NULL THEN 'No Churn' END AS churn_label
FROM s
