-- Each feature row as (churn, features): scaled numbers and drop-first indicators in encoder position order.
WITH f AS (SELECT row_number() OVER () AS _row, * FROM ({{build_feature_table}})),
enc AS ({{fit_preprocessor}}),
fn AS (SELECT _row, seniorcitizen::DOUBLE AS seniorcitizen, tenure::DOUBLE AS tenure, monthlycharges::DOUBLE AS monthlycharges, totalcharges::DOUBLE AS totalcharges, avg_monthly_spend::DOUBLE AS avg_monthly_spend, service_count::DOUBLE AS service_count, contract_risk_score::DOUBLE AS contract_risk_score, is_digital_only::DOUBLE AS is_digital_only FROM f),
nums AS (SELECT * FROM fn UNPIVOT INCLUDE NULLS (x FOR source_column IN (seniorcitizen, tenure, monthlycharges, totalcharges, avg_monthly_spend, service_count, contract_risk_score, is_digital_only))),
ft AS (SELECT _row, gender, partner, dependents, phoneservice, multiplelines, internetservice, onlinesecurity, onlinebackup, deviceprotection, techsupport, streamingtv, streamingmovies, contract, paperlessbilling, paymentmethod, tenure_group FROM f),
txts AS (SELECT * FROM ft UNPIVOT INCLUDE NULLS (s FOR source_column IN (gender, partner, dependents, phoneservice, multiplelines, internetservice, onlinesecurity, onlinebackup, deviceprotection, techsupport, streamingtv, streamingmovies, contract, paperlessbilling, paymentmethod, tenure_group))),
vals AS (
  SELECT n._row, e.position, (coalesce(n.x, e.fill_number) - e.mean) / e.std AS v
  FROM nums n JOIN enc e ON e.source_column = n.source_column AND e.level IS NULL
  UNION ALL
  SELECT t._row, e.position, CASE WHEN coalesce(t.s, e.fill_text) = e.level THEN 1.0 ELSE 0.0 END
  FROM txts t JOIN enc e ON e.source_column = t.source_column AND e.level IS NOT NULL
)
SELECT f.churn, list(v ORDER BY position) AS features
FROM vals JOIN f USING (_row) GROUP BY f._row, f.churn
