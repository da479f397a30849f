-- Kaplan-Meier retention per contract: each customer counts with the contract of the row of longest tenure.
WITH r AS (SELECT "customerID" AS id, tenure, lower(regexp_replace("Contract", '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS contract, lower(regexp_replace("Churn", '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS churn FROM customer_snapshot),
c AS (
  SELECT id, max(tenure) FILTER (tenure >= 0) AS tenure, coalesce(bool_or(churn = 'yes'), false) AS gone FROM r GROUP BY id
),
k AS (
  SELECT c.id, c.tenure, c.gone, coalesce(min(r.contract), 'unknown') AS contract
  FROM c JOIN r ON r.id = c.id AND r.tenure = c.tenure GROUP BY ALL
),
m AS (SELECT DISTINCT contract, tenure FROM k),
n AS (
  SELECT m.contract, m.tenure, count(*) AS at_risk, count(*) FILTER (k.tenure = m.tenure AND k.gone) AS churned
  FROM m JOIN k ON k.contract = m.contract AND k.tenure >= m.tenure GROUP BY ALL
)
SELECT a.contract, a.tenure, a.at_risk, a.churned, product(1 - b.churned / b.at_risk) AS retained
FROM n a JOIN n b ON b.contract = a.contract AND b.tenure <= a.tenure GROUP BY ALL
