-- Rows and share per churn class, majority-to-minority ratio and severity.
WITH c AS (SELECT lower(regexp_replace("Churn", '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS churn, count(*) AS n FROM customer_snapshot GROUP BY 1),
t AS (SELECT sum(n) AS total, max(n)::DOUBLE / min(n) AS ratio FROM c)
SELECT churn, n::BIGINT AS count, floor(100.0 * n / total * 100 + 0.5) / 100 AS pct,
       floor(ratio * 100 + 0.5) / 100 AS ratio,
       CASE WHEN ratio < 3 THEN 'mild' WHEN ratio < 10 THEN 'moderate' ELSE 'severe' END AS severity
FROM c, t
