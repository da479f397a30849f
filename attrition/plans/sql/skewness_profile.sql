-- Bias-corrected skewness G1 per numeric column with a direction flag.
WITH v AS ({{_numeric_view}}),
l AS (UNPIVOT (SELECT "SeniorCitizen", tenure, "MonthlyCharges", "TotalCharges" FROM v) ON COLUMNS(*) INTO NAME column_name VALUE x),
m AS (SELECT column_name, count(x) AS n, avg(x) AS mu, min(x) AS mn, max(x) AS mx FROM l GROUP BY column_name),
c AS (
  SELECT l.column_name, n, mn, mx, avg(power(x - mu, 2)) AS m2, avg(power(x - mu, 3)) AS m3
  FROM l JOIN m USING (column_name) GROUP BY l.column_name, n, mn, mx
),
s AS (
  SELECT column_name, n,
         CASE WHEN n < 3 THEN NULL WHEN mn = mx THEN 0.0
              ELSE m3 / power(m2, 1.5) * sqrt(n * (n - 1.0)) / (n - 2.0) END AS skew
  FROM c
)
SELECT column_name, n::BIGINT AS n, skew,
       CASE WHEN skew > 1 THEN 'right' WHEN skew < -1 THEN 'left' ELSE 'symmetric' END AS direction
FROM s
