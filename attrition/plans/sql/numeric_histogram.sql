-- Thirty equal-width bins per numeric column (SeniorCitizen skipped), last bin closed, empty bins kept.
WITH v AS ({{_numeric_view}}),
l AS (UNPIVOT (SELECT tenure, "MonthlyCharges", "TotalCharges" FROM v) ON COLUMNS(*) INTO NAME column_name VALUE x),
r AS (
  SELECT column_name,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS a,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS b
  FROM l GROUP BY column_name
),
bins AS (
  SELECT column_name, k AS bin, a + k * ((b - a) / 30) AS lower, a + (k + 1) * ((b - a) / 30) AS upper, b
  FROM r, (SELECT range AS k FROM range(0, 30))
)
SELECT bins.column_name, bin::INTEGER AS bin, lower, upper,
       count(l.x)::BIGINT AS count
FROM bins LEFT JOIN l ON l.column_name = bins.column_name
  AND l.x >= lower AND (l.x < upper OR bin = 29)
GROUP BY bins.column_name, bin, lower, upper
