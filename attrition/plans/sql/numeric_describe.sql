-- Count, mean, sample std, min, interpolated quartiles and max per numeric column, rounded to 2 decimals.
WITH v AS ({{_numeric_view}}),
l AS (UNPIVOT (SELECT "SeniorCitizen", tenure, "MonthlyCharges", "TotalCharges" FROM v) ON COLUMNS(*) INTO NAME column_name VALUE x),
s AS (
  SELECT column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn,
         quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS mx
  FROM l GROUP BY column_name
)
SELECT column_name, n::BIGINT AS count,
       sign(mean) * floor(abs(mean) * 100 + 0.5) / 100 AS mean,
       sign(std) * floor(abs(std) * 100 + 0.5) / 100 AS std,
       sign(mn) * floor(abs(mn) * 100 + 0.5) / 100 AS min,
       sign(q25) * floor(abs(q25) * 100 + 0.5) / 100 AS q25,
       sign(q50) * floor(abs(q50) * 100 + 0.5) / 100 AS q50,
       sign(q75) * floor(abs(q75) * 100 + 0.5) / 100 AS q75,
       sign(mx) * floor(abs(mx) * 100 + 0.5) / 100 AS max
FROM s
