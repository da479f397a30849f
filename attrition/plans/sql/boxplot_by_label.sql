-- Quartiles, 1.5-IQR whiskers and outlier counts per numeric column and churn class.
WITH v AS ({{_numeric_view}}),
l AS (UNPIVOT (SELECT tenure, "MonthlyCharges", "TotalCharges", churn_class FROM v) ON tenure, "MonthlyCharges", "TotalCharges" INTO NAME column_name VALUE x),
q AS (
  SELECT column_name, churn_class, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM l GROUP BY ALL
)
SELECT q.column_name, q.churn_class AS churn, q1, median, q3,
       min(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (WHERE x >= q1 - 1.5 * (q3 - q1) AND x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1))::BIGINT AS n_outliers
FROM q JOIN l USING (column_name, churn_class)
GROUP BY q.column_name, q.churn_class, q1, median, q3
