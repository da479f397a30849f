-- Counts per (column, value, churn class) for text columns with at most 6 distinct non-null values.
WITH l AS (SELECT * FROM ({{_text_long}}) WHERE column_name <> 'customerID'),
k AS (SELECT column_name FROM l GROUP BY column_name HAVING count(DISTINCT value) <= 6)
SELECT column_name, value, churn_class AS churn, count(*)::BIGINT AS count
FROM l SEMI JOIN k USING (column_name)
GROUP BY ALL
