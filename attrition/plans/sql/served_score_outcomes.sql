-- The latest served score of each customer and channel against whether the customer churned.
WITH o AS (SELECT "customerID" AS customer_ref, max((coalesce(lower(regexp_replace("Churn", '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '') = 'yes')::INTEGER) AS churn FROM customer_snapshot GROUP BY ALL),
e AS (
  SELECT channel, customer_ref, churn_probability AS p, churn_prediction AS flag FROM ({{_event_scores}}) WHERE valid
  QUALIFY row_number() OVER (PARTITION BY channel, customer_ref ORDER BY received_at DESC, event_id DESC) = 1
),
j AS (SELECT * FROM e JOIN o USING (customer_ref)),
a AS (
  SELECT x.channel, avg(CASE WHEN x.p > y.p THEN 1.0 WHEN x.p = y.p THEN 0.5 ELSE 0.0 END) AS roc_auc
  FROM j x JOIN j y ON x.channel = y.channel AND x.churn = 1 AND y.churn = 0 GROUP BY ALL
)
SELECT channel, count(*) AS customers, count(*) FILTER (churn = 1) AS churned, count(*) FILTER (flag = 1) AS flagged,
       coalesce(count(*) FILTER (churn = 1 AND flag = 1) / nullif(count(*) FILTER (flag = 1), 0), 0.0) AS precision,
       coalesce(count(*) FILTER (churn = 1 AND flag = 1) / nullif(count(*) FILTER (churn = 1), 0), 0.0) AS recall,
       any_value(roc_auc) AS roc_auc
FROM j LEFT JOIN a USING (channel) GROUP BY channel
