-- Customers, churn rate (4 decimals) and mean monthly spend (2 decimals) per contract and tenure band.
WITH f AS ({{build_feature_table}})
SELECT contract, tenure_group, count(*)::BIGINT AS customers,
       sign(avg(churn)) * floor(abs(avg(churn)) * 10000 + 0.5) / 10000 AS churn_rate,
       sign(avg(avg_monthly_spend)) * floor(abs(avg(avg_monthly_spend)) * 100 + 0.5) / 100 AS mean_monthly_spend
FROM f GROUP BY contract, tenure_group
