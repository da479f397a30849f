-- Per text column except Churn: distinct non-null count, most frequent value (ties to smallest) and its share.
WITH l AS ({{_text_long}}),
cols AS (SELECT unnest(['customerID', 'gender', 'Partner', 'Dependents', 'PhoneService', 'MultipleLines', 'InternetService',
                        'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV', 'StreamingMovies',
                        'Contract', 'PaperlessBilling', 'PaymentMethod', 'TotalCharges', 'Notes']) AS column_name),
c AS (SELECT column_name, value, count(*) AS n FROM l GROUP BY ALL),
s AS (
  SELECT column_name, count(*) AS unique_vals, sum(n) AS non_null,
         arg_min(value, (-n, value)) AS top_value, max(n) AS top_n
  FROM c GROUP BY column_name
)
SELECT cols.column_name, coalesce(unique_vals, 0)::BIGINT AS unique_vals, coalesce(top_value, 'N/A') AS top_value,
       floor(100.0 * top_n / non_null * 10 + 0.5) / 10 AS top_freq_pct
FROM cols LEFT JOIN s USING (column_name)
