-- Per distinct request: rejected, or ok with scores in record order.
WITH e AS ({{_envelopes}}),
s AS ({{_envelope_scores}}),
bad AS (SELECT request_id, count(*) FILTER (WHERE NOT valid) AS n_bad FROM s GROUP BY request_id),
preds AS (
  SELECT request_id, count(*) AS n,
         list({'churn': churn_prediction, 'probability': churn_probability, 'label': churn_label, 'threshold': t_used} ORDER BY pos) AS predictions
  FROM s GROUP BY request_id
),
r AS (SELECT e.request_id, e.client_id, CASE WHEN NOT e.obj THEN 'bad_json'
            WHEN e.customers IS NULL OR json_array_length(e.customers) = 0 THEN 'no_customers'
            WHEN e.t_present AND (e.t_value IS NULL OR NOT (e.t_value >= 0 AND e.t_value <= 1)) THEN 'bad_threshold'
            WHEN coalesce(bad.n_bad, 0) > 0 THEN 'bad_record' END AS reason FROM e LEFT JOIN bad USING (request_id))
SELECT r.request_id, r.client_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status,
       CASE WHEN reason IS NULL THEN n::INTEGER END AS scored,
       CASE WHEN reason IS NULL THEN predictions END AS predictions
FROM r LEFT JOIN preds USING (request_id)
