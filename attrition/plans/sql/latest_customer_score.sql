-- Newest valid score per customer (latest arrival, ties to the larger event id).
SELECT customer_ref, arg_max(event_id, (received_at, event_id)) AS event_id, timezone('UTC', max(received_at)) AS received_at,
       arg_max(churn_probability, (received_at, event_id)) AS churn_probability,
       arg_max(churn_prediction, (received_at, event_id)) AS churn_prediction
FROM ({{_event_scores}}) WHERE valid AND customer_ref IS NOT NULL GROUP BY customer_ref
