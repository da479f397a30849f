-- Valid distinct events with their threshold and fixed-model scores.
SELECT event_id, timezone('UTC', received_at) AS received_at, customer_ref, t_used AS threshold, churn_probability, churn_prediction, churn_label
FROM ({{_event_scores}}) WHERE valid
