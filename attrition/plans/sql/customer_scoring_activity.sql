-- Per customer: events, valid, flagged, first and last arrival and the latest valid probability.
SELECT customer_ref, count(*)::BIGINT AS events, count(*) FILTER (WHERE valid)::BIGINT AS valid,
       count(*) FILTER (WHERE valid AND churn_prediction = 1)::BIGINT AS flagged,
       timezone('UTC', min(received_at)) AS first_received_at, timezone('UTC', max(received_at)) AS last_received_at,
       arg_max(churn_probability, (received_at, event_id)) FILTER (WHERE valid) AS last_probability
FROM ({{_event_scores}}) WHERE customer_ref IS NOT NULL GROUP BY customer_ref
