-- Per UTC arrival hour: distinct events, valid, flagged and flagged percentage.
SELECT date_trunc('hour', timezone('UTC', received_at)) AS window_start, count(*)::BIGINT AS events, count(*) FILTER (WHERE valid)::BIGINT AS valid,
       count(*) FILTER (WHERE valid AND churn_prediction = 1)::BIGINT AS flagged,
       CASE WHEN count(*) FILTER (WHERE valid) > 0 THEN floor(100.0 * count(*) FILTER (WHERE valid AND churn_prediction = 1)
            / count(*) FILTER (WHERE valid) * 100 + 0.5) / 100 END AS flagged_pct
FROM ({{_event_scores}}) GROUP BY 1
