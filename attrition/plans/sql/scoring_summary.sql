-- Scored events per channel: count, flagged and flagged percentage.
SELECT channel, count(*)::BIGINT AS scored, count(*) FILTER (WHERE churn_prediction = 1)::BIGINT AS flagged,
       floor(100.0 * count(*) FILTER (WHERE churn_prediction = 1) / count(*) * 100 + 0.5) / 100 AS flagged_pct
FROM ({{_event_scores}}) WHERE valid GROUP BY channel
