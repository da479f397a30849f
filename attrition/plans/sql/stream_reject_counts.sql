-- Distinct events per channel, violated field and violation type.
SELECT channel, v.field, v.type, count(*)::BIGINT AS events
FROM (SELECT channel, unnest(violations) AS v FROM ({{_event_checks}})) GROUP BY ALL
