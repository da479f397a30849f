-- Rejected envelopes per calling application and first reason.
WITH e AS ({{_envelopes}}),
bad AS (SELECT request_id, count(*) FILTER (WHERE NOT valid) AS n_bad FROM ({{_envelope_record_checks}}) GROUP BY request_id),
r AS (SELECT e.client_id, CASE WHEN NOT e.obj THEN 'bad_json'
            WHEN e.customers IS NULL OR json_array_length(e.customers) = 0 THEN 'no_customers'
            WHEN e.t_present AND (e.t_value IS NULL OR NOT (e.t_value >= 0 AND e.t_value <= 1)) THEN 'bad_threshold'
            WHEN coalesce(bad.n_bad, 0) > 0 THEN 'bad_record' END AS reason FROM e LEFT JOIN bad USING (request_id))
SELECT client_id, reason, count(*)::BIGINT AS requests FROM r WHERE reason IS NOT NULL GROUP BY ALL
