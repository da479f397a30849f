-- One row per distinct event and violated field of the scoring-record contract.
SELECT event_id, v.field, v.type FROM (SELECT event_id, unnest(violations) AS v FROM ({{_event_checks}}))
