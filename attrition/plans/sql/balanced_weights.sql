-- Balanced class weights n / (2 * n_class) over the distinct rows.
WITH t AS ({{_deduped_typed}}), c AS (SELECT "Churn" AS label, count(*) AS n_class FROM t GROUP BY 1)
SELECT label, n_class::BIGINT AS n_class, (SELECT sum(n_class) FROM c) / (2.0 * n_class) AS weight FROM c
