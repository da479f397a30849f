-- Distinct rows of the raw export with the number of copies of each.
SELECT *, count(*)::BIGINT AS copies FROM customer_snapshot GROUP BY ALL
