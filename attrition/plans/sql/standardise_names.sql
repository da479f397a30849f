-- Standard names: stripped, lower-cased, each run of white space or hyphens turned into '_'.
SELECT (row_number() OVER () - 1)::INTEGER AS position, column_name AS source_name,
       regexp_replace(lower(trim(column_name)), '[\s\-]+', '_', 'g') AS clean_name
FROM (DESCRIBE customer_snapshot)
