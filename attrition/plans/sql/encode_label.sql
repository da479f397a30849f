-- Churn stripped and lower-cased: yes 1, no 0, anything else fails.
SELECT "customerID", "Churn" AS raw_label,
       (CASE lower(regexp_replace("Churn", '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) WHEN 'yes' THEN 1 WHEN 'no' THEN 0 ELSE error('cannot encode label ' || coalesce("Churn", 'NULL')) END)::INTEGER AS label
FROM customer_snapshot
