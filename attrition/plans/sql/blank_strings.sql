-- Per text column: non-null values that are empty or only white space.
UNPIVOT (SELECT
  count(*) FILTER (WHERE regexp_full_match("customerID", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "customerID",
  count(*) FILTER (WHERE regexp_full_match(gender, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS gender,
  count(*) FILTER (WHERE regexp_full_match("Partner", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "Partner",
  count(*) FILTER (WHERE regexp_full_match("Dependents", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "Dependents",
  count(*) FILTER (WHERE regexp_full_match("PhoneService", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "PhoneService",
  count(*) FILTER (WHERE regexp_full_match("MultipleLines", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "MultipleLines",
  count(*) FILTER (WHERE regexp_full_match("InternetService", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "InternetService",
  count(*) FILTER (WHERE regexp_full_match("OnlineSecurity", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "OnlineSecurity",
  count(*) FILTER (WHERE regexp_full_match("OnlineBackup", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "OnlineBackup",
  count(*) FILTER (WHERE regexp_full_match("DeviceProtection", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "DeviceProtection",
  count(*) FILTER (WHERE regexp_full_match("TechSupport", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "TechSupport",
  count(*) FILTER (WHERE regexp_full_match("StreamingTV", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "StreamingTV",
  count(*) FILTER (WHERE regexp_full_match("StreamingMovies", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "StreamingMovies",
  count(*) FILTER (WHERE regexp_full_match("Contract", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "Contract",
  count(*) FILTER (WHERE regexp_full_match("PaperlessBilling", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "PaperlessBilling",
  count(*) FILTER (WHERE regexp_full_match("PaymentMethod", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "PaymentMethod",
  count(*) FILTER (WHERE regexp_full_match("TotalCharges", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "TotalCharges",
  count(*) FILTER (WHERE regexp_full_match("Churn", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "Churn",
  count(*) FILTER (WHERE regexp_full_match("Notes", '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*')) AS "Notes"
FROM customer_snapshot) ON COLUMNS(*) INTO NAME column_name VALUE blank_count
