-- Per file: header check, blank lines, data lines, rows loaded and lines quarantined.
WITH l AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
  FROM export_lines
), f AS (
  SELECT file_name, line_no, text,
         len(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1)) AS n_fields,
         regexp_full_match(text, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AS blank
  FROM l
), h AS (
  SELECT file_name, n_fields AS width,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1),
                        lambda x: CASE WHEN x LIKE '"%"' AND len(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END) AS header
  FROM f WHERE line_no = 1
), m AS (
  SELECT file_name, width,
         list_sort(list_filter(['customerID', 'gender', 'SeniorCitizen', 'Partner', 'Dependents', 'tenure', 'PhoneService',
           'MultipleLines', 'InternetService', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV',
           'StreamingMovies', 'Contract', 'PaperlessBilling', 'PaymentMethod', 'MonthlyCharges', 'TotalCharges', 'Churn'],
           lambda c: NOT list_contains(header, c))) AS missing_columns
  FROM h
)
SELECT m.file_name, len(missing_columns) = 0 AS header_ok, missing_columns,
       count(f.line_no) FILTER (WHERE f.blank)::BIGINT AS blank_lines,
       count(f.line_no) FILTER (WHERE NOT f.blank)::BIGINT AS data_lines,
       CASE WHEN len(missing_columns) = 0 THEN count(f.line_no) FILTER (WHERE NOT f.blank AND f.n_fields = m.width) ELSE 0 END::BIGINT AS loaded,
       CASE WHEN len(missing_columns) = 0 THEN count(f.line_no) FILTER (WHERE NOT f.blank AND f.n_fields <> m.width) ELSE 0 END::BIGINT AS quarantined
FROM m LEFT JOIN f ON f.file_name = m.file_name AND f.line_no > 1
GROUP BY m.file_name, missing_columns, m.width
