-- Typed rows of every well-formed data line of every file whose header names all required columns.
WITH l AS (
  SELECT file_name, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text FROM export_lines
), f AS (
  SELECT file_name, line_no, text,
         list_transform(regexp_extract_all(',' || text, ',("(?:[^"]|"")*"|[^,]*)', 1), lambda x: CASE WHEN x LIKE '"%"' AND len(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END) AS fields,
         regexp_full_match(text, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*') AS blank
  FROM l
), h AS (SELECT file_name, fields AS header FROM f WHERE line_no = 1),
ok AS (
  SELECT * FROM h WHERE len(list_filter(['customerID', 'gender', 'SeniorCitizen', 'Partner', 'Dependents', 'tenure', 'PhoneService',
           'MultipleLines', 'InternetService', 'OnlineSecurity', 'OnlineBackup', 'DeviceProtection', 'TechSupport', 'StreamingTV',
           'StreamingMovies', 'Contract', 'PaperlessBilling', 'PaymentMethod', 'MonthlyCharges', 'TotalCharges', 'Churn'],
           lambda c: NOT list_contains(header, c))) = 0
)
SELECT f.file_name, f.line_no,
       (CASE WHEN (CASE WHEN list_position(header, 'customerID') > 0 THEN fields[list_position(header, 'customerID')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'customerID') > 0 THEN fields[list_position(header, 'customerID')] END) END) AS "customerID",
       (CASE WHEN (CASE WHEN list_position(header, 'gender') > 0 THEN fields[list_position(header, 'gender')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'gender') > 0 THEN fields[list_position(header, 'gender')] END) END) AS "gender",
       CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'SeniorCitizen') > 0 THEN fields[list_position(header, 'SeniorCitizen')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'SeniorCitizen') > 0 THEN fields[list_position(header, 'SeniorCitizen')] END) END), '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'SeniorCitizen') > 0 THEN fields[list_position(header, 'SeniorCitizen')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'SeniorCitizen') > 0 THEN fields[list_position(header, 'SeniorCitizen')] END) END) AS INTEGER) END AS "SeniorCitizen",
       (CASE WHEN (CASE WHEN list_position(header, 'Partner') > 0 THEN fields[list_position(header, 'Partner')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'Partner') > 0 THEN fields[list_position(header, 'Partner')] END) END) AS "Partner",
       (CASE WHEN (CASE WHEN list_position(header, 'Dependents') > 0 THEN fields[list_position(header, 'Dependents')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'Dependents') > 0 THEN fields[list_position(header, 'Dependents')] END) END) AS "Dependents",
       CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'tenure') > 0 THEN fields[list_position(header, 'tenure')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'tenure') > 0 THEN fields[list_position(header, 'tenure')] END) END), '[+-]?[0-9]+') THEN TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'tenure') > 0 THEN fields[list_position(header, 'tenure')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'tenure') > 0 THEN fields[list_position(header, 'tenure')] END) END) AS INTEGER) END AS "tenure",
       (CASE WHEN (CASE WHEN list_position(header, 'PhoneService') > 0 THEN fields[list_position(header, 'PhoneService')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'PhoneService') > 0 THEN fields[list_position(header, 'PhoneService')] END) END) AS "PhoneService",
       (CASE WHEN (CASE WHEN list_position(header, 'MultipleLines') > 0 THEN fields[list_position(header, 'MultipleLines')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'MultipleLines') > 0 THEN fields[list_position(header, 'MultipleLines')] END) END) AS "MultipleLines",
       (CASE WHEN (CASE WHEN list_position(header, 'InternetService') > 0 THEN fields[list_position(header, 'InternetService')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'InternetService') > 0 THEN fields[list_position(header, 'InternetService')] END) END) AS "InternetService",
       (CASE WHEN (CASE WHEN list_position(header, 'OnlineSecurity') > 0 THEN fields[list_position(header, 'OnlineSecurity')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'OnlineSecurity') > 0 THEN fields[list_position(header, 'OnlineSecurity')] END) END) AS "OnlineSecurity",
       (CASE WHEN (CASE WHEN list_position(header, 'OnlineBackup') > 0 THEN fields[list_position(header, 'OnlineBackup')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'OnlineBackup') > 0 THEN fields[list_position(header, 'OnlineBackup')] END) END) AS "OnlineBackup",
       (CASE WHEN (CASE WHEN list_position(header, 'DeviceProtection') > 0 THEN fields[list_position(header, 'DeviceProtection')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'DeviceProtection') > 0 THEN fields[list_position(header, 'DeviceProtection')] END) END) AS "DeviceProtection",
       (CASE WHEN (CASE WHEN list_position(header, 'TechSupport') > 0 THEN fields[list_position(header, 'TechSupport')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'TechSupport') > 0 THEN fields[list_position(header, 'TechSupport')] END) END) AS "TechSupport",
       (CASE WHEN (CASE WHEN list_position(header, 'StreamingTV') > 0 THEN fields[list_position(header, 'StreamingTV')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'StreamingTV') > 0 THEN fields[list_position(header, 'StreamingTV')] END) END) AS "StreamingTV",
       (CASE WHEN (CASE WHEN list_position(header, 'StreamingMovies') > 0 THEN fields[list_position(header, 'StreamingMovies')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'StreamingMovies') > 0 THEN fields[list_position(header, 'StreamingMovies')] END) END) AS "StreamingMovies",
       (CASE WHEN (CASE WHEN list_position(header, 'Contract') > 0 THEN fields[list_position(header, 'Contract')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'Contract') > 0 THEN fields[list_position(header, 'Contract')] END) END) AS "Contract",
       (CASE WHEN (CASE WHEN list_position(header, 'PaperlessBilling') > 0 THEN fields[list_position(header, 'PaperlessBilling')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'PaperlessBilling') > 0 THEN fields[list_position(header, 'PaperlessBilling')] END) END) AS "PaperlessBilling",
       (CASE WHEN (CASE WHEN list_position(header, 'PaymentMethod') > 0 THEN fields[list_position(header, 'PaymentMethod')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'PaymentMethod') > 0 THEN fields[list_position(header, 'PaymentMethod')] END) END) AS "PaymentMethod",
       CASE WHEN regexp_full_match((CASE WHEN (CASE WHEN list_position(header, 'MonthlyCharges') > 0 THEN fields[list_position(header, 'MonthlyCharges')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'MonthlyCharges') > 0 THEN fields[list_position(header, 'MonthlyCharges')] END) END), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST((CASE WHEN (CASE WHEN list_position(header, 'MonthlyCharges') > 0 THEN fields[list_position(header, 'MonthlyCharges')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'MonthlyCharges') > 0 THEN fields[list_position(header, 'MonthlyCharges')] END) END) AS DOUBLE) END AS "MonthlyCharges",
       (CASE WHEN (CASE WHEN list_position(header, 'TotalCharges') > 0 THEN fields[list_position(header, 'TotalCharges')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'TotalCharges') > 0 THEN fields[list_position(header, 'TotalCharges')] END) END) AS "TotalCharges",
       (CASE WHEN (CASE WHEN list_position(header, 'Churn') > 0 THEN fields[list_position(header, 'Churn')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'Churn') > 0 THEN fields[list_position(header, 'Churn')] END) END) AS "Churn",
       (CASE WHEN (CASE WHEN list_position(header, 'Notes') > 0 THEN fields[list_position(header, 'Notes')] END) IN ('', 'NA', 'N/A', 'n/a', '<NA>', '#NA', '#N/A', '#N/A N/A', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE (CASE WHEN list_position(header, 'Notes') > 0 THEN fields[list_position(header, 'Notes')] END) END) AS "Notes"
FROM f JOIN ok USING (file_name)
WHERE f.line_no > 1 AND NOT f.blank AND len(f.fields) = len(ok.header)
