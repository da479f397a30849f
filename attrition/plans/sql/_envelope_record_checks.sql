WITH e AS ({{_envelopes}}),
envelope_records AS (
  SELECT request_id, client_id, pos, CASE WHEN NOT t_present THEN 0.5 ELSE t_value END AS t_env,
         json_extract(customers, '$[' || pos || ']')::VARCHAR AS rec
  FROM (SELECT *, unnest(range(json_array_length(customers)::BIGINT)) AS pos FROM e WHERE obj AND customers IS NOT NULL)
)
, p AS (
  SELECT request_id, client_id, pos, t_env, CASE WHEN json_valid(rec) THEN rec::JSON END AS j FROM envelope_records
), o AS (
  SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj,
         CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) ELSE []::VARCHAR[] END AS ks FROM p
), k AS (
  SELECT *,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'gender') AS k_gender,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'seniorcitizen') AS k_seniorcitizen,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'partner') AS k_partner,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'dependents') AS k_dependents,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'tenure') AS k_tenure,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'phoneservice') AS k_phoneservice,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'multiplelines') AS k_multiplelines,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'internetservice') AS k_internetservice,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'onlinesecurity') AS k_onlinesecurity,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'onlinebackup') AS k_onlinebackup,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'deviceprotection') AS k_deviceprotection,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'techsupport') AS k_techsupport,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'streamingtv') AS k_streamingtv,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'streamingmovies') AS k_streamingmovies,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'contract') AS k_contract,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'paperlessbilling') AS k_paperlessbilling,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'paymentmethod') AS k_paymentmethod,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'monthlycharges') AS k_monthlycharges,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'totalcharges') AS k_totalcharges,
         list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'customer_ref') AS k_customer_ref FROM o
), v AS (
  SELECT *,
         CASE WHEN len(k_gender) > 0 THEN json_extract(j, '$."' || k_gender[-1] || '"') END AS v_gender,
         CASE WHEN len(k_seniorcitizen) > 0 THEN json_extract(j, '$."' || k_seniorcitizen[-1] || '"') END AS v_seniorcitizen,
         CASE WHEN len(k_partner) > 0 THEN json_extract(j, '$."' || k_partner[-1] || '"') END AS v_partner,
         CASE WHEN len(k_dependents) > 0 THEN json_extract(j, '$."' || k_dependents[-1] || '"') END AS v_dependents,
         CASE WHEN len(k_tenure) > 0 THEN json_extract(j, '$."' || k_tenure[-1] || '"') END AS v_tenure,
         CASE WHEN len(k_phoneservice) > 0 THEN json_extract(j, '$."' || k_phoneservice[-1] || '"') END AS v_phoneservice,
         CASE WHEN len(k_multiplelines) > 0 THEN json_extract(j, '$."' || k_multiplelines[-1] || '"') END AS v_multiplelines,
         CASE WHEN len(k_internetservice) > 0 THEN json_extract(j, '$."' || k_internetservice[-1] || '"') END AS v_internetservice,
         CASE WHEN len(k_onlinesecurity) > 0 THEN json_extract(j, '$."' || k_onlinesecurity[-1] || '"') END AS v_onlinesecurity,
         CASE WHEN len(k_onlinebackup) > 0 THEN json_extract(j, '$."' || k_onlinebackup[-1] || '"') END AS v_onlinebackup,
         CASE WHEN len(k_deviceprotection) > 0 THEN json_extract(j, '$."' || k_deviceprotection[-1] || '"') END AS v_deviceprotection,
         CASE WHEN len(k_techsupport) > 0 THEN json_extract(j, '$."' || k_techsupport[-1] || '"') END AS v_techsupport,
         CASE WHEN len(k_streamingtv) > 0 THEN json_extract(j, '$."' || k_streamingtv[-1] || '"') END AS v_streamingtv,
         CASE WHEN len(k_streamingmovies) > 0 THEN json_extract(j, '$."' || k_streamingmovies[-1] || '"') END AS v_streamingmovies,
         CASE WHEN len(k_contract) > 0 THEN json_extract(j, '$."' || k_contract[-1] || '"') END AS v_contract,
         CASE WHEN len(k_paperlessbilling) > 0 THEN json_extract(j, '$."' || k_paperlessbilling[-1] || '"') END AS v_paperlessbilling,
         CASE WHEN len(k_paymentmethod) > 0 THEN json_extract(j, '$."' || k_paymentmethod[-1] || '"') END AS v_paymentmethod,
         CASE WHEN len(k_monthlycharges) > 0 THEN json_extract(j, '$."' || k_monthlycharges[-1] || '"') END AS v_monthlycharges,
         CASE WHEN len(k_totalcharges) > 0 THEN json_extract(j, '$."' || k_totalcharges[-1] || '"') END AS v_totalcharges,
         CASE WHEN len(k_customer_ref) > 0 THEN json_extract(j, '$."' || k_customer_ref[-1] || '"') END AS v_customer_ref FROM k
), t AS (
  SELECT *,
         CASE WHEN json_type(v_gender) = 'VARCHAR' THEN json_extract_string(v_gender, '$') END AS t_gender,
         CASE WHEN json_type(v_seniorcitizen) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_seniorcitizen AS BIGINT) WHEN json_type(v_seniorcitizen) = 'DOUBLE' AND v_seniorcitizen::DOUBLE = floor(v_seniorcitizen::DOUBLE) THEN TRY_CAST(v_seniorcitizen::DOUBLE AS BIGINT) WHEN json_type(v_seniorcitizen) = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(v_seniorcitizen, '$'), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(json_extract_string(v_seniorcitizen, '$'), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS t_seniorcitizen,
         CASE WHEN json_type(v_partner) = 'VARCHAR' THEN json_extract_string(v_partner, '$') END AS t_partner,
         CASE WHEN json_type(v_dependents) = 'VARCHAR' THEN json_extract_string(v_dependents, '$') END AS t_dependents,
         CASE WHEN json_type(v_tenure) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(v_tenure AS BIGINT) WHEN json_type(v_tenure) = 'DOUBLE' AND v_tenure::DOUBLE = floor(v_tenure::DOUBLE) THEN TRY_CAST(v_tenure::DOUBLE AS BIGINT) WHEN json_type(v_tenure) = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(v_tenure, '$'), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(json_extract_string(v_tenure, '$'), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END AS t_tenure,
         CASE WHEN json_type(v_phoneservice) = 'VARCHAR' THEN json_extract_string(v_phoneservice, '$') END AS t_phoneservice,
         CASE WHEN json_type(v_multiplelines) = 'VARCHAR' THEN json_extract_string(v_multiplelines, '$') END AS t_multiplelines,
         CASE WHEN json_type(v_internetservice) = 'VARCHAR' THEN json_extract_string(v_internetservice, '$') END AS t_internetservice,
         CASE WHEN json_type(v_onlinesecurity) = 'VARCHAR' THEN json_extract_string(v_onlinesecurity, '$') END AS t_onlinesecurity,
         CASE WHEN json_type(v_onlinebackup) = 'VARCHAR' THEN json_extract_string(v_onlinebackup, '$') END AS t_onlinebackup,
         CASE WHEN json_type(v_deviceprotection) = 'VARCHAR' THEN json_extract_string(v_deviceprotection, '$') END AS t_deviceprotection,
         CASE WHEN json_type(v_techsupport) = 'VARCHAR' THEN json_extract_string(v_techsupport, '$') END AS t_techsupport,
         CASE WHEN json_type(v_streamingtv) = 'VARCHAR' THEN json_extract_string(v_streamingtv, '$') END AS t_streamingtv,
         CASE WHEN json_type(v_streamingmovies) = 'VARCHAR' THEN json_extract_string(v_streamingmovies, '$') END AS t_streamingmovies,
         CASE WHEN json_type(v_contract) = 'VARCHAR' THEN json_extract_string(v_contract, '$') END AS t_contract,
         CASE WHEN json_type(v_paperlessbilling) = 'VARCHAR' THEN json_extract_string(v_paperlessbilling, '$') END AS t_paperlessbilling,
         CASE WHEN json_type(v_paymentmethod) = 'VARCHAR' THEN json_extract_string(v_paymentmethod, '$') END AS t_paymentmethod,
         CASE WHEN json_type(v_monthlycharges) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v_monthlycharges::DOUBLE WHEN json_type(v_monthlycharges) = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(v_monthlycharges, '$'), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(json_extract_string(v_monthlycharges, '$'), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS t_monthlycharges,
         CASE WHEN json_type(v_totalcharges) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v_totalcharges::DOUBLE WHEN json_type(v_totalcharges) = 'VARCHAR' AND regexp_full_match(regexp_replace(json_extract_string(v_totalcharges, '$'), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(regexp_replace(json_extract_string(v_totalcharges, '$'), '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS DOUBLE) END AS t_totalcharges FROM v
), c AS (
  SELECT *,
         list_filter(
           CASE WHEN obj THEN [
           CASE WHEN (CASE WHEN len(k_gender) = 0 THEN 'missing' WHEN t_gender IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'gender', 'type': (CASE WHEN len(k_gender) = 0 THEN 'missing' WHEN t_gender IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_seniorcitizen) = 0 THEN 'missing' WHEN t_seniorcitizen IS NULL THEN 'wrong_type' WHEN t_seniorcitizen NOT IN (0, 1) THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'seniorcitizen', 'type': (CASE WHEN len(k_seniorcitizen) = 0 THEN 'missing' WHEN t_seniorcitizen IS NULL THEN 'wrong_type' WHEN t_seniorcitizen NOT IN (0, 1) THEN 'out_of_range' END)} END,
           CASE WHEN (CASE WHEN len(k_partner) = 0 THEN 'missing' WHEN t_partner IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'partner', 'type': (CASE WHEN len(k_partner) = 0 THEN 'missing' WHEN t_partner IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_dependents) = 0 THEN 'missing' WHEN t_dependents IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'dependents', 'type': (CASE WHEN len(k_dependents) = 0 THEN 'missing' WHEN t_dependents IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_tenure) = 0 THEN 'missing' WHEN t_tenure IS NULL THEN 'wrong_type' WHEN t_tenure < 0 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'tenure', 'type': (CASE WHEN len(k_tenure) = 0 THEN 'missing' WHEN t_tenure IS NULL THEN 'wrong_type' WHEN t_tenure < 0 THEN 'out_of_range' END)} END,
           CASE WHEN (CASE WHEN len(k_phoneservice) = 0 THEN 'missing' WHEN t_phoneservice IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'phoneservice', 'type': (CASE WHEN len(k_phoneservice) = 0 THEN 'missing' WHEN t_phoneservice IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_multiplelines) = 0 THEN 'missing' WHEN t_multiplelines IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'multiplelines', 'type': (CASE WHEN len(k_multiplelines) = 0 THEN 'missing' WHEN t_multiplelines IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_internetservice) = 0 THEN 'missing' WHEN t_internetservice IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'internetservice', 'type': (CASE WHEN len(k_internetservice) = 0 THEN 'missing' WHEN t_internetservice IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_onlinesecurity) = 0 THEN 'missing' WHEN t_onlinesecurity IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'onlinesecurity', 'type': (CASE WHEN len(k_onlinesecurity) = 0 THEN 'missing' WHEN t_onlinesecurity IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_onlinebackup) = 0 THEN 'missing' WHEN t_onlinebackup IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'onlinebackup', 'type': (CASE WHEN len(k_onlinebackup) = 0 THEN 'missing' WHEN t_onlinebackup IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_deviceprotection) = 0 THEN 'missing' WHEN t_deviceprotection IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'deviceprotection', 'type': (CASE WHEN len(k_deviceprotection) = 0 THEN 'missing' WHEN t_deviceprotection IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_techsupport) = 0 THEN 'missing' WHEN t_techsupport IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'techsupport', 'type': (CASE WHEN len(k_techsupport) = 0 THEN 'missing' WHEN t_techsupport IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_streamingtv) = 0 THEN 'missing' WHEN t_streamingtv IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'streamingtv', 'type': (CASE WHEN len(k_streamingtv) = 0 THEN 'missing' WHEN t_streamingtv IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_streamingmovies) = 0 THEN 'missing' WHEN t_streamingmovies IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'streamingmovies', 'type': (CASE WHEN len(k_streamingmovies) = 0 THEN 'missing' WHEN t_streamingmovies IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_contract) = 0 THEN 'missing' WHEN t_contract IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'contract', 'type': (CASE WHEN len(k_contract) = 0 THEN 'missing' WHEN t_contract IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_paperlessbilling) = 0 THEN 'missing' WHEN t_paperlessbilling IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'paperlessbilling', 'type': (CASE WHEN len(k_paperlessbilling) = 0 THEN 'missing' WHEN t_paperlessbilling IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_paymentmethod) = 0 THEN 'missing' WHEN t_paymentmethod IS NULL THEN 'wrong_type' END) IS NOT NULL THEN {'field': 'paymentmethod', 'type': (CASE WHEN len(k_paymentmethod) = 0 THEN 'missing' WHEN t_paymentmethod IS NULL THEN 'wrong_type' END)} END,
           CASE WHEN (CASE WHEN len(k_monthlycharges) = 0 THEN 'missing' WHEN t_monthlycharges IS NULL THEN 'wrong_type' WHEN t_monthlycharges < 0 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'monthlycharges', 'type': (CASE WHEN len(k_monthlycharges) = 0 THEN 'missing' WHEN t_monthlycharges IS NULL THEN 'wrong_type' WHEN t_monthlycharges < 0 THEN 'out_of_range' END)} END,
           CASE WHEN (CASE WHEN len(k_totalcharges) = 0 THEN 'missing' WHEN t_totalcharges IS NULL THEN 'wrong_type' WHEN t_totalcharges < 0 THEN 'out_of_range' END) IS NOT NULL THEN {'field': 'totalcharges', 'type': (CASE WHEN len(k_totalcharges) = 0 THEN 'missing' WHEN t_totalcharges IS NULL THEN 'wrong_type' WHEN t_totalcharges < 0 THEN 'out_of_range' END)} END] ELSE [{'field': 'payload', 'type': 'bad_json'}] END || [NULL], lambda x: x IS NOT NULL) AS violations,
         CASE WHEN json_type(v_customer_ref) = 'VARCHAR' THEN json_extract_string(v_customer_ref, '$') END AS ref
  FROM t
)
SELECT *, len(violations) = 0 AS valid FROM c
