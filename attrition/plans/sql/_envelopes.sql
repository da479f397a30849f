WITH r AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id),
b AS (SELECT request_id, client_id, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM r),
o AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS obj,
             CASE WHEN json_type(j) = 'OBJECT' THEN json_keys(j) ELSE []::VARCHAR[] END AS ks FROM b),
k AS (SELECT *, list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'customers') AS k_c,
                list_filter(ks, lambda k: regexp_replace(lower(regexp_replace(k, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '([\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|-)+', '_', 'g') = 'threshold') AS k_t FROM o),
v AS (SELECT *, CASE WHEN len(k_c) > 0 THEN json_extract(j, '$."' || k_c[-1] || '"') END AS v_c,
                CASE WHEN len(k_t) > 0 THEN json_extract(j, '$."' || k_t[-1] || '"') END AS v_t FROM k)
SELECT request_id, client_id, obj,
       CASE WHEN json_type(v_c) = 'ARRAY' THEN v_c END AS customers,
       obj AND len(k_t) > 0 AS t_present,
       CASE WHEN json_type(v_t) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN v_t::DOUBLE END AS t_value
FROM v
