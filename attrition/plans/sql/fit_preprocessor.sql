-- The fitted encoder: numeric rows (median fill, mean and population std after filling), then drop-first
-- indicator rows for each text column's sorted levels, numbered 0.. in that order.
WITH f AS ({{build_feature_table}}), r AS (
  SELECT 0 AS ord, 0 AS sub, 'seniorcitizen' AS source_column, NULL::VARCHAR AS level, (SELECT quantile_cont(seniorcitizen, 0.5) FROM f)::DOUBLE AS fill_number, NULL::VARCHAR AS fill_text, (SELECT avg(coalesce(seniorcitizen::DOUBLE, (SELECT quantile_cont(seniorcitizen, 0.5) FROM f))) FROM f) AS mean, (SELECT CASE WHEN stddev_pop(coalesce(seniorcitizen::DOUBLE, (SELECT quantile_cont(seniorcitizen, 0.5) FROM f))) = 0 THEN 1.0 ELSE stddev_pop(coalesce(seniorcitizen::DOUBLE, (SELECT quantile_cont(seniorcitizen, 0.5) FROM f))) END FROM f) AS std
  UNION ALL SELECT 1 AS ord, 0 AS sub, 'tenure' AS source_column, NULL::VARCHAR AS level, (SELECT quantile_cont(tenure, 0.5) FROM f)::DOUBLE AS fill_number, NULL::VARCHAR AS fill_text, (SELECT avg(coalesce(tenure::DOUBLE, (SELECT quantile_cont(tenure, 0.5) FROM f))) FROM f) AS mean, (SELECT CASE WHEN stddev_pop(coalesce(tenure::DOUBLE, (SELECT quantile_cont(tenure, 0.5) FROM f))) = 0 THEN 1.0 ELSE stddev_pop(coalesce(tenure::DOUBLE, (SELECT quantile_cont(tenure, 0.5) FROM f))) END FROM f) AS std
  UNION ALL SELECT 2 AS ord, 0 AS sub, 'monthlycharges' AS source_column, NULL::VARCHAR AS level, (SELECT quantile_cont(monthlycharges, 0.5) FROM f)::DOUBLE AS fill_number, NULL::VARCHAR AS fill_text, (SELECT avg(coalesce(monthlycharges::DOUBLE, (SELECT quantile_cont(monthlycharges, 0.5) FROM f))) FROM f) AS mean, (SELECT CASE WHEN stddev_pop(coalesce(monthlycharges::DOUBLE, (SELECT quantile_cont(monthlycharges, 0.5) FROM f))) = 0 THEN 1.0 ELSE stddev_pop(coalesce(monthlycharges::DOUBLE, (SELECT quantile_cont(monthlycharges, 0.5) FROM f))) END FROM f) AS std
  UNION ALL SELECT 3 AS ord, 0 AS sub, 'totalcharges' AS source_column, NULL::VARCHAR AS level, (SELECT quantile_cont(totalcharges, 0.5) FROM f)::DOUBLE AS fill_number, NULL::VARCHAR AS fill_text, (SELECT avg(coalesce(totalcharges::DOUBLE, (SELECT quantile_cont(totalcharges, 0.5) FROM f))) FROM f) AS mean, (SELECT CASE WHEN stddev_pop(coalesce(totalcharges::DOUBLE, (SELECT quantile_cont(totalcharges, 0.5) FROM f))) = 0 THEN 1.0 ELSE stddev_pop(coalesce(totalcharges::DOUBLE, (SELECT quantile_cont(totalcharges, 0.5) FROM f))) END FROM f) AS std
  UNION ALL SELECT 4 AS ord, 0 AS sub, 'avg_monthly_spend' AS source_column, NULL::VARCHAR AS level, (SELECT quantile_cont(avg_monthly_spend, 0.5) FROM f)::DOUBLE AS fill_number, NULL::VARCHAR AS fill_text, (SELECT avg(coalesce(avg_monthly_spend::DOUBLE, (SELECT quantile_cont(avg_monthly_spend, 0.5) FROM f))) FROM f) AS mean, (SELECT CASE WHEN stddev_pop(coalesce(avg_monthly_spend::DOUBLE, (SELECT quantile_cont(avg_monthly_spend, 0.5) FROM f))) = 0 THEN 1.0 ELSE stddev_pop(coalesce(avg_monthly_spend::DOUBLE, (SELECT quantile_cont(avg_monthly_spend, 0.5) FROM f))) END FROM f) AS std
  UNION ALL SELECT 5 AS ord, 0 AS sub, 'service_count' AS source_column, NULL::VARCHAR AS level, (SELECT quantile_cont(service_count, 0.5) FROM f)::DOUBLE AS fill_number, NULL::VARCHAR AS fill_text, (SELECT avg(coalesce(service_count::DOUBLE, (SELECT quantile_cont(service_count, 0.5) FROM f))) FROM f) AS mean, (SELECT CASE WHEN stddev_pop(coalesce(service_count::DOUBLE, (SELECT quantile_cont(service_count, 0.5) FROM f))) = 0 THEN 1.0 ELSE stddev_pop(coalesce(service_count::DOUBLE, (SELECT quantile_cont(service_count, 0.5) FROM f))) END FROM f) AS std
  UNION ALL SELECT 6 AS ord, 0 AS sub, 'contract_risk_score' AS source_column, NULL::VARCHAR AS level, (SELECT quantile_cont(contract_risk_score, 0.5) FROM f)::DOUBLE AS fill_number, NULL::VARCHAR AS fill_text, (SELECT avg(coalesce(contract_risk_score::DOUBLE, (SELECT quantile_cont(contract_risk_score, 0.5) FROM f))) FROM f) AS mean, (SELECT CASE WHEN stddev_pop(coalesce(contract_risk_score::DOUBLE, (SELECT quantile_cont(contract_risk_score, 0.5) FROM f))) = 0 THEN 1.0 ELSE stddev_pop(coalesce(contract_risk_score::DOUBLE, (SELECT quantile_cont(contract_risk_score, 0.5) FROM f))) END FROM f) AS std
  UNION ALL SELECT 7 AS ord, 0 AS sub, 'is_digital_only' AS source_column, NULL::VARCHAR AS level, (SELECT quantile_cont(is_digital_only, 0.5) FROM f)::DOUBLE AS fill_number, NULL::VARCHAR AS fill_text, (SELECT avg(coalesce(is_digital_only::DOUBLE, (SELECT quantile_cont(is_digital_only, 0.5) FROM f))) FROM f) AS mean, (SELECT CASE WHEN stddev_pop(coalesce(is_digital_only::DOUBLE, (SELECT quantile_cont(is_digital_only, 0.5) FROM f))) = 0 THEN 1.0 ELSE stddev_pop(coalesce(is_digital_only::DOUBLE, (SELECT quantile_cont(is_digital_only, 0.5) FROM f))) END FROM f) AS std
  UNION ALL SELECT 8 AS ord, row_number() OVER (ORDER BY level) AS sub, 'gender', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT gender AS v, count(*) AS n FROM f WHERE gender IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(gender, (SELECT arg_min(v, (-n, v)) FROM (SELECT gender AS v, count(*) AS n FROM f WHERE gender IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 9 AS ord, row_number() OVER (ORDER BY level) AS sub, 'partner', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT partner AS v, count(*) AS n FROM f WHERE partner IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(partner, (SELECT arg_min(v, (-n, v)) FROM (SELECT partner AS v, count(*) AS n FROM f WHERE partner IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 10 AS ord, row_number() OVER (ORDER BY level) AS sub, 'dependents', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT dependents AS v, count(*) AS n FROM f WHERE dependents IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(dependents, (SELECT arg_min(v, (-n, v)) FROM (SELECT dependents AS v, count(*) AS n FROM f WHERE dependents IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 11 AS ord, row_number() OVER (ORDER BY level) AS sub, 'phoneservice', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT phoneservice AS v, count(*) AS n FROM f WHERE phoneservice IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(phoneservice, (SELECT arg_min(v, (-n, v)) FROM (SELECT phoneservice AS v, count(*) AS n FROM f WHERE phoneservice IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 12 AS ord, row_number() OVER (ORDER BY level) AS sub, 'multiplelines', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT multiplelines AS v, count(*) AS n FROM f WHERE multiplelines IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(multiplelines, (SELECT arg_min(v, (-n, v)) FROM (SELECT multiplelines AS v, count(*) AS n FROM f WHERE multiplelines IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 13 AS ord, row_number() OVER (ORDER BY level) AS sub, 'internetservice', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT internetservice AS v, count(*) AS n FROM f WHERE internetservice IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(internetservice, (SELECT arg_min(v, (-n, v)) FROM (SELECT internetservice AS v, count(*) AS n FROM f WHERE internetservice IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 14 AS ord, row_number() OVER (ORDER BY level) AS sub, 'onlinesecurity', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT onlinesecurity AS v, count(*) AS n FROM f WHERE onlinesecurity IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(onlinesecurity, (SELECT arg_min(v, (-n, v)) FROM (SELECT onlinesecurity AS v, count(*) AS n FROM f WHERE onlinesecurity IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 15 AS ord, row_number() OVER (ORDER BY level) AS sub, 'onlinebackup', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT onlinebackup AS v, count(*) AS n FROM f WHERE onlinebackup IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(onlinebackup, (SELECT arg_min(v, (-n, v)) FROM (SELECT onlinebackup AS v, count(*) AS n FROM f WHERE onlinebackup IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 16 AS ord, row_number() OVER (ORDER BY level) AS sub, 'deviceprotection', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT deviceprotection AS v, count(*) AS n FROM f WHERE deviceprotection IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(deviceprotection, (SELECT arg_min(v, (-n, v)) FROM (SELECT deviceprotection AS v, count(*) AS n FROM f WHERE deviceprotection IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 17 AS ord, row_number() OVER (ORDER BY level) AS sub, 'techsupport', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT techsupport AS v, count(*) AS n FROM f WHERE techsupport IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(techsupport, (SELECT arg_min(v, (-n, v)) FROM (SELECT techsupport AS v, count(*) AS n FROM f WHERE techsupport IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 18 AS ord, row_number() OVER (ORDER BY level) AS sub, 'streamingtv', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT streamingtv AS v, count(*) AS n FROM f WHERE streamingtv IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(streamingtv, (SELECT arg_min(v, (-n, v)) FROM (SELECT streamingtv AS v, count(*) AS n FROM f WHERE streamingtv IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 19 AS ord, row_number() OVER (ORDER BY level) AS sub, 'streamingmovies', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT streamingmovies AS v, count(*) AS n FROM f WHERE streamingmovies IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(streamingmovies, (SELECT arg_min(v, (-n, v)) FROM (SELECT streamingmovies AS v, count(*) AS n FROM f WHERE streamingmovies IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 20 AS ord, row_number() OVER (ORDER BY level) AS sub, 'contract', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT contract AS v, count(*) AS n FROM f WHERE contract IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(contract, (SELECT arg_min(v, (-n, v)) FROM (SELECT contract AS v, count(*) AS n FROM f WHERE contract IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 21 AS ord, row_number() OVER (ORDER BY level) AS sub, 'paperlessbilling', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT paperlessbilling AS v, count(*) AS n FROM f WHERE paperlessbilling IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(paperlessbilling, (SELECT arg_min(v, (-n, v)) FROM (SELECT paperlessbilling AS v, count(*) AS n FROM f WHERE paperlessbilling IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 22 AS ord, row_number() OVER (ORDER BY level) AS sub, 'paymentmethod', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT paymentmethod AS v, count(*) AS n FROM f WHERE paymentmethod IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(paymentmethod, (SELECT arg_min(v, (-n, v)) FROM (SELECT paymentmethod AS v, count(*) AS n FROM f WHERE paymentmethod IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
  UNION ALL SELECT 23 AS ord, row_number() OVER (ORDER BY level) AS sub, 'tenure_group', level, NULL::DOUBLE, (SELECT arg_min(v, (-n, v)) FROM (SELECT tenure_group AS v, count(*) AS n FROM f WHERE tenure_group IS NOT NULL GROUP BY 1)), NULL::DOUBLE, NULL::DOUBLE FROM (SELECT DISTINCT coalesce(tenure_group, (SELECT arg_min(v, (-n, v)) FROM (SELECT tenure_group AS v, count(*) AS n FROM f WHERE tenure_group IS NOT NULL GROUP BY 1))) AS level FROM f) QUALIFY sub > 1
)
SELECT (row_number() OVER (ORDER BY ord, sub) - 1)::INTEGER AS position, source_column, level, fill_number, fill_text, mean, std FROM r
