-- Pearson correlation on pairwise-complete rows for each pair of numeric columns (lower triangle).
WITH v AS ({{_numeric_view}}),
p AS (
  SELECT 'SeniorCitizen' AS col_a, 'tenure' AS col_b, regr_count(tenure, "SeniorCitizen") AS n, regr_sxy(tenure, "SeniorCitizen") AS sxy, regr_sxx(tenure, "SeniorCitizen") AS sxx, regr_syy(tenure, "SeniorCitizen") AS syy FROM v
  UNION ALL SELECT 'SeniorCitizen', 'MonthlyCharges', regr_count("MonthlyCharges", "SeniorCitizen"), regr_sxy("MonthlyCharges", "SeniorCitizen"), regr_sxx("MonthlyCharges", "SeniorCitizen"), regr_syy("MonthlyCharges", "SeniorCitizen") FROM v
  UNION ALL SELECT 'SeniorCitizen', 'TotalCharges', regr_count("TotalCharges", "SeniorCitizen"), regr_sxy("TotalCharges", "SeniorCitizen"), regr_sxx("TotalCharges", "SeniorCitizen"), regr_syy("TotalCharges", "SeniorCitizen") FROM v
  UNION ALL SELECT 'tenure', 'MonthlyCharges', regr_count("MonthlyCharges", tenure), regr_sxy("MonthlyCharges", tenure), regr_sxx("MonthlyCharges", tenure), regr_syy("MonthlyCharges", tenure) FROM v
  UNION ALL SELECT 'tenure', 'TotalCharges', regr_count("TotalCharges", tenure), regr_sxy("TotalCharges", tenure), regr_sxx("TotalCharges", tenure), regr_syy("TotalCharges", tenure) FROM v
  UNION ALL SELECT 'MonthlyCharges', 'TotalCharges', regr_count("TotalCharges", "MonthlyCharges"), regr_sxy("TotalCharges", "MonthlyCharges"), regr_sxx("TotalCharges", "MonthlyCharges"), regr_syy("TotalCharges", "MonthlyCharges") FROM v
)
SELECT col_a, col_b, n::BIGINT AS n_pairs,
       CASE WHEN n >= 2 AND sxx * syy > 0 THEN greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END AS corr
FROM p
