WITH c AS ({{_envelope_record_checks}}),
w AS (SELECT lower(trim(feature)) AS feature, level, sum(weight) AS weight FROM score_weights GROUP BY ALL),
lv AS (
  SELECT request_id, pos, sum(w.weight) AS lw
  FROM (UNPIVOT (SELECT request_id, pos, t_gender AS gender, t_partner AS partner, t_dependents AS dependents, t_phoneservice AS phoneservice, t_multiplelines AS multiplelines, t_internetservice AS internetservice, t_onlinesecurity AS onlinesecurity, t_onlinebackup AS onlinebackup, t_deviceprotection AS deviceprotection, t_techsupport AS techsupport, t_streamingtv AS streamingtv, t_streamingmovies AS streamingmovies, t_contract AS contract, t_paperlessbilling AS paperlessbilling, t_paymentmethod AS paymentmethod FROM c) ON gender, partner, dependents, phoneservice, multiplelines, internetservice, onlinesecurity, onlinebackup, deviceprotection, techsupport, streamingtv, streamingmovies, contract, paperlessbilling, paymentmethod INTO NAME feature VALUE val) u
  JOIN w ON w.feature = u.feature AND w.level = lower(regexp_replace(u.val, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))
  GROUP BY request_id, pos
),
s AS (
  SELECT c.*, c.t_env AS t_used,
         1.0 / (1.0 + exp(-((SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'intercept')
           + (SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'seniorcitizen' AND level IS NULL) * t_seniorcitizen
           + (SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'tenure' AND level IS NULL) * t_tenure
           + (SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'monthlycharges' AND level IS NULL) * t_monthlycharges
           + (SELECT coalesce(sum(weight), 0) FROM w WHERE feature = 'totalcharges' AND level IS NULL) * t_totalcharges
           + coalesce(lv.lw, 0)))) AS p
  FROM c LEFT JOIN lv USING (request_id, pos)
)
SELECT *, CASE WHEN valid AND t_used IS NOT NULL THEN floor(p * 10000 + 0.5) / 10000 END AS churn_probability,
       CASE WHEN valid THEN (p >= t_used)::INTEGER END AS churn_prediction,
       CASE WHEN valid THEN CASE WHEN p >= t_used THEN 'Churn' ELSE 'No Churn' END END AS churn_label
FROM s
