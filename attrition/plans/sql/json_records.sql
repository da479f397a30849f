-- One typed row per customer record of each distinct envelope, in record order.
SELECT request_id, pos::INTEGER AS position, t_env AS threshold, ref AS customer_ref,
       t_gender AS gender, t_seniorcitizen AS seniorcitizen, t_partner AS partner, t_dependents AS dependents, t_tenure AS tenure, t_phoneservice AS phoneservice, t_multiplelines AS multiplelines, t_internetservice AS internetservice, t_onlinesecurity AS onlinesecurity, t_onlinebackup AS onlinebackup, t_deviceprotection AS deviceprotection, t_techsupport AS techsupport, t_streamingtv AS streamingtv, t_streamingmovies AS streamingmovies, t_contract AS contract, t_paperlessbilling AS paperlessbilling, t_paymentmethod AS paymentmethod, t_monthlycharges AS monthlycharges, t_totalcharges AS totalcharges
FROM ({{_envelope_record_checks}})
