-- Every combination of holder, terms, product, status and cancel date that the horizon keeps.
SELECT $as_of AS insert_dt, customerid, cont_id, cont_acct, prod_src_val, active, status,
       if(canceled < $as_of AND canceled < cont_gen_matur_dt, canceled, NULL) AS dt_canceled_ins,
       cont_gen_sign_dt AS dt_negotiated_ins, cont_gen_open_dt AS dt_start_ins, cont_gen_matur_dt AS dt_end_ins,
       payment_value, insurance_premium, coalesce(capital_value, 0) AS capital_value, dt_first_payment, typ
FROM contract_holders
JOIN (SELECT * FROM valid_contract_versions WHERE src_name = 'contract_terms') USING (cont_id)
JOIN contract_products USING (cont_id)
JOIN contract_status_flags USING (cont_id)
JOIN contract_measures USING (cont_id)
LEFT JOIN (SELECT cont_id, cont_dt_actl_dt AS canceled FROM contract_version
           WHERE src_name = 'contract_date_current' AND meas_cd = 8016) USING (cont_id)
WHERE (status = 'Storno pojistky' AND (status_start < $horizon OR cont_gen_matur_dt < $horizon)) IS NOT TRUE
