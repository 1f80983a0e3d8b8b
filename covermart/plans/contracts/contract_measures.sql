-- The largest valid value of each measure, for every insurance contract.
SELECT cont_id,
       max(cont_val_am) FILTER (src_name = 'contract_value' AND meas_cd = 30654) AS payment_value,
       max(cont_val_am) FILTER (src_name = 'contract_value' AND meas_cd = 30655) AS insurance_premium,
       max(cont_val_am) FILTER (src_name = 'contract_value' AND meas_cd = 30656) AS capital_value,
       max(cont_dt_hist_dt) FILTER (src_name = 'contract_date_history' AND meas_cd = 6022) AS dt_first_payment,
       max(cont_dt_hist_dt) FILTER (src_name = 'contract_date_history' AND meas_cd = 6023) AS dt_entry
FROM insurance_contracts
LEFT JOIN valid_contract_versions USING (cont_id)
GROUP BY cont_id
