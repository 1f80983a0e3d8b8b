-- Every version repeated for each of the twelve month ends that it is valid on.
WITH month_ends AS (
    SELECT last_day($as_of - to_months(back::INT)) AS month_end FROM range(12) months(back)
), versions AS (
    SELECT * FROM contract_version JOIN month_ends ON start_dt <= month_end AND month_end < end_dt
), in_force AS (
    SELECT DISTINCT month_end, cont_id
    FROM versions SEMI JOIN insurance_contracts USING (cont_id)
    WHERE src_name = 'contract_terms' AND cont_gen_open_dt <= month_end AND month_end < cont_gen_matur_dt
      AND NOT EXISTS (SELECT 1 FROM contract_version ending
                      WHERE ending.cont_id = versions.cont_id AND ending.src_name = 'contract_date_current'
                        AND ending.meas_cd = 8016 AND ending.cont_dt_actl_dt <= month_end)
)
SELECT strftime(month_end, '%Y%m')::INT AS month_id, prod_id, count(*) AS contracts,
       coalesce(sum(premium), 0) AS annual_premium
FROM in_force
JOIN (SELECT DISTINCT month_end, cont_id, prod_id FROM versions
      WHERE src_name = 'contract_product' AND prod_id IS NOT NULL) USING (month_end, cont_id)
LEFT JOIN (SELECT month_end, cont_id, max(cont_val_am) AS premium FROM versions
           WHERE src_name = 'contract_value' AND meas_cd = 30655 GROUP BY ALL) USING (month_end, cont_id)
GROUP BY ALL
