-- Every claim day paired with every version, valid that day, of the contracts under its number.
SELECT cpz, occurred, claims, count(DISTINCT held.cont_id) AS contracts,
       max(if(src_name = 'contract_terms' AND cont_gen_open_dt <= occurred AND occurred < cont_gen_matur_dt, 1, 0))
           AS in_term,
       max(cont_val_am) FILTER (src_name = 'contract_value' AND meas_cd = 30655) AS annual_premium
FROM (SELECT cpz, occurred, count(*) AS claims FROM dated_claims
      WHERE cpz IS NOT NULL AND occurred IS NOT NULL GROUP BY ALL)
LEFT JOIN (SELECT DISTINCT cont_id, cont_acct FROM contract_holders) held ON cont_acct = cpz
LEFT JOIN contract_version ON contract_version.cont_id = held.cont_id AND start_dt <= occurred AND occurred < end_dt
GROUP BY ALL
