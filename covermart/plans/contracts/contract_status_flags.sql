-- Every pair of a valid status version and a valid description of its code.
SELECT cont_id, cont_stat_type_cd, start_dt AS status_start, status, active
FROM valid_contract_versions
JOIN status_flags USING (cont_stat_type_cd)
WHERE src_name = 'contract_status'
