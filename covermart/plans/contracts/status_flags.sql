-- The valid status descriptions, and whether each counts as open.
SELECT cont_stat_type_cd, cont_stat_type_ds AS status, if(cont_stat_type_ds <> 'Storno pojistky', 1, 0) AS active
FROM valid_codes
WHERE src_name = 'status_type'
