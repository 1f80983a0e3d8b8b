-- The insurer's policies and single-account contracts.
SELECT cont_id, cont_acct
FROM contract
WHERE src_syst_cd = 790 AND (cont_type_cd = 3 OR (cont_type_cd = 2 AND cont_single_acct_in = 'Y'))
