-- The numbers that parents carry on their children.
SELECT DISTINCT relation.cont_id, child.cont_acct
FROM contract_version relation
JOIN contract child ON child.cont_id = relation.child_cont_id
WHERE src_name = 'contract_relation' AND etl_src_syst_cd = 790 AND cont_rltd_rsn_cd = 71 AND src_syst_cd = 790
