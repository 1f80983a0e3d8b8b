-- The best-ranked customer of each national id.
SELECT relation.party_id AS customerid, person.party_indiv_rc
FROM party
JOIN valid_party_versions person ON person.party_id = party.party_id AND person.src_name = 'person'
JOIN valid_party_versions relation ON relation.child_party_id = party.party_id
WHERE party_subtp_cd = 0 AND person.party_indiv_close_dt > $as_of
  AND relation.src_name = 'party_relation' AND relation.party_rltd_rsn_cd = 4
QUALIFY row_number() OVER (PARTITION BY person.party_indiv_rc
                           ORDER BY src_syst_cd NULLS FIRST, person.start_dt DESC, relation.party_id) = 1
