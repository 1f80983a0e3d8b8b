-- The insurer's parties, once per valid relation to a customer.
SELECT relation.party_id AS customerid, party.party_id, party_src_val, party_subtp_cd AS typ
FROM party
JOIN valid_party_versions relation ON relation.child_party_id = party.party_id
WHERE src_syst_cd = 790 AND src_name = 'party_relation' AND party_rltd_rsn_cd = 4
