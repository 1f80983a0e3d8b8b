-- National ids whose parties lead to several customers.
WITH candidates AS (
    SELECT party_indiv_rc, customerid,
           rank() OVER (PARTITION BY party_indiv_rc ORDER BY src_syst_cd NULLS FIRST, start_dt DESC) AS place
    FROM valid_party_versions
    JOIN party USING (party_id)
    JOIN (SELECT child_party_id, party_id AS customerid FROM valid_party_versions
          WHERE src_name = 'party_relation' AND party_rltd_rsn_cd = 4) relation
      ON relation.child_party_id = party.party_id
    WHERE src_name = 'person' AND party_subtp_cd = 0 AND party_indiv_close_dt > $as_of
)
SELECT party_indiv_rc, count(DISTINCT customerid) AS customers, min(customerid) FILTER (place = 1) AS customerid,
       (count(DISTINCT customerid) FILTER (place = 1) > 1)::INT AS arbitrary
FROM candidates
WHERE party_indiv_rc IS NOT NULL
GROUP BY party_indiv_rc
HAVING customers > 1
