-- Spreads the smallest party id along the links until nothing changes.
WITH RECURSIVE persons AS (
    SELECT party_id, party_indiv_rc
    FROM valid_party_versions SEMI JOIN party USING (party_id)
    WHERE src_name = 'person' AND party_indiv_close_dt > $as_of AND party_indiv_rc IS NOT NULL
), pairs AS (
    SELECT party_id AS a, child_party_id AS b
    FROM valid_party_versions SEMI JOIN party USING (party_id)
    WHERE src_name = 'party_relation' AND party_rltd_rsn_cd = 4 AND child_party_id IN (SELECT party_id FROM party)
    UNION
    SELECT party_id, min(party_id) OVER (PARTITION BY party_indiv_rc) FROM persons
), links AS (
    SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), labelled(party_id, cluster_id) USING KEY (party_id) AS (
    SELECT party_id, party_id FROM party
    UNION ALL
    SELECT b, min(changed.cluster_id)
    FROM labelled changed
    JOIN links ON a = changed.party_id
    JOIN recurring.labelled known ON known.party_id = b
    WHERE changed.cluster_id < known.cluster_id
    GROUP BY b
)
SELECT party_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM labelled
