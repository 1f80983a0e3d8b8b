-- A breadth-first walk down from the roots. Each contract keeps the first root that reaches it.
WITH RECURSIVE links AS (
    SELECT DISTINCT cont_id AS parent, child_cont_id AS child
    FROM contract_version
    WHERE src_name = 'contract_relation' AND cont_id <> child_cont_id
      AND cont_id IN (SELECT cont_id FROM contract) AND child_cont_id IN (SELECT cont_id FROM contract)
), reached(cont_id, root_id, depth) USING KEY (cont_id) AS (
    SELECT cont_id, cont_id, 0 FROM contract WHERE cont_id NOT IN (SELECT child FROM links)
    UNION ALL
    SELECT child, min(root_id), min(depth) + 1
    FROM reached
    JOIN links ON parent = cont_id
    WHERE child NOT IN (SELECT cont_id FROM recurring.reached)
    GROUP BY child
)
SELECT cont_id, root_id, depth FROM contract LEFT JOIN reached USING (cont_id)
