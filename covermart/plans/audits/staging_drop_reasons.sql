-- The first part of staging that each insurance contract lacks.
SELECT cont_id,
       CASE WHEN cont_id NOT IN (SELECT cont_id FROM contract_holders) THEN 'no_holder'
            WHEN cont_id NOT IN (SELECT cont_id FROM valid_contract_versions WHERE src_name = 'contract_terms')
                THEN 'no_terms'
            WHEN cont_id NOT IN (SELECT cont_id FROM contract_products) THEN 'no_product'
            WHEN cont_id NOT IN (SELECT cont_id FROM contract_status_flags) THEN 'no_status'
            WHEN n IS NULL THEN 'too_old'
            ELSE 'staged' END AS outcome,
       coalesce(n, 0) AS staged_rows
FROM insurance_contracts
LEFT JOIN (SELECT cont_id, count(*) AS n FROM staged_contracts GROUP BY ALL) USING (cont_id)
