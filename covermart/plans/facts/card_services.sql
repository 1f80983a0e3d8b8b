-- The overall span of each insurance service on each card.
WITH names AS (SELECT prod_id, prod_nm_cz FROM valid_codes WHERE src_name = 'product_name')
SELECT card_id, prod_id, prod_nm_cz, min(start_dt) AS start_dt, max(end_dt) AS end_dt
FROM card_record
JOIN names USING (prod_id)
WHERE src_name = 'card_service'
  AND prod_id IN (SELECT prod_id FROM code_book WHERE src_name = 'product' AND prod_type_cd IN (16, 136))
  AND prod_id IN (SELECT child_prod_id FROM valid_codes SEMI JOIN names USING (prod_id)
                  WHERE src_name = 'product_hierarchy')
GROUP BY ALL
