-- Every pair of a valid product link and an insurer's product.
SELECT cont_id, prod_src_val
FROM valid_contract_versions link
JOIN code_book product USING (prod_id)
WHERE link.src_name = 'contract_product' AND product.src_name = 'product' AND src_syst_cd = 790
