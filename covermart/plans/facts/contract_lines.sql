-- The distinct line flags of each contract's products.
WITH category AS (SELECT * FROM code_book WHERE src_name = 'product_category')
SELECT DISTINCT cont_id, link.prod_src_val,
       if(link.prod_src_val IN (SELECT prod_src_val FROM category
                                WHERE src_syst_dsc = 'INSURANCE' AND lvl2_category = 3200), 1, 0) AS i_nonlife_ins,
       if(lvl3_category = 3110, 1, 0) AS risk_life_ins,
       if(lvl3_category = 3130, 1, 0) AS invest_life_ins,
       if(lvl3_category = 3140, 1, 0) AS loan_ins,
       if(lvl3_category = 3120, 1, 0) AS reg_expenses_ins,
       if(lvl4_category = 3213, 1, 0) AS card_travel_ins,
       if(lvl3_category = 3210 AND lvl4_category IS NULL, 1, 0) AS travel_ins,
       if(lvl3_category = 3220, 1, 0) AS mtpl_ins,
       if(lvl3_category = 3230, 1, 0) AS casco_ins,
       if(lvl3_category = 3240, 1, 0) AS drivers_accident_ins,
       if(lvl3_category = 3250, 1, 0) AS household_property_ins,
       if(lvl3_category = 3270, 1, 0) AS business_risk_ins,
       if(link.prod_src_val IN (SELECT prod_src_val FROM category WHERE prod_dsc ILIKE '%leasing%'), 1, 0)
           AS leasing
FROM contract_products link
LEFT JOIN category ON category.prod_src_val = link.prod_src_val AND src_syst_cd = 790
