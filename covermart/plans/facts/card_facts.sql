-- The card covers of the month. The fact columns that only policies fill are 0.
WITH free_cards AS (
    SELECT product.prod_id
    FROM code_book product
    JOIN code_book category USING (prod_src_val)
    WHERE product.src_name = 'product' AND category.src_name = 'product_category'
      AND category.lvl4_category = 1122
), covers AS (
    SELECT $month_id AS monthid, account_owner AS customerid, '-1' AS cont_acct, '301' AS prod_src_val,
           1 AS active, 1 AS i_nonlife_ins, 1 AS card_travel_ins,
           ($as_of - service.start_dt)::INT AS days_from_agreement,
           ($as_of - service.start_dt)::INT AS days_from_start,
           (service.end_dt - $as_of)::INT AS days_to_end,
           $cap AS days_from_canceled, $cap AS days_from_payout,
           if(tier = 'Standard' AND prod_id_card IN (SELECT prod_id FROM free_cards), 0, price) AS payment_year,
           if(tier IN ('Standard family', 'Exclusive family'), 1, 0) AS travel_ins_family,
           if(tier IN ('Exclusive', 'Exclusive family'), 1, 0) AS travel_ins_exclusive
    FROM card_record card
    JOIN card_services service USING (card_id)
    LEFT JOIN card_tier_prices ON tier = prod_nm_cz
    WHERE src_name = 'card' AND month_id = $month_id AND service.start_dt <= $as_of AND $as_of < service.end_dt
    UNION ALL BY NAME
    SELECT * FROM policy_facts WHERE false
)
SELECT customerid, cont_acct, prod_src_val, payment_year,
       coalesce(COLUMNS(* EXCLUDE (customerid, cont_acct, prod_src_val, payment_year)), 0)
FROM covers
