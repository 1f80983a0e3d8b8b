-- Each tier's price, by its position among the instalments of the month's card policies.
WITH pool AS (
    SELECT payment_value,
           dense_rank() OVER (ORDER BY payment_value NULLS FIRST) AS nth_value,
           row_number() OVER (ORDER BY payment_value NULLS FIRST) AS nth_row
    FROM staged_contracts
    WHERE prod_src_val = '301' AND dt_start_ins BETWEEN $month_ago AND $as_of
)
SELECT 'Standard' AS tier, max(payment_value) AS price FROM pool WHERE nth_value = 1
UNION ALL SELECT 'Standard family', max(payment_value) FROM pool WHERE nth_row = 2
UNION ALL SELECT 'Exclusive', max(payment_value) FROM pool WHERE nth_value = 3
UNION ALL SELECT 'Exclusive family', max(payment_value) FROM pool WHERE nth_value = 4
