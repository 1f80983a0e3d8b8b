-- The customers of the month, as often as each is listed.
SELECT customerid FROM customer_snapshot WHERE src_name = 'customer_base' AND month_id = $month_id
