-- All features of the current month.
SELECT $month_id AS month_id, *
FROM features_portfolio
JOIN features_line_counts USING (customerid)
JOIN features_premiums USING (customerid)
JOIN features_line_timing USING (customerid)
JOIN features_property USING (customerid)
JOIN features_claims_arrears USING (customerid)
JOIN features_travel USING (customerid)
