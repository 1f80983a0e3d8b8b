-- The month's rows of the feature table.
SELECT *
FROM customer_month
JOIN features_change USING (customerid)
JOIN features_trailing USING (customerid)
JOIN features_life_mix USING (customerid)
JOIN features_life_roles USING (customerid)
