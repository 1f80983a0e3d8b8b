-- The earlier months of the feature table, without copies.
SELECT DISTINCT * EXCLUDE (src_name) FROM customer_snapshot WHERE src_name = 'history'
