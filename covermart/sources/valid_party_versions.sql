-- The party versions that hold on the as-of date.
SELECT * FROM party_version WHERE start_dt <= $as_of AND $as_of < end_dt
