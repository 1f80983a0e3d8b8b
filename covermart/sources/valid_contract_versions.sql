-- The contract versions that hold on the as-of date.
SELECT * FROM contract_version WHERE start_dt <= $as_of AND $as_of < end_dt
