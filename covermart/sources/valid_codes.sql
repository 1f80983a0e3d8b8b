-- The versioned code-book rows that hold on the as-of date.
SELECT * FROM code_book WHERE start_dt <= $as_of AND $as_of < end_dt
