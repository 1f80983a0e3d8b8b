-- The sum and the maximum of every stored feature over the two months before.
SELECT customerid,
       sum(COLUMNS('^(c|sum)_.*')) AS 'total_\0',
       max(COLUMNS('^i_.*')) AS 'any_\0'
FROM stored_months
WHERE month_id BETWEEN $month_2 AND $month_1
GROUP BY customerid
