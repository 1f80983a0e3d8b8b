-- Rows and cancel dates per product, before and after reconciliation.
SELECT staged.*, rows_after, filled_after,
       filled_after - filled_before AS gain, rows_after - rows_before AS row_growth
FROM (SELECT prod_src_val, count(*) AS rows_before, count(dt_canceled_ins) AS filled_before
      FROM staged_contracts GROUP BY ALL) staged
JOIN (SELECT prod_src_val, count(*) AS rows_after, count(dt_canceled_ins) AS filled_after
      FROM reconciled_contracts GROUP BY ALL) reconciled
  ON staged.prod_src_val IS NOT DISTINCT FROM reconciled.prod_src_val
