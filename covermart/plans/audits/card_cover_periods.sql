-- A version starts a new period if it starts after every earlier version has ended.
WITH versions AS (
    SELECT card_id, prod_id, start_dt, end_dt,
           start_dt - max(end_dt) OVER (PARTITION BY card_id, prod_id ORDER BY start_dt
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM card_record
    WHERE src_name = 'card_service' AND prod_id IS NOT NULL AND start_dt < end_dt
)
SELECT card_id, prod_id, min(start_dt) AS period_start, max(end_dt) AS period_end, count(*) AS versions,
       max(gap) FILTER (gap > 0)::INT AS gap_days
FROM (SELECT *, sum(if(gap > 0, 1, 0)) OVER (PARTITION BY card_id, prod_id ORDER BY start_dt) AS island
      FROM versions)
GROUP BY card_id, prod_id, island
