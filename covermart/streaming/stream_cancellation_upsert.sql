-- The winning report of each number once every row has arrived.
SELECT cpz, src_name, dt_canceled, load_dt
FROM dated_cancellations
WHERE cpz IS NOT NULL AND dt_canceled IS NOT NULL AND feed IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cpz ORDER BY feed, load_dt DESC, dt_canceled) = 1
