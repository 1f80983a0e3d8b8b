-- The cancel dates that reconciliation would give if the feeds' numbers were normalised.
WITH reports AS (SELECT * FROM cancellation_reports JOIN normalized_feed_numbers USING (cpz))
SELECT customerid, cont_id, cont_acct,
       coalesce(staged.dt_canceled_ins, motor.dt_canceled, pending.dt_canceled, register.dt_canceled)
           AS dt_canceled_ins
FROM staged_contracts staged
LEFT JOIN reports motor ON motor.normalized_cpz = cont_acct AND motor.feed = 1
LEFT JOIN reports pending ON pending.normalized_cpz = cont_acct AND pending.feed = 2
LEFT JOIN reports register ON register.normalized_cpz = cont_acct AND register.feed = 3
