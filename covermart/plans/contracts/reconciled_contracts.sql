-- Every combination of a staged contract with one row of each cancellation feed.
SELECT insert_dt, customerid, cont_id, cont_acct, prod_src_val, dt_negotiated_ins, dt_start_ins, dt_end_ins,
       payment_value, insurance_premium, capital_value,
       if(dt_end_ins >= $as_of AND (staged.dt_canceled_ins <= $as_of) IS NOT TRUE, active, 0) AS active,
       coalesce(staged.dt_canceled_ins, motor.dt_canceled, pending.dt_canceled, register.dt_canceled)
           AS dt_canceled_ins
FROM staged_contracts staged
LEFT JOIN cancellation_reports motor ON motor.cpz = cont_acct AND motor.feed = 1
LEFT JOIN cancellation_reports pending ON pending.cpz = cont_acct AND pending.feed = 2
LEFT JOIN cancellation_reports register ON register.cpz = cont_acct AND register.feed = 3
