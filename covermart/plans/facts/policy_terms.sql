-- Day counts of the started policies. The payment frequency is rounded in whole cents, to be exact.
WITH started AS (
    SELECT *, (insurance_premium::DECIMAL(38, 2) * 100)::HUGEINT AS premium_cents,
           nullif((payment_value::DECIMAL(38, 2) * 100)::HUGEINT, 0) AS payment_cents
    FROM reconciled_contracts
    WHERE dt_negotiated_ins < $as_of AND dt_start_ins < $as_of
)
SELECT customerid, cont_id, cont_acct, active, prod_src_val,
       ($as_of - dt_negotiated_ins)::INT AS days_from_agreement,
       ($as_of - dt_start_ins)::INT AS days_from_start,
       if(dt_end_ins - $as_of > $cap, $cap, dt_end_ins - $as_of)::INT AS days_to_end,
       coalesce($as_of - dt_canceled_ins, $cap)::INT AS days_from_canceled,
       if(dt_canceled_ins BETWEEN $month_ago + 1 AND $as_of AND dt_canceled_ins < dt_end_ins, 1, 0) AS i_canceled,
       insurance_premium AS payment_year,
       (sign(premium_cents * payment_cents)
           * ((2 * abs(premium_cents) + abs(payment_cents)) // (2 * abs(payment_cents))))::BIGINT
           AS num_payment_year,
       capital_value,
       if(dt_end_ins - dt_start_ins < 180, least(dt_end_ins, $as_of) - greatest(dt_start_ins, $month_ago), 0)::INT
           AS trip_days
FROM started
