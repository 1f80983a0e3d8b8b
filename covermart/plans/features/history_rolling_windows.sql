-- Each stored month against every one of the customer's months that lies 0 to 11 before it.
WITH months AS (
    SELECT *, month_id // 100 * 12 + month_id % 100 AS ordinal
    FROM stored_months
    WHERE month_id % 100 BETWEEN 1 AND 12 AND month_id // 100 BETWEEN 1 AND 9999
), rolled AS (
    SELECT now.customerid, now.month_id,
           sum(past.sum_payout_ins_m) FILTER (now.ordinal - past.ordinal < 3) AS payout_q,
           sum(past.sum_payout_ins_m) AS payout_y,
           sum(past.c_claim_ins_m) FILTER (now.ordinal - past.ordinal < 3)::BIGINT AS claims_q,
           sum(past.c_claim_ins_m)::BIGINT AS claims_y,
           bool_or(past.i_owed_ins_m = 1) FILTER (now.ordinal - past.ordinal < 3)::INT AS owed_q,
           bool_or(past.i_owed_ins_m = 1)::INT AS owed_y,
           max(now.c_active_ins) AS held,
           max(past.c_active_ins) FILTER (now.ordinal - past.ordinal = 1) AS held_before,
           max(now.sum_payment_year_ins) AS premium,
           max(past.sum_payment_year_ins) FILTER (now.ordinal - past.ordinal = 3) AS premium_before
    FROM months now
    JOIN months past ON past.customerid = now.customerid AND now.ordinal - past.ordinal BETWEEN 0 AND 11
    GROUP BY ALL
)
SELECT * EXCLUDE (held, held_before, premium, premium_before),
       greatest(held - held_before, 0) AS active_rise,
       coalesce((premium - premium_before) / nullif(premium_before, 0), 0) AS premium_change
FROM (SELECT coalesce(COLUMNS(*), 0) FROM rolled)
