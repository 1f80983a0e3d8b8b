-- Totals of each stored month.
SELECT month_id, count(*) AS customers,
       coalesce(sum(c_active_ins), 0)::BIGINT AS active_contracts,
       coalesce(sum(sum_payment_year_ins), 0) AS annual_premium,
       coalesce(sum(sum_payout_ins_m), 0) AS payouts
FROM stored_months
GROUP BY month_id
