-- Counts and recencies over all of a customer's facts.
SELECT customerid,
       coalesce(max(active), 0) AS i_active_ins,
       count(*) FILTER (active = 1) AS c_active_ins,
       least(min(days_from_start), $cap) AS recency_start_ins,
       if(bool_and((days_to_end > 0) IS TRUE), least(max(days_to_end), $cap), $cap) AS day_end_ins,
       if(bool_and((days_to_end < 0) IS TRUE), least(-min(days_to_end), $cap), $cap) AS recency_end_ins,
       least(min(days_from_canceled) FILTER (days_from_canceled >= 0), $cap) AS recency_canceled_ins,
       least(min(days_from_payout) FILTER (days_from_payout >= 0), $cap) AS recency_payout_ins,
       count(DISTINCT cont_acct) AS c_total_ins,
       count(*) FILTER (i_canceled = 1) AS c_canceled_total_ins,
       coalesce(max(i_canceled), 0) AS i_canceled_ins,
       count(DISTINCT prod_src_val) AS c_prod_ins
FROM customer_facts
GROUP BY customerid
