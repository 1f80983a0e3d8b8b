-- The current month against the month before and the month three before.
SELECT now.customerid,
       if(now.c_active_ins > coalesce(previous.c_active_ins, 0), 1, 0) AS i_opened_ins,
       greatest(now.c_active_ins - coalesce(previous.c_active_ins, 0), 0) AS c_opened_ins,
       coalesce((now.sum_payment_year_ins - earlier.sum_payment_year_ins)
                / nullif(earlier.sum_payment_year_ins, 0), 0) AS rel_change_payment_year_ins_q
FROM customer_month now
LEFT JOIN stored_months previous ON previous.customerid = now.customerid AND previous.month_id = $month_1
LEFT JOIN stored_months earlier ON earlier.customerid = now.customerid AND earlier.month_id = $month_3
