-- The current month rolled up with the stored quarter (q) and year (y).
SELECT customerid,
       sum_payout_ins_m + coalesce(q.total_sum_payout_ins_m, 0) AS sum_payout_ins_q,
       sum_payout_ins_m + coalesce(y.total_sum_payout_ins_m, 0) AS sum_payout_ins_y,
       c_claim_ins_m + coalesce(q.total_c_claim_ins_m, 0)::BIGINT AS c_claim_ins_q,
       c_claim_ins_m + coalesce(y.total_c_claim_ins_m, 0)::BIGINT AS c_claim_ins_y,
       greatest(sign(c_claim_denied_ins_m), q.total_c_claim_denied_ins_m)::BIGINT AS i_claim_denied_ins_q,
       greatest(sign(c_claim_denied_ins_m), y.total_c_claim_denied_ins_m)::BIGINT AS i_claim_denied_ins_y,
       greatest(i_work_travel_ins, q.any_i_work_travel_ins) AS i_work_travel_ins_q,
       greatest(i_work_travel_ins, y.any_i_work_travel_ins) AS i_work_travel_ins_y,
       greatest(i_reminder_ins_m, q.any_i_reminder_ins_m) AS i_reminder_ins_q,
       greatest(i_reminder_ins_m, y.any_i_reminder_ins_m) AS i_reminder_ins_y,
       greatest(i_owed_ins_m, q.any_i_owed_ins_m) AS i_owed_ins_q,
       greatest(i_owed_ins_m, y.any_i_owed_ins_m) AS i_owed_ins_y,
       sum_duration_travel_ins + coalesce(y.total_sum_duration_travel_ins, 0)::BIGINT
           AS sum_duration_travel_ins_y
FROM customer_month
LEFT JOIN stored_quarter q USING (customerid)
LEFT JOIN stored_year y USING (customerid)
