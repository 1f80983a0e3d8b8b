-- The month's claims, payouts, reminders and debt.
WITH grouped AS (
    SELECT customerid,
           count(*) FILTER (hlasenie_pu = 1) AS c_claim_ins_m,
           count(*) FILTER (vznik_pu = 1) AS c_event_ins_m,
           count(*) FILTER (nelikvidna_pu = 1) AS c_claim_denied_ins_m,
           max(reminder) AS i_reminder_ins_m,
           count(*) FILTER (plnenie_pu > 0) AS c_payout_ins_m,
           sum(plnenie_pu) AS sum_payout_ins_m,
           count(*) FILTER (i_vehicle_event_ins = 1) AS c_vehicle_event_ins_m,
           count(*) FILTER (i_household_property_event_ins = 1) AS c_household_property_event_ins_m,
           count(*) FILTER (i_life_event_ins = 1) AS c_life_event_ins_m,
           sum(sum_owed) FILTER (active = 1) AS sum_owed_ins_m,
           bool_or(active = 1 AND sum_owed > 0)::INT AS i_owed_ins_m
    FROM customer_facts
    GROUP BY customerid
)
SELECT coalesce(COLUMNS(*), 0) FROM grouped
