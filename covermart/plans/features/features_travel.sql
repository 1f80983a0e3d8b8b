-- Travelling parties, luggage, days travelled and kinds of cover.
WITH grouped AS (
    SELECT customerid,
           max(num_insured) AS max_c_person_ins,
           max(num_insured_senior) AS max_c_senior_ins,
           max(num_insured_children) AS max_c_child_ins,
           max(num_insured_small_children) AS max_c_small_child_ins,
           max(num_insured_teen_children) AS max_c_teen_ins,
           avg(num_insured) AS avg_c_person_ins,
           sum(travel_ins_luggage_amt) / nullif(sum(travel_ins + card_travel_ins), 0) AS avg_luggage_travel_ins,
           sum(duration_travel_ins) FILTER (days_from_start - duration_travel_ins < $month_days)::BIGINT
               AS sum_duration_travel_ins,
           count(*) FILTER (active = 1 AND travel_ins_europe = 1) AS c_europe_travel_ins,
           count(*) FILTER (travel_ins_tourist = 1) AS c_tourist_travel_ins,
           max(travel_ins_risksport) AS i_risksport_travel_ins,
           max(active * (travel_ins_manual_labor | travel_ins_nonmanual_labor)) AS i_work_travel_ins,
           max(travel_ins_family) AS i_family_travel_ins,
           max(travel_ins_exclusive) AS i_exclusive_travel_ins
    FROM customer_facts
    GROUP BY customerid
)
SELECT coalesce(COLUMNS(*), 0) FROM grouped
