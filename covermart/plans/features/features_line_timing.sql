-- Days to the next end, and since the latest start, in each line.
SELECT customerid,
       least(min(days_left) FILTER (travel_ins = 1), $cap) AS d_end_travel_ins,
       least(min(days_left) FILTER (mtpl_ins = 1), $cap) AS d_end_mtpl_ins,
       least(min(days_left) FILTER (casco_ins = 1), $cap) AS d_end_casco_ins,
       least(min(days_left) FILTER (reg_expenses_ins = 1), $cap) AS d_end_reg_expenses_ins,
       least(min(days_left) FILTER (card_travel_ins = 1), $cap) AS d_end_card_travel_ins,
       least(min(days_left) FILTER (business_risk_ins = 1), $cap) AS d_end_business_risk_ins,
       least(min(days_left) FILTER (risk_life_ins = 1), $cap) AS d_end_risk_life_ins,
       least(min(days_left) FILTER (invest_life_ins = 1), $cap) AS d_end_invest_life_ins,
       least(min(days_from_start) FILTER (travel_ins = 1), $cap) AS recency_travel_ins,
       least(min(days_from_start) FILTER (mtpl_ins = 1), $cap) AS recency_mtpl_ins,
       least(min(days_from_start) FILTER (household_property_ins = 1), $cap) AS recency_household_property_ins
FROM customer_facts
GROUP BY customerid
