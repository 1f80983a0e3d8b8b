-- Running, closed and opened facts in each line.
SELECT customerid,
       count(*) FILTER (running AND leasing = 1) AS c_leasing_ins,
       count(*) FILTER (running AND travel_ins = 1) AS c_travel_ins,
       count(*) FILTER (running AND mtpl_ins = 1) AS c_mtpl_ins,
       count(*) FILTER (running AND casco_ins = 1) AS c_casco_ins,
       count(*) FILTER (running AND household_property_ins = 1) AS c_household_property_ins,
       least(count(*) FILTER (running AND reg_expenses_ins = 1), 1) AS c_reg_expenses_ins,
       count(*) FILTER (running AND card_travel_ins = 1) AS c_card_travel_ins,
       count(*) FILTER (running AND drivers_accident_ins = 1) AS c_accident_vehicle_ins,
       count(*) FILTER (running AND business_risk_ins = 1) AS c_business_risk_ins,
       count(*) FILTER (running AND risk_life_ins = 1) AS c_risk_life_ins,
       count(*) FILTER (running AND invest_life_ins = 1) AS c_invest_life_ins,
       count(*) FILTER (active = 0 AND travel_ins = 1) AS c_closed_travel_ins,
       count(*) FILTER (active = 0 AND mtpl_ins = 1) AS c_closed_mtpl_ins,
       count(*) FILTER (active = 0 AND casco_ins = 1) AS c_closed_casco_ins,
       count(*) FILTER (active = 0 AND household_property_ins = 1) AS c_closed_household_property_ins,
       least(count(*) FILTER (active = 0 AND reg_expenses_ins = 1), 1) AS c_closed_reg_expenses_ins,
       count(*) FILTER (active = 0 AND card_travel_ins = 1) AS c_closed_card_travel_ins,
       count(*) FILTER (active = 0 AND drivers_accident_ins = 1) AS c_closed_accident_vehicle_ins,
       count(*) FILTER (active = 0 AND business_risk_ins = 1) AS c_closed_business_risk_ins,
       count(*) FILTER (active = 0 AND risk_life_ins = 1) AS c_closed_risk_life_ins,
       count(*) FILTER (active = 0 AND invest_life_ins = 1) AS c_closed_invest_life_ins,
       count(*) FILTER (opened AND travel_ins = 1) AS c_opened_travel_ins,
       count(*) FILTER (opened AND mtpl_ins = 1) AS c_opened_mtpl_ins,
       count(*) FILTER (opened AND casco_ins = 1) AS c_opened_casco_ins,
       count(*) FILTER (opened AND household_property_ins = 1) AS c_opened_household_property_ins,
       least(count(*) FILTER (opened AND reg_expenses_ins = 1), 1) AS c_opened_reg_expenses_ins,
       count(*) FILTER (opened AND card_travel_ins = 1) AS c_opened_card_travel_ins,
       count(*) FILTER (opened AND drivers_accident_ins = 1) AS c_opened_accident_vehicle_ins,
       count(*) FILTER (opened AND business_risk_ins = 1) AS c_opened_business_risk_ins,
       count(*) FILTER (opened AND risk_life_ins = 1) AS c_opened_risk_life_ins,
       count(*) FILTER (opened AND invest_life_ins = 1) AS c_opened_invest_life_ins
FROM customer_facts
GROUP BY customerid
