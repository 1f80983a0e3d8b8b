-- Premium, capital and payment frequencies of the active facts.
WITH grouped AS (
    SELECT customerid,
           sum(payment_year) FILTER (active = 1) AS sum_payment_year_ins,
           sum(payment_year) FILTER (active = 1 AND i_nonlife_ins = 0) AS sum_payment_year_life_ins,
           sum(payment_year) FILTER (active = 1 AND i_nonlife_ins = 1) AS sum_payment_year_nonlife_ins,
           sum(active * num_payment_year)::BIGINT AS c_payment_year_ins,
           sum(payment_year) FILTER (active = 1 AND travel_ins = 1) AS payment_travel_ins,
           sum(payment_year) FILTER (active = 1 AND mtpl_ins = 1) AS payment_mtpl_ins,
           sum(payment_year) FILTER (active = 1 AND casco_ins = 1) AS payment_casco_ins,
           sum(payment_year) FILTER (active = 1 AND household_property_ins = 1) AS payment_household_property_ins,
           sum(payment_year) FILTER (active = 1 AND reg_expenses_ins = 1) AS payment_reg_expenses_ins,
           sum(payment_year) FILTER (active = 1 AND card_travel_ins = 1) AS payment_card_travel_ins,
           sum(payment_year) FILTER (active = 1 AND drivers_accident_ins = 1) AS payment_accident_vehicle_ins,
           sum(payment_year) FILTER (active = 1 AND business_risk_ins = 1) AS payment_business_risk_ins,
           sum(payment_year) FILTER (active = 1 AND risk_life_ins = 1) AS payment_risk_life_ins,
           sum(payment_year) FILTER (active = 1 AND invest_life_ins = 1) AS payment_invest_life_ins,
           sum(capital_value) FILTER (active = 1) AS sum_capital_value_ins,
           count(*) FILTER (active = 1 AND num_payment_year = 1) AS c_yearly_payment_ins,
           count(*) FILTER (active = 1 AND num_payment_year = 2) AS c_biyearly_payment_ins,
           count(*) FILTER (active = 1 AND num_payment_year = 4) AS c_quarterly_payment_ins,
           count(*) FILTER (active = 1 AND num_payment_year = 12) AS c_monthly_payment_ins
    FROM customer_facts
    GROUP BY customerid
)
SELECT coalesce(COLUMNS(*), 0) FROM grouped
