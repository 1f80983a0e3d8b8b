-- Properties by region and type, and their areas.
WITH grouped AS (
    SELECT customerid,
           count(*) FILTER (household_property_ins_west = 1) AS c_household_property_west_ins,
           count(*) FILTER (household_property_ins_middle = 1) AS c_household_property_central_ins,
           count(*) FILTER (household_property_ins_east = 1) AS c_household_property_east_ins,
           count(*) FILTER (household_property_ins_capital = 1) AS c_household_property_capital_ins,
           sum(household) AS sum_area_household_ins,
           max(household) AS max_area_household_ins,
           sum(house) AS sum_area_house_ins,
           max(house) AS max_area_house_ins,
           sum(buildings + house) AS sum_area_ins,
           max(buildings + house) AS max_area_ins,
           count(*) FILTER (active = 1 AND household_property_ins_type0 = 1) AS c_domos_type_0_ins,
           count(*) FILTER (active = 1 AND household_property_ins_type1 = 1) AS c_domos_type_1_ins,
           count(*) FILTER (active = 1 AND household_property_ins_type2 = 1) AS c_domos_type_2_ins,
           count(*) FILTER (active = 1 AND household_property_ins_type3 = 1) AS c_domos_type_3_ins,
           max(flg_pool) AS i_pool_ins,
           max(flg_liability) AS i_liability_ins
    FROM customer_facts
    GROUP BY customerid
)
SELECT coalesce(COLUMNS(*), 0) FROM grouped
