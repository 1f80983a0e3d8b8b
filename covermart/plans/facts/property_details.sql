-- Type and region flags of the insured properties.
SELECT cpz,
       if(house_ins_type = 0, 1, 0) AS household_property_ins_type0,
       if(house_ins_type = 1, 1, 0) AS household_property_ins_type1,
       if(house_ins_type = 2, 1, 0) AS household_property_ins_type2,
       if(house_ins_type = 3, 1, 0) AS household_property_ins_type3,
       coalesce(flg_liability, 0) AS flg_liability,
       coalesce(flg_pool, 0) AS flg_pool,
       if(region = 'Západné Slovensko', 1, 0) AS household_property_ins_west,
       if(region = 'Stredné Slovensko', 1, 0) AS household_property_ins_middle,
       if(region = 'Východné Slovensko', 1, 0) AS household_property_ins_east,
       if(region = 'Bratislavský kraj', 1, 0) AS household_property_ins_capital
FROM located_properties
