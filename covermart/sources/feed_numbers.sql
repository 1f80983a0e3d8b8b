-- The contract number of every row of the ten feeds.
SELECT src_name, cpz FROM dated_cancellations WHERE feed IS NOT NULL
UNION ALL SELECT 'claim', cpz FROM claim
UNION ALL SELECT 'reminder', cpz FROM reminder
UNION ALL SELECT src_name, cpz FROM policy_detail
          WHERE src_name IN ('travel_detail', 'property_detail', 'property_area')
UNION ALL SELECT src_name, cpz FROM policy_person WHERE src_name IN ('travel_person', 'life_person')
