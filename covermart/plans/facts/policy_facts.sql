-- The distinct combinations of each policy with one row of each of its details.
SELECT DISTINCT $month_id AS monthid,
       policy.* EXCLUDE (cont_id, trip_days),
       if(travel_ins = 1, trip_days, 0) AS duration_travel_ins,
       coalesce(days_from_payout, $cap) AS days_from_payout,
       coalesce(COLUMNS(line.* EXCLUDE (cont_id, prod_src_val)), 0),
       coalesce(COLUMNS(trip.* EXCLUDE (cpz)), 0),
       coalesce(COLUMNS(insured.* EXCLUDE (cpz)), 0),
       coalesce(COLUMNS(property.* EXCLUDE (cpz)), 0),
       coalesce(COLUMNS(area.* EXCLUDE (cpz)), 0),
       coalesce(COLUMNS(notice.* EXCLUDE (cpz, printed)), 0),
       coalesce(COLUMNS(loss.* EXCLUDE (cpz, occurred, reviewed, days_from_payout)), 0)
FROM policy_terms policy
LEFT JOIN contract_lines line ON line.cont_id = policy.cont_id AND line.prod_src_val = policy.prod_src_val
LEFT JOIN travel_details trip ON trip.cpz = cont_acct
LEFT JOIN insured_counts insured ON insured.cpz = cont_acct
LEFT JOIN property_details property ON property.cpz = cont_acct
LEFT JOIN property_areas area ON area.cpz = cont_acct
LEFT JOIN recent_reminders notice ON notice.cpz = cont_acct
LEFT JOIN recent_claims loss ON loss.cpz = cont_acct
