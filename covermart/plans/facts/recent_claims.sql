-- The claims that occurred and were reviewed in the last month.
SELECT cpz, occurred, reviewed,
       if(plnenie > 0, $as_of - reviewed, $cap)::INT AS days_from_payout,
       if(reported BETWEEN $month_ago AND $as_of, 1, 0) AS hlasenie_pu,
       1 AS vznik_pu,
       1 AS revidacia_pu,
       coalesce(plnenie, 0) AS plnenie_pu,
       if(plnenie = 0 OR likvidny = 'Nelikvidny          ', 1, 0) AS nelikvidna_pu,
       if(class = 'vehicle', 1, 0) AS i_vehicle_event_ins,
       if(class = 'household', 1, 0) AS i_household_property_event_ins,
       if(class = 'life', 1, 0) AS i_life_event_ins
FROM dated_claims
LEFT JOIN claim_classes USING (typ_pu_popis)
WHERE occurred BETWEEN $month_ago + 1 AND $as_of AND reviewed BETWEEN $month_ago + 1 AND $as_of
