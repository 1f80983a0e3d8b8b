-- Every pair of a listed customer and one of their facts, with the terms that several features share.
SELECT *,
       active = 1 AND days_to_end > 0 AS running,
       days_from_start BETWEEN 1 AND $month_days - 1 AS opened,
       if(active = 1 AND days_to_end >= 0, days_to_end, NULL) AS days_left,
       list_sum(list_value(*COLUMNS('^domacnost_'))) AS household,
       list_sum(list_value(*COLUMNS('_plocha'))) AS buildings,
       dom_obyvana_m2 + dom_neobyvana_m2 AS house
FROM listed_customers
LEFT JOIN contract_facts USING (customerid)
