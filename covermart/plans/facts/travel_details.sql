-- Flags of the distinct travel variants.
SELECT cpz,
       if(ins_territory = 'Európa', 1, 0) AS travel_ins_europe,
       if(risk_type = 'turisticke', 1, 0) AS travel_ins_tourist,
       if(risk_type = 'rizikove sporty', 1, 0) AS travel_ins_risksport,
       if(risk_type = 'maualna praca', 1, 0) AS travel_ins_manual_labor,
       if(risk_type = 'nemanualna praca', 1, 0) AS travel_ins_nonmanual_labor,
       coalesce(luggage_ins_amt, 0) AS travel_ins_luggage_amt,
       if("variant" IN ('Stan. Family', 'EXC. Family'), 1, 0) AS travel_ins_family,
       if("variant" IN ('EXCLUSIVE', 'EXC. Family', 'Prémiový'), 1, 0) AS travel_ins_exclusive
FROM (SELECT DISTINCT cpz, ins_territory, risk_type, luggage_ins_amt, "variant"
      FROM policy_detail WHERE src_name = 'travel_detail')
