-- Insured travellers per number, by age band.
WITH insured AS (
    SELECT cpz, length(kod_rc) = 10 AS full_id,
           try_cast(regexp_extract(kod_rc, '^[0-9]{2}') AS INT) AS yy,
           year($as_of) - if(yy <= year($as_of) % 100, 2000 + yy, 1900 + yy) AS age
    FROM policy_person
    WHERE src_name = 'travel_person' AND osobavztah = 'Poistený'
)
SELECT cpz, count(*) AS num_insured,
       count(*) FILTER (full_id AND age < 18) AS num_insured_children,
       count(*) FILTER (full_id AND age < 13) AS num_insured_small_children,
       count(*) FILTER (full_id AND age BETWEEN 13 AND 17) AS num_insured_teen_children,
       count(*) FILTER (age > 65) AS num_insured_senior
FROM insured
GROUP BY cpz
