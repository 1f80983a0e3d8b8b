-- The number of each row that names a company as a payer.
SELECT cpz FROM policy_person WHERE src_name = 'life_person' AND person_type = 'Payer' AND sex = 'C'
