-- Life-assured persons whose row names a customer.
SELECT cpz, customerid
FROM policy_person
WHERE src_name = 'life_person' AND person_type = 'Life Assured' AND customerid IS NOT NULL
