-- Life-assured persons whose national id finds a customer.
SELECT cpz, identity_map.customerid
FROM policy_person
JOIN identity_map ON party_indiv_rc = ni_number
WHERE src_name = 'life_person' AND person_type = 'Life Assured'
