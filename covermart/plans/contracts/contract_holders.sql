-- Every combination of insurance contract, holder, customer and number.
SELECT customerid, policy.cont_id, spelling.normalized AS cont_acct, typ
FROM insurance_contracts policy
JOIN valid_party_versions holding ON holding.cont_id = policy.cont_id
JOIN party_customers USING (party_id)
LEFT JOIN contract_numbers child ON child.cont_id = policy.cont_id
LEFT JOIN (SELECT DISTINCT cont_acct, normalized FROM normalized_numbers) spelling
       ON spelling.cont_acct = coalesce(child.cont_acct, policy.cont_acct)
WHERE src_name = 'party_contract' AND party_role_cd = 168
