-- Every pair of a national-id link and a company payer of its policy.
SELECT cpz, customerid FROM assured_links JOIN company_payers USING (cpz)
