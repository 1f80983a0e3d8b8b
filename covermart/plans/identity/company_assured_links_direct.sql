-- Every pair of a stated link and a company payer of its policy.
SELECT cpz, customerid FROM assured_links_direct JOIN company_payers USING (cpz)
