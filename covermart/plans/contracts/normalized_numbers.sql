-- Every contract's number in the form that the feeds use.
SELECT cont_id, cont_acct,
       CASE WHEN strpos(cont_acct, '-') = 4 THEN replace(cont_acct, '-', '')
            WHEN strpos(cont_acct, '-') IN (10, 11) THEN split_part(cont_acct, '-', 1)
            ELSE cont_acct END AS normalized
FROM contract
