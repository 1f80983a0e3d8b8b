-- A year of payouts against the premium of the active policies.
WITH policies AS (
    SELECT prod_src_val, cont_acct AS cpz, coalesce(max(insurance_premium), 0) AS premium
    FROM reconciled_contracts
    WHERE active = 1 AND prod_src_val IS NOT NULL AND cont_acct IS NOT NULL
    GROUP BY ALL
), losses AS (
    SELECT cpz, count(*) AS n, sum(plnenie) AS paid
    FROM dated_claims
    WHERE occurred > $as_of - INTERVAL 1 YEAR AND occurred <= $as_of
    GROUP BY cpz
)
SELECT prod_src_val, count(*) AS policies, coalesce(sum(n), 0)::BIGINT AS claims,
       sum(premium) AS annual_premium, coalesce(sum(paid), 0) AS payouts,
       coalesce(payouts / nullif(annual_premium, 0), 0) AS loss_ratio
FROM policies
LEFT JOIN losses USING (cpz)
GROUP BY prod_src_val
