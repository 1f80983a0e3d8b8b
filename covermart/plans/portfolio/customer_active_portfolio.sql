-- Each customer's started contracts, each counted once.
WITH contracts AS (
    SELECT customerid, cont_id, max(active) AS active, max(insurance_premium) AS premium, max(dt_start_ins) AS began
    FROM reconciled_contracts
    WHERE dt_negotiated_ins < $as_of AND dt_start_ins < $as_of
    GROUP BY ALL
)
SELECT customerid, count(*) FILTER (active = 1) AS active_contracts,
       coalesce(sum(premium) FILTER (active = 1), 0) AS annual_premium,
       least($as_of - max(began), $cap)::INT AS days_since_start
FROM (SELECT DISTINCT customerid FROM listed_customers)
LEFT JOIN contracts USING (customerid)
GROUP BY customerid
