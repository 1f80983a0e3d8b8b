-- Policies with several facts.
SELECT customerid, cont_acct, count(*) AS fact_rows, count(*) FILTER (active = 1) AS active_rows,
       coalesce(sum(payment_year) FILTER (active = 1), 0) AS premium_counted,
       coalesce(max(coalesce(payment_year, 0)) FILTER (active = 1), 0) AS premium_once,
       premium_counted - premium_once AS overstated
FROM policy_facts
WHERE cont_acct IS NOT NULL
GROUP BY customerid, cont_acct
HAVING fact_rows > 1
