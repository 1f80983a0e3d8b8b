-- Whether a customer is linked to a number in force.
WITH in_force AS (
    SELECT cont_acct AS cpz
    FROM staged_contracts
    WHERE active = 1 AND $as_of BETWEEN dt_start_ins AND dt_end_ins - 1 AND (dt_canceled_ins <= $as_of) IS NOT TRUE
)
SELECT DISTINCT customerid,
       if(customerid IN (SELECT customerid FROM company_assured_links SEMI JOIN in_force USING (cpz)), 1, 0)
           AS i_key_employee_ins,
       if(customerid IN (SELECT customerid FROM assured_links SEMI JOIN in_force USING (cpz)), 1, 0)
           AS i_life_assured_ins
FROM listed_customers
