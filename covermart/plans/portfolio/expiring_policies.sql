-- Uncancelled policies that end within 60 days.
SELECT customerid, cont_acct, (min(dt_end_ins) - $as_of)::INT AS days_to_end,
       max(insurance_premium) AS annual_premium,
       (SELECT count(*) FROM recent_reminders WHERE cpz = cont_acct) AS reminders,
       (SELECT count(*) FROM recent_claims WHERE cpz = cont_acct) AS claims
FROM reconciled_contracts
WHERE active = 1 AND cont_acct IS NOT NULL AND dt_canceled_ins IS NULL
  AND dt_start_ins < $as_of AND dt_end_ins - $as_of BETWEEN 0 AND 60
GROUP BY customerid, cont_acct
