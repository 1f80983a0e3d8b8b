-- Feed rows that a month-end run would read but that were loaded later, by the customers who hold their numbers.
-- The months are the as-of month and every stored month before it, each with the holders at its end.
WITH months(month_id, as_of) AS (
    SELECT month_id, last_day(try_strptime(printf('%06d01', month_id), '%Y%m%d')::DATE)
    FROM customer_snapshot
    WHERE src_name = 'history' AND month_id BETWEEN 101 AND $month_id AND month_id % 100 BETWEEN 1 AND 12
    UNION SELECT $month_id, last_day($as_of)
), events(kind, cpz, load_dt, as_of) AS (
    SELECT 'claim', cpz, load_dt, last_day(occurred) FROM dated_claims WHERE last_day(occurred) = last_day(reviewed)
    UNION ALL SELECT 'reminder', cpz, load_dt, last_day(printed) FROM dated_reminders
    UNION ALL SELECT 'cancellation', cpz, load_dt, as_of FROM dated_cancellations, months WHERE feed IS NOT NULL
), owners AS (
    SELECT DISTINCT relation.party_id AS customerid, spelling.normalized AS cpz, month_id, as_of
    FROM insurance_contracts policy
    JOIN party_version holding ON holding.cont_id = policy.cont_id
    JOIN party ON party.party_id = holding.party_id
    JOIN party_version relation ON relation.child_party_id = party.party_id
    JOIN months ON holding.start_dt <= as_of AND as_of < holding.end_dt
               AND relation.start_dt <= as_of AND as_of < relation.end_dt
    LEFT JOIN contract_numbers child ON child.cont_id = policy.cont_id
    JOIN (SELECT DISTINCT cont_acct, normalized FROM normalized_numbers) spelling
      ON spelling.cont_acct = coalesce(child.cont_acct, policy.cont_acct)
    WHERE holding.src_name = 'party_contract' AND holding.party_role_cd = 168 AND party.src_syst_cd = 790
      AND relation.src_name = 'party_relation' AND relation.party_rltd_rsn_cd = 4
)
SELECT customerid, month_id,
       count(*) FILTER (kind = 'claim') AS late_claims,
       count(*) FILTER (kind = 'reminder') AS late_reminders,
       count(*) FILTER (kind = 'cancellation') AS late_cancellations,
       max(load_dt) AS last_loaded
FROM events
JOIN owners USING (cpz, as_of)
WHERE load_dt > as_of
GROUP BY ALL
