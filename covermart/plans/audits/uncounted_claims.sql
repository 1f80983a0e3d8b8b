-- Claims per month of occurrence and outcome.
SELECT strftime(occurred, '%Y%m')::INT AS month_id,
       CASE WHEN reviewed IS NULL THEN 'unreviewed'
            WHEN date_diff('month', occurred, reviewed) <> 0 THEN 'other_month'
            WHEN date_diff('month', occurred, load_dt) > 0 THEN 'arrived_late'
            ELSE 'counted' END AS outcome,
       count(*) AS claims, coalesce(sum(plnenie), 0) AS payouts
FROM dated_claims
WHERE occurred IS NOT NULL
GROUP BY ALL
