-- The claim totals once every row has arrived.
SELECT cpz, strftime(occurred, '%Y%m')::INT AS month_id, count(*) AS claims, count(*) FILTER (plnenie > 0) AS paid,
       count(*) FILTER (plnenie = 0 OR likvidny = 'Nelikvidny          ') AS denied,
       coalesce(sum(plnenie), 0) AS payouts
FROM dated_claims
WHERE cpz IS NOT NULL AND date_diff('month', occurred, reviewed) = 0
GROUP BY ALL
