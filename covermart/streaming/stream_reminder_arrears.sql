-- Each customer's arrears once every reminder has arrived.
SELECT customerid, strftime(printed, '%Y%m')::INT AS month_id, count(*) AS reminders,
       count(DISTINCT cpz) AS policies, coalesce(sum(dlzne_poistne), 0) AS sum_owed, max(printed) AS last_printed
FROM (SELECT DISTINCT * EXCLUDE (load_dt) FROM dated_reminders WHERE printed IS NOT NULL)
JOIN (SELECT DISTINCT customerid, cont_acct AS cpz FROM contract_holders) USING (cpz)
GROUP BY ALL
