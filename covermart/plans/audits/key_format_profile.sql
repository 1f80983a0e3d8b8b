-- Filled and dashed numbers per source.
SELECT src_name, count(present) AS row_count, count(cpz) AS filled,
       count(*) FILTER (cpz LIKE '%-%') AS with_dash, count(*) FILTER (cpz NOT LIKE '%-%') AS without_dash
FROM (SELECT src_name FROM feed_names UNION ALL SELECT 'contract')
LEFT JOIN (SELECT *, true AS present FROM feed_numbers
           UNION ALL SELECT 'contract', cont_acct, true FROM contract) USING (src_name)
GROUP BY src_name
