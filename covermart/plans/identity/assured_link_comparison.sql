-- The two kinds of link side by side.
SELECT cpz, customerid, coalesce(stated.n, 0) AS direct_rows, coalesce(found.n, 0) AS matched_rows,
       CASE WHEN stated.n IS NULL THEN 'matched_only' WHEN found.n IS NULL THEN 'direct_only' ELSE 'both' END
           AS agreement
FROM (SELECT cpz, customerid, count(*) AS n FROM assured_links_direct GROUP BY ALL) stated
FULL JOIN (SELECT cpz, customerid, count(*) AS n FROM assured_links GROUP BY ALL) found USING (cpz, customerid)
WHERE cpz IS NOT NULL
