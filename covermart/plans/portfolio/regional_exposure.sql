-- Each number once per region, or in the null region if it reaches none.
WITH placed AS (
    SELECT DISTINCT cpz, region, bool_or(flg_pool = 1) OVER (PARTITION BY cpz) AS has_pool
    FROM located_properties
    WHERE cpz IS NOT NULL
    QUALIFY region IS NOT NULL OR count(region) OVER (PARTITION BY cpz) = 0
)
SELECT region, count(*) AS policies, count(*) FILTER (has_pool) AS with_pool, coalesce(sum(area), 0) AS total_m2,
       coalesce(sum(n), 0)::BIGINT AS claims, coalesce(sum(paid), 0) AS payouts
FROM placed
LEFT JOIN (SELECT cpz, sum(m2) AS area FROM policy_detail WHERE src_name = 'property_area' GROUP BY cpz) USING (cpz)
LEFT JOIN (SELECT cpz, count(*) AS n, sum(plnenie) AS paid FROM claim GROUP BY cpz) USING (cpz)
GROUP BY region
