-- Cuts each series at every start and end, and counts the versions that cover each piece.
WITH versions AS (
    SELECT src_name, cont_id, start_dt, end_dt,
           if(src_name IN ('contract_value', 'contract_date_history'), meas_cd, NULL) AS measure,
           dense_rank() OVER (ORDER BY src_name, cont_id, measure) AS series
    FROM contract_version
    WHERE start_dt < end_dt AND src_name IN
          ('contract_terms', 'contract_product', 'contract_status', 'contract_value', 'contract_date_history')
), pieces AS (
    SELECT series, cut, lead(cut) OVER (PARTITION BY series ORDER BY cut) - cut AS span
    FROM (SELECT series, start_dt AS cut FROM versions UNION SELECT series, end_dt FROM versions)
), covered AS (
    SELECT pieces.series, cut, span, count(start_dt) AS depth
    FROM pieces
    LEFT JOIN versions ON versions.series = pieces.series AND start_dt <= cut AND cut < end_dt
    WHERE span IS NOT NULL
    GROUP BY ALL
)
SELECT src_name, cont_id, measure AS meas_cd, n AS versions, overlap_days, gap_days
FROM (SELECT series, src_name, cont_id, measure, count(*) AS n FROM versions GROUP BY ALL)
JOIN (SELECT series, sum(if(depth > 1, span, 0))::BIGINT AS overlap_days,
             sum(if(depth = 0, span, 0))::BIGINT AS gap_days FROM covered GROUP BY ALL) USING (series)
WHERE overlap_days > 0 OR gap_days > 0
