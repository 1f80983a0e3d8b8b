-- Feed rows that find a contract, raw and normalised.
WITH counted AS (
    SELECT src_name, count(cpz) AS filled,
           count(*) FILTER (cpz IN (SELECT normalized FROM normalized_numbers)) AS matched_raw,
           count(*) FILTER (normalized_cpz IN (SELECT normalized FROM normalized_numbers)) AS matched_normalized
    FROM feed_names
    LEFT JOIN feed_numbers USING (src_name)
    LEFT JOIN normalized_feed_numbers USING (cpz)
    GROUP BY src_name
)
SELECT *, matched_normalized - matched_raw AS gain FROM counted
